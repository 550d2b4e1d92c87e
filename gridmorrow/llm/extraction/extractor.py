"""Fit the main-text extractor on labelled pages and apply it to a corpus."""

from bisect import bisect
from collections.abc import Iterator
from itertools import batched, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridmorrow.guards import require_positive
from gridmorrow.llm.batches import map_text_batches
from gridmorrow.llm.expressions import sanitize_utf8
from gridmorrow.llm.extraction.blocks import block_features, leaf_blocks
from gridmorrow.llm.extraction.crf import ChainCrf
from gridmorrow.llm.frames import sample_by_hash, with_struct_fields
from gridmorrow.session import checkpointed

# For training, pages are split into consecutive chains of at most this many blocks. Decoding uses the whole page.
MAX_CHAIN_BLOCKS = 64
CHAIN_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "features": pa.list_(pa.list_(pa.string())),
        "labels": pa.list_(pa.bool_()),
    }
)


def fit_extractor(labelled_pages: DataFrame, max_chains: int = 3_000) -> ChainCrf:
    """Fit a CRF on rows of ``html`` and ``main_text``, treating nulls in either column as empty.

    Pages are parsed and aligned with their main text on the executors. The CRF is then fitted on the
    ``max_chains`` chains with the smallest hashes. Pages without blocks only raise an error if no page has any.
    """
    require_positive(max_chains, "max_chains")
    pages = labelled_pages.select(
        sanitize_utf8("html").alias("html"),
        sanitize_utf8("main_text").alias("main_text"),
    )
    chains = pages.withColumn("page", F.xxhash64("html")).mapInArrow(
        _build_labelled_chains, from_arrow_schema(CHAIN_SCHEMA)
    )
    sample = sample_by_hash(
        checkpointed(chains), F.xxhash64("page", "features"), max_chains
    ).toArrow()
    return ChainCrf.fit(sample["features"].to_pylist(), sample["labels"].to_pylist())


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a ``text`` column with all content blocks of ``html``, space-separated in document order.

    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a
    best-effort basis, with no limit on length or nesting depth. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, model) for html in html_batch.to_pylist()], pa.string()
        )

    return with_struct_fields(
        pages,
        F.struct(
            map_text_batches("html", "string", lambda: extract_batch).alias("text")
        ),
    )


def main_text(html: str, model: ChainCrf) -> str:
    blocks = leaf_blocks(html)
    return " ".join(
        block.text for block in compress(blocks, model.decode(block_features(blocks)))
    )


def align_blocks(texts: list[str], reference: str) -> list[bool]:
    """Return whether each block is part of the ``reference`` main text.

    Blocks are matched longest first, and shorter ones must fit between existing matches in document order.
    This avoids labelling a menu item as content just because its text also appears in the article.
    """
    reference = f" {' '.join(reference.split())} "
    labels = [False] * len(texts)
    matches = [(-1, 0, 0), (len(texts), len(reference), len(reference))]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        insert_idx = bisect(matches, (i,))
        start = reference.find(
            f" {texts[i]} ", matches[insert_idx - 1][2], matches[insert_idx][1] + 1
        )
        if start >= 0:
            matches.insert(insert_idx, (i, start, start + len(texts[i]) + 1))
            labels[i] = True
    return labels


def _build_labelled_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chains = []
        for page in batch.to_pylist():
            blocks = leaf_blocks(page["html"])
            labelled = zip(
                map(sorted, block_features(blocks)),
                align_blocks([block.text for block in blocks], page["main_text"]),
            )
            for chain in batched(labelled, MAX_CHAIN_BLOCKS):
                features, labels = zip(*chain)
                chains.append(
                    {"page": page["page"], "features": features, "labels": labels}
                )
        yield pa.RecordBatch.from_pylist(chains, CHAIN_SCHEMA)
