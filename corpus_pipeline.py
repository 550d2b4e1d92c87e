"""From raw documents to token ids: drop toxic texts and duplicates, mix the sources, encode.

Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``. Each stage's output is written to shared
storage and read back, so losing an executor only requires recomputing its tasks for one stage.

All stages process texts of any length without truncation and preserve all input columns. Empty input
produces empty output. Each stage documents how it handles nulls and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gridmorrow.llm import bpe, exact_dedup, mixing, near_dedup, queries, toxicity
from gridmorrow.session import build_session, scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it flags.

    Null and empty texts are kept. Duplicate rows get the same classification.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts without words are kept. Identical rows are either all kept or all dropped.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning rows in training order.

    Texts without words are dropped, null is treated as a separate source, and duplicate rows each count.
    """
    return mixing.mix_in_training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ``ids`` and token count ``n_tokens`` to every row. Null and empty texts have no tokens."""
    return bpe.encode_texts(docs, queries.load_production_vocabulary(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
