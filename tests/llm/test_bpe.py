import os
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridmorrow.llm import queries
from gridmorrow.llm.bpe import Encoder, decode_ids, encode_texts, load_vocabulary
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    documents,
    collect_rows,
    generate_text,
    read_sample_table,
    get_preserved_columns,
    with_colliding_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"'stdm aA1!=\n\t\r\x00\x1c\x85\xa0²é́中😀",
    "re",
    "ve",
    "ll",
    " ",
    "aaa",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.load_production_vocabulary(spark)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )


def encode_with_reference(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_encoding_matches_reference_on_random_texts_and_unicode_planes(
    vocabulary, library
):
    rng = Random(6)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(10_000)
    ]
    chars = [
        chr(code_point)
        for code_point in range(0x33500)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += ["".join(f"a{char}'s" for char in chars[start::50]) for start in range(50)]
    assert Encoder(vocabulary).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference(library, texts)


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, library):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "a" * 300_001,
        " " * 50_000 + "x",
        generate_text(120_000),
    ]
    rows = collect_rows(
        decode_ids(encode_texts(documents(spark, texts), vocabulary), vocabulary),
        "doc_id",
    )
    assert [row["ids"] for row in rows] == encode_with_reference(library, texts)
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = Random(7)
    sequences = [
        [rng.choice([rng.randrange(300), 50_256, 70_000]) for _ in range(12)]
        for _ in range(200)
    ]
    table = pa.table(
        {"ids": pa.array([*sequences, None, [], [None, -3]], pa.list_(pa.int32()))}
    )
    decoded = [
        row["decoded"]
        for row in collect_rows(decode_ids(spark.createDataFrame(table), vocabulary))
    ]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "",
        "",
    ]


def test_handles_edge_case_tables_and_rejects_unsupported_vocabulary(spark, vocabulary):
    assert encode_texts(documents(spark, []), vocabulary).count() == 0
    first, second = collect_rows(
        encode_texts(
            with_colliding_columns(documents(spark, [(None, "Hello")] * 2)), vocabulary
        )
    )
    assert (
        first == second
        and first["n_tokens"] == 1
        and get_preserved_columns(first) == set(COLLIDING_COLUMNS) - {"ids"}
    )
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_round_trip_query_matches_reference(spark, small_inputs, library):
    texts = [
        row["text"]
        for row in sorted(
            read_sample_table(small_inputs, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    rows = collect_rows(queries.token_round_trip(spark, small_inputs), "doc_id")
    for row, text, ids in zip(
        rows, texts, encode_with_reference(library, texts), strict=True
    ):
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        assert [row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]] == [
            len(ids),
            *digests,
        ]
