import pytest

import corpus_pipeline
from gridmorrow.llm import queries
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    documents,
    collect_rows,
    generate_text,
    read_sample_table,
    get_preserved_columns,
    with_colliding_columns,
)


def test_each_stage_consumes_previous_stage_output(
    spark, small_inputs, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda *_: str(tmp_path))
    encoded_rows = collect_rows(corpus_pipeline.run(spark, small_inputs))
    input_df = queries.read_table(spark, small_inputs, "documents")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == input_df.dtypes for stage_df in stage_dfs)

    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [row["doc_id"] for row in collect_rows(stage_df)] for stage_df in stage_dfs
    )
    text_by_id = {row["doc_id"]: row["text"] for row in collect_rows(input_df)}
    assert (
        set(text_by_id)
        > set(non_toxic_ids)
        > set(exact_dedup_ids)
        > set(near_dedup_ids)
        > set(mixed_ids)
    )
    labels = read_sample_table(small_inputs, "labels")
    assert sum(
        (label["doc_id"] in non_toxic_ids) != label["toxic"] for label in labels
    ) >= 0.98 * len(labels)
    assert sorted(text_by_id[doc_id] for doc_id in exact_dedup_ids) == sorted(
        {text_by_id[doc_id] for doc_id in non_toxic_ids}
    )
    assert len(mixed_ids) > len(set(mixed_ids))
    assert sorted(row["doc_id"] for row in encoded_rows) == sorted(mixed_ids)
    assert all(row["n_tokens"] == len(row["ids"]) > 0 for row in encoded_rows)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [None, 1, 1, 2, 3, 4]),
        ("exact_dedup", [None, 1, 3, 4]),
        ("near_dedup", [None, 1, 1, 2, 3, 4]),
        ("mix_sources", [None, 1, 1, 4]),
        ("bpe_encode", [None, 1, 1, 2, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tiny_inputs, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (None, generate_text(9)),
        (1, "a b"),
        (1, "a b"),
        (2, None),
        (3, ""),
        (4, "of " * 200_000),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    result = collect_rows(stage(spark, docs_df, tiny_inputs), "doc_id")
    assert [row["doc_id"] for row in result] == kept
    assert get_preserved_columns(result[0]) >= set(COLLIDING_COLUMNS) - {"ids"}
    assert stage(spark, documents(spark, []), tiny_inputs).count() == 0
