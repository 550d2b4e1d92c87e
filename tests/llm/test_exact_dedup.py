from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gridmorrow.llm import frames
from gridmorrow.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    documents,
    collect_rows,
    get_preserved_columns,
    with_colliding_columns,
)


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    )


def collect_dedup_results(result_df) -> list[tuple]:
    return sorted(
        map(
            tuple, result_df.select("doc_id", "keep_id", "group_size", "kept").collect()
        )
    )


@pytest.fixture
def land(spark, tmp_path):
    folder = tmp_path / "landed docs"
    folder.mkdir()

    def write_batch(rows: list[tuple]) -> str:
        pq.write_table(
            documents(spark, rows).toArrow(),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )
        return str(folder)

    return write_batch


def test_state_persists_across_batches_restarts_and_batch_replay(
    spark, land, tmp_path, monkeypatch
):
    batches = [
        [(5, "a"), (1, "b"), (2, None)],
        [(3, "a"), (7, "b"), (8, "A")],
        [(9, "a"), (4, ""), (6, "a ")],
    ]
    land(batches[0])
    index = DigestIndex(spark, land(batches[1]), str(tmp_path / "index"))
    index.catch_up(batch_bytes=1)
    assert collect_dedup_results(index.verdicts()) == reference_dedup(
        batches[0] + batches[1]
    )
    assert list(tmp_path.glob("index/state/state/0/0/2.changelog"))

    original_record = DigestIndex._record

    def record_then_fail(*args):
        original_record(*args)
        raise RuntimeError("stopped before the batch was committed")

    land(batches[2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DigestIndex, "_record", record_then_fail)
        index.catch_up()
    index.catch_up()
    assert collect_dedup_results(index.verdicts()) == reference_dedup(
        batches[0] + batches[1] + batches[2]
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, land, tmp_path):
    rng = Random(2)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 4))))
        for doc_id in range(200)
    ]
    index = DigestIndex(
        spark,
        land(rows),
        str(tmp_path / "index"),
        digest=lambda text: F.length(text).cast("string"),
    )
    assert index.verdicts().count() == 0
    index.catch_up()
    assert collect_dedup_results(index.verdicts()) == reference_dedup(rows)


@pytest.mark.parametrize("broadcast_limit", [frames.BROADCAST_LIMIT_BYTES, 0])
def test_deduplicates_edge_case_rows_with_and_without_broadcast(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    long_text = "x" * 2_000_000
    rows = [
        (1, "twice"),
        (1, "twice"),
        (None, "twice"),
        (None, "alone"),
        (2, None),
        (3, ""),
    ]
    rows += [(4, long_text + "a"), (5, long_text + "b"), (6, long_text + "a")]
    deduplicated_rows = collect_rows(
        drop_exact_duplicates(with_colliding_columns(documents(spark, rows))), "doc_id"
    )
    assert [row["doc_id"] for row in deduplicated_rows] == [None, 1, 3, 5, 6]
    assert get_preserved_columns(deduplicated_rows[0]) == set(COLLIDING_COLUMNS)


def test_streams_in_place_only_for_full_directory_scans(spark, land):
    land([(1, "a"), (2, "b")])
    folder = land([(3, "a")])
    full_df = spark.read.parquet(folder)
    deduplicated_df = drop_exact_duplicates(full_df)
    assert sorted(deduplicated_df.inputFiles()) == sorted(full_df.inputFiles())
    assert [row["doc_id"] for row in collect_rows(deduplicated_df, "doc_id")] == [2, 3]
    for subset_df in (
        full_df.filter("doc_id < 3"),
        spark.read.parquet(f"{folder}/0.parquet"),
    ):
        assert [
            row["doc_id"]
            for row in collect_rows(drop_exact_duplicates(subset_df), "doc_id")
        ] == [1, 2]
