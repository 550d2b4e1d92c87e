"""Test keyed tables, stage result reuse, session defaults and the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from gridmorrow import session
from gridmorrow.guards import SchemaError
from gridmorrow.periods import Period, to_instant
from gridmorrow.sources.keyed_table import MAX_LIVE_VERSIONS, KeyedTable
from gridmorrow.sources.store import Store
from tests.samples import collect_as_dict

SCHEMA = "at timestamp, value int, note string"
JANUARY, FEBRUARY, MARCH = (to_instant(f"2026-0{month}-15") for month in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda values: spark.createDataFrame(
        [(timestamp, value, "note") for timestamp, value in values.items()], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    return KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["at"],
        "at",
        lambda: rows({JANUARY: 1, FEBRUARY: 2}),
    )


def content(df) -> dict:
    return collect_as_dict(df, "at", "value")


def test_upsert_keeps_latest_value_and_preserves_earlier_snapshot(table, rows):
    table.upsert(rows({FEBRUARY: None, MARCH: 3}))
    snapshot_df = table.read()
    table.upsert(rows({MARCH: 4}))
    table.upsert(rows({}))
    assert content(table.read()) == {JANUARY: 1, FEBRUARY: None, MARCH: 4}
    assert content(snapshot_df) == {JANUARY: 1, FEBRUARY: None, MARCH: 3}
    assert content(table.read(Period(end=FEBRUARY), Period(MARCH))) == {
        JANUARY: 1,
        MARCH: 4,
    }


def test_deleted_keys_stay_deleted_after_compaction_and_can_be_reinserted(
    table, rows, tmp_path
):
    table.upsert(rows({JANUARY: 8, MARCH: 9}))
    table.upsert(rows({JANUARY: 0, MARCH: 3}), withdraw=F.col("value") == 0)
    paths_before = set(tmp_path.rglob("*"))
    table.compact()
    assert content(table.read()) == {FEBRUARY: 2, MARCH: 3}
    assert all("version=3" in path for path in table.read().inputFiles())
    assert paths_before <= set(tmp_path.rglob("*"))
    table.upsert(rows({JANUARY: 5}))
    assert content(table.read()) == {JANUARY: 5, FEBRUARY: 2, MARCH: 3}


def test_only_partitions_over_version_limit_are_compacted(table, rows):
    table.upsert(rows({JANUARY: 7}))
    for value in range(MAX_LIVE_VERSIONS + 2):
        table.upsert(rows({MARCH: value}))
    assert table.live_versions() == {
        "2026-01-01": [1],
        "2026-03-01": [MAX_LIVE_VERSIONS + 3, MAX_LIVE_VERSIONS + 4],
    }
    assert content(table.read()) == {
        JANUARY: 7,
        FEBRUARY: 2,
        MARCH: MAX_LIVE_VERSIONS + 1,
    }


def test_failed_upsert_commits_no_rows(table, rows):
    failing_df = rows({JANUARY: 7, MARCH: 8}).withColumn(
        "note", F.when(F.col("value") == 8, F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    table.upsert(rows({MARCH: 9}))
    assert content(table.read()) == {JANUARY: 1, FEBRUARY: 2, MARCH: 9}


def test_upsert_rejects_missing_columns_unless_preserved(table, rows):
    without_note_df = rows({JANUARY: 5, MARCH: 6}).drop("note")
    with pytest.raises(SchemaError, match="note"):
        table.upsert(without_note_df)
    assert collect_as_dict(
        table.upsert(without_note_df, keep=["note"]), "value", "note"
    ) == {5: "note", 6: None}


def test_completed_stage_is_not_rerun(spark, tmp_path, store_dir):
    assert (
        Store(spark, tmp_path, store_dir).once("stage", lambda: spark.range(2)).count()
        == 2
    )
    assert (
        Store(spark, tmp_path, store_dir)
        .once("stage", lambda: pytest.fail("ran twice"))
        .count()
        == 2
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark, tmp_path):
    checkpoint_root = session.get_checkpoint_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.is_relative_to(urlparse(checkpoint_root).path)
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))
    checkpointed_df = session.checkpointed(spark.range(3))
    assert (
        set(checkpoint_dir.glob("rdd-*")) - checkpoints_before
        and checkpointed_df.count() == 3
    )
    assert Store(spark, tmp_path).folder.startswith(checkpoint_root)


def test_defaults_preserve_session_config_and_are_unset_on_exit(spark):
    configured_key = session.PARTITIONS_SETTING
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session.defaulting_to(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "4",
            "99",
        )
    assert spark.conf.get(unset_key, None) is None


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={session.CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert session.get_checkpoint_dir(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_creates_temporary_checkpoint_dir_once():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: "".join(checkpoint_dirs),
        setCheckpointDir=checkpoint_dirs.append,
    )
    unconfigured_spark = SimpleNamespace(sparkContext=context, conf={})
    assert (
        [session.get_checkpoint_dir(unconfigured_spark)]
        == [session.get_checkpoint_dir(unconfigured_spark)]
        == checkpoint_dirs
    )
    assert Path(checkpoint_dirs[0]).is_dir()
