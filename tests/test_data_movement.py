"""Tests for job shuffle volume when no table is small enough to broadcast."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from gridmorrow.jobs import materialize, registered
from gridmorrow.operators import days, sieve
from gridmorrow.sources.store import Store
from tests import samples
from tests.test_registered import bundle, trees

FIRST, LAST = date(2026, 1, 1), date(2026, 2, 28)
DAYS = [FIRST + timedelta(days=offset) for offset in range((LAST - FIRST).days + 1)]
HOUR_COUNT = len(samples.instants(FIRST, LAST))


@pytest.fixture
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffling(spark):
    """Provide a function that runs an action and returns its result and the number of shuffle records written."""
    scala_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_records(stage_id: int) -> int:
        stage_info = spark.sparkContext.statusTracker().getStageInfo(stage_id)
        return (
            scala_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            if stage_info
            else 0
        )

    def measure_shuffle(action):
        first_stage_id = scala_context.dagScheduler().nextStageId()
        result = action()
        scala_context.listenerBus().waitUntilEmpty()
        return result, sum(
            map(
                get_shuffle_write_records,
                range(first_stage_id, scala_context.dagScheduler().nextStageId()),
            )
        )

    return measure_shuffle


def test_storing_features_avoids_shuffling_hourly_rows(
    large, inputs, store_dir, shuffling
):
    input_dir = inputs(
        raw_load=samples.readings(FIRST, LAST), raw_weather=samples.weather(FIRST, LAST)
    )
    store = Store(large, input_dir, store_dir)
    features_df = materialize.derive_features(store, for_writing=True).accepted
    written_df, shuffle_records = shuffling(
        lambda: materialize.store_features(store, features_df)
    )
    assert written_df.count() == HOUR_COUNT - 7 * 24
    assert 0 < shuffle_records < HOUR_COUNT / 2


def test_reading_feature_version_does_not_merge_other_versions(
    large, inputs, store_dir, shuffling
):
    store = Store(large, inputs(raw_load=samples.readings(FIRST, LAST)), store_dir)
    features_df = materialize.derive_features(store).accepted.checkpoint()
    other_feature_set = materialize.FeatureSet("v2: 50%/a")
    for feature_set in (materialize.CURRENT_FEATURE_SET, other_feature_set):
        materialize.store_features(store, features_df, feature_set=feature_set)
    materialize.store_features(
        store, features_df.filter("month = 2").withColumn("actual_load_mw", F.lit(-1.0))
    )
    unchanged_rows, shuffle_records = shuffling(
        materialize.read_stored_features(
            store, version=other_feature_set.version
        ).collect
    )
    assert (sorted(unchanged_rows), shuffle_records) == (
        sorted(features_df.collect()),
        0,
    )
    labels = samples.collect_column(
        materialize.read_stored_features(store), "actual_load_mw"
    )
    assert (len(labels), labels.count(-1.0)) == (HOUR_COUNT - 7 * 24, 28 * 24)


@pytest.fixture
def labeled(large, inputs, store_dir):
    input_dir = inputs(
        raw_load=samples.readings(FIRST, LAST), raw_weather=samples.weather(FIRST, LAST)
    )
    return materialize.derive_features(
        Store(large, input_dir, store_dir)
    ).accepted.checkpoint()


def test_read_after_upsert_shuffles_only_updated_days(
    large, inputs, store_dir, shuffling
):
    table = Store(
        large, inputs(raw_load=samples.readings(FIRST, LAST)), store_dir
    ).raw_load
    updates = [samples.reading(f"2026-0{month}-15 12:00", -1.0) for month in (1, 2)]
    table.upsert(
        large.createDataFrame(samples.to_arrow_table("raw_load", updates)).withColumn(
            "line_id", F.lit(1)
        )
    )
    rows, shuffle_records = shuffling(table.read().collect)
    assert (len(rows), sum(row.actual_load_mw == -1 for row in rows)) == (HOUR_COUNT, 2)
    assert shuffle_records < 3 * 24


def test_day_selection_filters_scan_when_too_large_to_broadcast(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(days, "BYTES_PER_DAY", days.BROADCAST_BYTES)
    selected_days_df = spark.createDataFrame(
        [("A", date(2026, 1, 2))], "series_key string, local_date date"
    )
    assert (
        days.DaySelection(selected_days_df)
        .narrow(frame("raw_load", samples.readings(FIRST, LAST)))
        .count()
        == 24
    )


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_BYTES", 2 * sieve.BYTES_PER_WORD)
    df = spark.range(1000).selectExpr("id", "nullif(id, 0) AS key")
    bloom_filter = sieve.BloomFilter(df.filter("id < 100"), "key")
    candidate_ids, excluded_ids = (
        samples.collect_column(filter_fn(df), "id")
        for filter_fn in (bloom_filter.possible, bloom_filter.ruled_out)
    )
    assert set(range(100)) < set(candidate_ids) and excluded_ids
    assert sorted(candidate_ids + excluded_ids) == list(range(1000))


def make_daily_runs() -> dict[str, list[dict]]:
    return {
        "forecast_runs": [samples.run(str(day), day) for day in DAYS],
        "forecast_values": [
            row for day in DAYS for row in samples.values(str(day), day)
        ],
    }


def test_reissue_shuffle_volume_is_proportional_to_served_hours(
    large, inputs, store_dir, shuffling
):
    series_keys = "A", "B", "C"
    input_dir = inputs(
        load_series=list(map(samples.area, series_keys)),
        raw_load=samples.readings(FIRST, LAST),
        raw_weather=samples.weather(FIRST, LAST),
        model_versions=[samples.version("a")],
        model_bundles=[bundle("a")],
        model_trees=trees("a"),
    )
    rows, shuffle_records = shuffling(
        lambda: registered.reissue(
            Store(large, input_dir, store_dir), FIRST, LAST
        ).collect()
    )
    assert len(rows) == len(series_keys) * HOUR_COUNT
    assert sum(row.point_forecast_mw is not None for row in rows) == HOUR_COUNT - 7 * 24
    assert shuffle_records < 6 * HOUR_COUNT
