"""Tests for feature versions that use different time zones."""

from datetime import timedelta
from zoneinfo import ZoneInfo

import pytest
from gridmorrow.jobs import materialize
from gridmorrow.jobs.materialize import FeatureSet
from gridmorrow.periods import Period
from gridmorrow.plans import features
from gridmorrow.plans.features_sql import LABELED_FEATURES
from gridmorrow.settings import LAG_1D
from tests.samples import AUTUMN, SPRING, readings, collect_rows

HELSINKI = "Europe/Helsinki"
SECOND = "calendar_load_v2"


@pytest.mark.parametrize(
    ("change", "hours", "slot"),
    [(SPRING, [0, 1, 2, 4, 5], 10), (AUTUMN, [0, 1, 2, 3, 3], 9)],
    ids=["spring", "autumn"],
)
def test_features_follow_dst_transitions_of_configured_time_zone(
    spark, inputs, change, hours, slot
):
    def square_local_hour(timestamp) -> float:
        return float(timestamp.astimezone(ZoneInfo(HELSINKI)).hour ** 2)

    input_dir = inputs(
        raw_load=readings(
            change - timedelta(days=9), change + timedelta(days=1), square_local_hour
        )
    )
    features_df = features.labeled_features(spark, input_dir, time_zone=HELSINKI)
    dst_day_rows, next_day_rows = (
        collect_rows(
            features_df.filter(Period(day, zone=HELSINKI).contains("valid_at"))
        )
        for day in (change, change + timedelta(days=1))
    )
    assert [row["hour"] for row in dst_day_rows[:5]] == hours
    assert [row[LAG_1D] for row in next_day_rows[:5]] == [0, 1, 4, slot, 16]


def test_rejects_time_zones_incompatible_with_hourly_grid():
    FeatureSet("west", "America/New_York")
    for time_zone in ("Asia/Kolkata", "America/Havana", "America/Santiago"):
        with pytest.raises(ValueError, match="whole hours"):
            FeatureSet("other", time_zone)
