"""Split labeled feature rows chronologically and validate the splits for training."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.operators.features import has_no_null
from gridmorrow.periods import Period
from gridmorrow.settings import ARCHIVE_END

Splits = Mapping[str, Period]

# Bounds are local dates. Historical splits are for model selection and evaluation; production refits on more data.
HISTORICAL_SPLITS: Splits = {
    "train": Period("2019-01-01", "2026-01-01"),
    "val": Period("2026-01-01", "2026-04-01"),
    "calibration": Period("2026-04-01", "2026-07-01"),
    "test": Period("2026-07-01", ARCHIVE_END),
}
PRODUCTION_SPLITS: Splits = {
    "train": Period("2019-01-01", "2026-07-01"),
    "calibration": Period("2026-07-01", ARCHIVE_END),
}
# Production splits with no start date, for model bundles trained on all usable history.
SERVING_SPLITS: Splits = {
    **PRODUCTION_SPLITS,
    "train": Period(end=PRODUCTION_SPLITS["train"].end),
}
PROFILES = {"historical": HISTORICAL_SPLITS, "production": PRODUCTION_SPLITS}


def require_chronological(splits: Splits) -> None:
    """Raise ``ValueError`` if there are no splits, or if they overlap or are out of order. Gaps are allowed."""
    if not splits:
        raise ValueError("There are no splits.")
    for (name, period), (next_name, next_period) in pairwise(splits.items()):
        if not (period.end and next_period.start and period.end <= next_period.start):
            raise ValueError(
                f"The split {next_name!r} does not start after {name!r} has ended."
            )


def get_overall_period(splits: Splits) -> Period:
    periods = list(splits.values())
    return Period(periods[0].start, periods[-1].end)


def assign_splits(df: DataFrame, splits: Splits) -> DataFrame:
    """Add a ``split_name`` column and drop rows that belong to no split."""
    require_chronological(splits)
    split_name = F.coalesce(
        *(F.when(period.contains("valid_at"), name) for name, period in splits.items())
    )
    return df.withColumn("split_name", split_name).filter("split_name IS NOT NULL")


def summarize_splits(
    features: DataFrame, profiles: Mapping[str, Splits], max_null_fraction: float = 0.0
) -> DataFrame:
    """Return one row per series, profile and split, including empty splits, with any failed check in ``fault``.

    A split fails the null check if the fraction of rows containing a null exceeds ``max_null_fraction``.
    Each split uses conditional aggregates, so all profiles are computed in a single pass.
    """
    for splits in profiles.values():
        require_chronological(splits)
    summaries = [
        _split_summary_struct(profile, name, period)
        for profile, splits in profiles.items()
        for name, period in splits.items()
    ]
    per_series = features.withColumn("incomplete", ~has_no_null(features)).groupBy(
        "series_key"
    )
    failure_reason = (
        F.when(F.col("row_count") == 0, "no_rows")
        .when(
            F.col("incomplete_rows") > F.col("row_count") * max_null_fraction,
            "null_values",
        )
        .when(
            clock.hours_between("first_at", "last_at") + 1 != F.col("row_count"),
            "missing_hours",
        )
    )
    exploded = per_series.agg(F.array(*summaries).alias("splits")).select(
        "series_key", F.inline("splits")
    )
    return exploded.withColumn("fault", failure_reason)


def _split_summary_struct(profile: str, split_name: str, period: Period) -> Column:
    timestamp_in_split = F.when(period.contains("valid_at"), F.col("valid_at"))
    return F.struct(
        F.lit(profile).alias("profile"),
        F.lit(split_name).alias("split_name"),
        F.count(timestamp_in_split).alias("row_count"),
        F.count(F.when(F.col("incomplete"), timestamp_in_split)).alias(
            "incomplete_rows"
        ),
        F.min(timestamp_in_split).alias("first_at"),
        F.max(timestamp_in_split).alias("last_at"),
    )
