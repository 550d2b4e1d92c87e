"""Merge-on-read upserts on plain Parquet, without rewriting existing files."""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime, time

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmorrow.functions.clock import utc_date
from gridmorrow.guards import require_columns
from gridmorrow.operators.ranking import max_row_per_key, upsert_rows
from gridmorrow.operators.sieve import BloomFilter
from gridmorrow.periods import ALL_TIME, Period, in_any_period
from gridmorrow.sources import files

# A month partition is compacted as soon as it has more live versions than this.
MAX_LIVE_VERSIONS = 8
# The single month partition used by tables without a time column.
DEFAULT_PARTITION_DATE = date(1970, 1, 1)
_MANIFEST_FILE = "_live.json"

# Maps the first day of each month to the versions that contain its live rows.
LiveVersions = dict[str, list[int]]


class KeyedTable:
    """A versioned table with last-write-wins semantics per key.

    An upsert atomically writes only the incoming rows as a new version, so its cost scales with the
    size of the change. A read merges the versions onto ``seed``, an existing base table that is
    never modified, and returns a snapshot that is unaffected by later writes.

    Versions are partitioned by the month of ``time_column``, which the key must determine, and then by
    ``partitions``. The latest version's manifest lists the live versions for each month. A read scans
    only the months it needs, and joins or deduplicates only those that have changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        time_column: str | None = None,
        seed: Callable[[], DataFrame | None] = lambda: None,
        partitions: Sequence[str] = (),
    ):
        self.spark = spark
        self.keys = list(keys)
        self.time_column = time_column
        self._types = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema)
        }
        self._versions = files.VersionedDirectory(spark, folder)
        self._seed = seed
        self._partitions = ["utc_month", *partitions]

    @property
    def columns(self) -> list[str]:
        return list(self._types)

    def live_versions(self) -> LiveVersions:
        latest_path = self._versions.newest()
        return (
            json.loads(files.read_text(self.spark, f"{latest_path}/{_MANIFEST_FILE}"))
            if latest_path
            else {}
        )

    def read(self, *periods: Period, partition: str | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those whose time column falls in any of ``periods``.

        ``partition`` filters on the first column in ``partitions``, which must be part of the key. Versions
        without that partition cannot replace its rows, so they are pruned before the scan and merge.
        """
        live_versions = {
            month: versions
            for month, versions in self.live_versions().items()
            if not periods or any(map(_month_to_period(month).overlaps, periods))
        }
        if partition is None:
            return self._merged(live_versions, periods)
        matching_versions = {
            month: [v for v in versions if self._holds(v, month, partition)]
            for month, versions in live_versions.items()
        }
        df = self._merged(
            {
                month: versions
                for month, versions in matching_versions.items()
                if versions
            },
            periods,
        )
        return df.filter(F.col(self._partitions[1]) == partition)

    def _holds(self, version: int, month: str, partition: str) -> bool:
        folder = f"{self._versions.folder}/version={version}/utc_month={month}"
        return files.has_partition(self.spark, folder, self._partitions[1], partition)

    def _merged(
        self, live_versions: LiveVersions, periods: Sequence[Period]
    ) -> DataFrame:
        seed_df = self._seed()
        if seed_df is None:
            return self._kept(self._changes(live_versions, periods))
        base_df = self._conformed(self._during(seed_df, periods))
        if not live_versions:
            return base_df
        is_timestamp = self._types.get(self.time_column) == "timestamp"
        in_changed_month = (
            in_any_period(_merge_adjacent_months(live_versions), self.time_column)
            if is_timestamp
            else self._month().cast("string").isin(*live_versions)
        )
        if (
            is_timestamp
            and periods
            and all(
                any(
                    month_range.covers(period)
                    for month_range in _merge_adjacent_months(live_versions)
                )
                for period in periods
            )
        ):
            # All requested rows fall in changed months. A literal predicate avoids a redundant scan of the seed.
            in_changed_month = F.lit(True)
        candidate_df = base_df.filter(in_changed_month)
        unchanged_df = base_df.filter(~in_changed_month)
        if is_timestamp and self.time_column in self.keys:
            # Changes span consecutive hours, so a day-level Bloom filter identifies seed rows that can skip the join.
            entity_keys = (key for key in self.keys if key != self.time_column)
            changed_days_filter = BloomFilter(
                self._during(self._scan(live_versions), periods),
                *entity_keys,
                utc_date(self.time_column),
            )
            candidate_df, unchanged_df = changed_days_filter.possible(
                candidate_df
            ), unchanged_df.union(changed_days_filter.ruled_out(candidate_df))
        merged_df = upsert_rows(
            candidate_df.withColumn("withdrawn", F.lit(False)),
            self._changes(live_versions, periods),
            self.keys,
        )
        return self._kept(merged_df).union(unchanged_df)

    def upsert(
        self,
        df: DataFrame,
        withdraw: Column | None = None,
        keep: Sequence[str] = (),
        period: Period = ALL_TIME,
        rebalance: bool = True,
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the written rows.

        Rows matching ``withdraw`` are written as tombstones that delete their keys. Columns in ``keep``
        retain their stored values, looked up within ``period``, instead of being taken from ``df``.
        Disable ``rebalance`` to skip the shuffle when the input partitions are already well sized.
        """
        if keep:
            df = df.drop(*keep).join(
                self.read(period).select(*self.keys, *keep), self.keys, "left"
            )
        require_columns(df, self.columns, f"Rows for {self._versions.folder}")
        changes_df = df.withColumn(
            "withdrawn", F.lit(False) if withdraw is None else withdraw
        )
        written_versions = self._write(changes_df, self.live_versions(), rebalance)
        self.compact(MAX_LIVE_VERSIONS)
        return self._kept(self._scan(written_versions))

    def compact(self, max_versions: int = 1) -> None:
        """Compact each month that has more than ``max_versions`` live versions. Other months are not read.

        Superseded versions are retained for in-flight readers; cleanup is left to the
        file system's retention policy.
        """
        live_versions = self.live_versions()
        versions_to_compact = {
            month: live_versions.pop(month)
            for month in list(live_versions)
            if len(live_versions[month]) > max_versions
        }
        if versions_to_compact:
            self._write(self._changes(versions_to_compact), live_versions)

    def _write(
        self, df: DataFrame, previous_versions: LiveVersions, rebalance: bool = True
    ) -> LiveVersions:
        """Commit a new version on top of ``previous_versions`` and return only the new manifest entries."""
        output_df = self._conformed(df, "withdrawn").withColumn(
            "utc_month", self._month()
        )
        with self._versions.new() as path:
            # Without the rebalance every task would write a file for every month.
            writer = (
                output_df.hint("rebalance", "utc_month")
                if rebalance and self.time_column
                else output_df
            ).write
            writer.option(files.SUCCESS_MARKER_SETTING, "false").partitionBy(
                self._partitions
            ).parquet(path)
            version = int(path.rpartition("=")[2])
            written_versions = {
                month: [version]
                for month in files.list_partition_values(self.spark, path, "utc_month")
            }
            live_versions = {
                month: previous_versions.get(month, [])
                + written_versions.get(month, [])
                for month in previous_versions | written_versions
            }
            files.write_text(
                self.spark,
                f"{path}/{_MANIFEST_FILE}",
                json.dumps(live_versions, sort_keys=True),
            )
        return written_versions

    def _month(self) -> Column:
        if self.time_column is None:
            return F.lit(DEFAULT_PARTITION_DATE)
        is_date = self._types[self.time_column] == "date"
        return F.trunc(
            self.time_column if is_date else utc_date(self.time_column), "month"
        )

    def _changes(
        self, live_versions: LiveVersions, periods: Sequence[Period] = ()
    ) -> DataFrame:
        """Return the latest record for each key in the given months, including tombstones."""
        multi_version_months = {
            month: versions
            for month, versions in live_versions.items()
            if len(versions) > 1
        }
        single_version_df = self._during(
            self._scan(
                {
                    month: live_versions[month]
                    for month in live_versions.keys() - multi_version_months
                }
            ),
            periods,
        )
        if not multi_version_months:
            return single_version_df
        return single_version_df.unionByName(
            max_row_per_key(
                self._during(self._scan(multi_version_months), periods),
                self.keys,
                ["version"],
            )
        )

    def _scan(self, live_versions: LiveVersions) -> DataFrame:
        fields = self._types | {"withdrawn": "boolean", "version": "bigint"}
        if not live_versions:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in fields.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        folder = self._versions.folder
        paths = [
            f"{folder}/version={version}/utc_month={month}"
            for month in sorted(live_versions)
            for version in live_versions[month]
        ]
        reader = self.spark.read.schema(
            ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
        )
        return reader.option("basePath", folder).parquet(*paths).selectExpr(*fields)

    def _during(self, df: DataFrame, periods: Sequence[Period]) -> DataFrame:
        return df.filter(in_any_period(periods, self.time_column)) if periods else df

    def _kept(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter("NOT withdrawn").selectExpr(*self.columns)

    def _conformed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Cast ``df`` to the table schema, filling missing columns with nulls."""
        input_columns = set(df.columns)
        cast_exprs = [
            f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in self._types.items()
        ]
        return df.selectExpr(*cast_exprs, *extra_columns)


def _month_to_period(month: str) -> Period:
    start = datetime.combine(date.fromisoformat(month), time.min, UTC)
    return Period(start, start + relativedelta(months=1))


def _merge_adjacent_months(months: Iterable[str]) -> list[Period]:
    """Merge consecutive months into contiguous periods for use as scan filters."""
    periods: list[Period] = []
    for period in map(_month_to_period, sorted(months)):
        is_adjacent = periods and periods[-1].end == period.start
        periods.append(
            Period(periods.pop().start, period.end) if is_adjacent else period
        )
    return periods
