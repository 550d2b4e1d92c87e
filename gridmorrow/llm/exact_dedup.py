"""Exact deduplication using stateful streaming over an append-only directory of Parquet files.

RocksDB keeps one entry per SHA-256 digest, with no expiry: the row count, and the id and locator
(file path and row index) of the canonical row to keep. The state holds no text. When a digest repeats,
both texts are fetched by locator and compared byte for byte, so a hash collision never drops a row.

A later row with a larger id becomes its group's canonical row, so matches are verified in a single pass
against the final canonical row once the stream has caught up. Only built-in functions are used, and partial
aggregation combines duplicates before they reach the state store, so a huge group costs it no more than a pair.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.llm.expressions import null_to_empty
from gridmorrow.llm.frames import (
    broadcast_if_small,
    restore_input_columns,
    stash_input_columns,
)
from gridmorrow.session import (
    PARTITIONS_SETTING,
    ROCKSDB_STATE_SETTINGS,
    checkpointed,
    defaulting_to,
    scratch_folder,
    get_partition_count,
)
from gridmorrow.sources import files

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# A journal row records either an input row (`seen` is null) or a state update for a digest.
JOURNAL_SCHEMA = "digest string, row struct<doc_id: bigint, file: string, position: bigint>, seen bigint, batch bigint"
LOCATOR_COLUMNS = ["file", "position"]
BATCH_BYTES = 64 << 30

# All state stores on an executor share one memory budget and do not preallocate disk space.
STATE_STORE_CONF = ROCKSDB_STATE_SETTINGS | {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


class DigestIndex:
    """Deduplication state for the documents at ``source``, persisted in ``index_dir`` across runs.

    ``source`` is a Parquet file or directory. Files may be added, but not modified or removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        index_dir: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = files.qualify_path(spark, source)
        self.folder = index_dir
        self.digest = digest

    def catch_up(self, batch_bytes: int = BATCH_BYTES) -> None:
        """Update the state with files added since the last call, in micro-batches of ``batch_bytes``."""
        reader = self.spark.readStream.schema(DOCUMENT_SCHEMA).option(
            "maxBytesPerTrigger", batch_bytes
        )
        docs = _with_locators(
            reader.parquet(files.to_stream_path(self.spark, self.source))
        )
        hashed = docs.select(
            self.digest(null_to_empty("text")).alias("digest"),
            F.struct("doc_id", *LOCATOR_COLUMNS).alias("row"),
        )
        state = hashed.groupBy("digest").agg(
            F.max("row").alias("row"), F.count("*").alias("seen")
        )
        journal = state.unionByName(
            hashed, allowMissingColumns=True
        ).writeStream.outputMode("update")
        writer = journal.foreachBatch(self._record).trigger(availableNow=True)
        with defaulting_to(
            self.spark,
            STATE_STORE_CONF
            | {PARTITIONS_SETTING: str(get_partition_count(self.spark))},
        ):
            query = writer.option("checkpointLocation", f"{self.folder}/state").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and the locator of each ingested row.

        Texts are compared byte for byte regardless of length, with null treated as empty. Exactly one row per
        group is kept: the one with the largest id (nulls sort lowest), with ties going to the last file and
        position. Only the ``doc_id`` and ``text`` columns are read.
        """
        journal = self._journal()
        # State values increase monotonically, so the maximum is the latest.
        state = journal.filter(F.col("seen").isNotNull()).groupBy("digest")
        state = checkpointed(
            state.agg(F.max("row").alias("keeper"), F.max("seen").alias("seen"))
        )
        hashed = journal.filter(F.col("seen").isNull()).select("digest", "row")
        assignments = checkpointed(hashed.join(state, "digest"))
        collisions = checkpointed(
            self._unlike_their_keeper(assignments.filter(F.col("seen") > 1))
        )
        resolved = (
            assignments
            if collisions.isEmpty()
            else _resolve_hash_collisions(assignments, collisions)
        )
        return resolved.select(
            "row.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            F.col("seen").alias("group_size"),
            (F.col("row") == F.col("keeper")).alias("kept"),
            "digest",
            "row.file",
            "row.position",
        )

    def _unlike_their_keeper(self, candidates: DataFrame) -> DataFrame:
        """Return hash collisions with their ``content``: rows whose bytes differ from their digest's canonical row."""
        source_docs = _with_locators(
            self.spark.read.schema(DOCUMENT_SCHEMA).parquet(self.source)
        )
        locators = candidates.select(
            "digest",
            "row.file",
            "row.position",
            (F.col("row") == F.col("keeper")).alias("holds"),
        )
        content = null_to_empty("text").cast("binary").alias("content")
        fetched = source_docs.join(broadcast_if_small(locators), LOCATOR_COLUMNS)
        fetched = checkpointed(
            fetched.select(
                "digest",
                "holds",
                F.struct("doc_id", *LOCATOR_COLUMNS).alias("row"),
                content,
            )
        )
        canonical = fetched.filter("holds").select(
            "digest", F.col("content").alias("held")
        )
        pairs = fetched.filter(~F.col("holds")).join(canonical, "digest")
        return pairs.filter(F.col("content") != F.col("held")).select(
            "digest", "row", "content"
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the journal. If Spark replays an interrupted batch, only its latest version is used."""
        with_batch_id = batch_df.withColumn("batch", F.lit(batch_id).cast("long"))
        files.VersionedDirectory(self.spark, f"{self.folder}/journal").write(
            with_batch_id
        )

    def _journal(self) -> DataFrame:
        journal_dir = f"{self.folder}/journal"
        reader = self.spark.read.schema(f"{JOURNAL_SCHEMA}, version int")
        versions = list(
            files.VersionedDirectory(self.spark, journal_dir).newest_first()
        )
        if not versions:
            return reader.parquet()
        journal = reader.option("basePath", journal_dir).parquet(*versions)
        latest_versions = checkpointed(
            journal.groupBy("batch").agg(F.max("version").alias("version"))
        )
        return journal.join(broadcast_if_small(latest_versions), "version", "left_semi")


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Build a new :class:`DigestIndex` over all documents at ``source`` and return its deduplication results."""
    index = DigestIndex(spark, source, scratch_folder(spark, "digests"))
    index.catch_up()
    return index.verdicts()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text following the rules of :meth:`DigestIndex.verdicts`, preserving all columns.

    Streaming requires a file source. A plain scan of a Parquet directory is streamed in place; any other
    DataFrame is first staged in the shared scratch directory.
    """
    spark = docs.sparkSession
    source = _find_parquet_source_dir(docs)
    if source is None:
        source = scratch_folder(spark, "landed")
        docs.write.parquet(source)
    duplicates = checkpointed(
        find_exact_duplicates(spark, source)
        .filter(~F.col("kept"))
        .select(LOCATOR_COLUMNS)
    )
    scan = spark.read.parquet(source)
    return restore_input_columns(
        stash_input_columns(scan, **_locator(scan)).join(
            broadcast_if_small(duplicates), LOCATOR_COLUMNS, "left_anti"
        ),
        docs,
    )


def _find_parquet_source_dir(docs: DataFrame) -> str | None:
    """Return the source path if ``docs`` is a full, untransformed scan of one Parquet directory, otherwise None."""
    paths = set(docs.inputFiles())
    is_plain_scan = (
        docs._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    )
    parent_dirs = {unquote(path.rpartition("/")[0]) for path in paths}
    if (
        not is_plain_scan
        or len(parent_dirs) != 1
        or not all(path.endswith(".parquet") for path in paths)
    ):
        return None
    (source_dir,) = parent_dirs
    recursive_scan = (
        docs.sparkSession.read.schema(docs.schema)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )
    reads_all_files = set(recursive_scan.inputFiles()) == paths
    return (
        source_dir
        if reads_all_files
        and docs.sparkSession.read.parquet(source_dir).dtypes == docs.dtypes
        else None
    )


def _locator(scan: DataFrame) -> dict[str, Column]:
    metadata = scan.metadataColumn("_metadata")
    return dict(zip(LOCATOR_COLUMNS, (metadata["file_path"], metadata["row_index"])))


def _with_locators(scan: DataFrame) -> DataFrame:
    return scan.withColumns(_locator(scan))


def _resolve_hash_collisions(
    assignments: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Regroup colliding rows by their full content and update the sizes of their original groups."""
    groups = checkpointed(
        collisions.groupBy("content").agg(
            F.max("row").alias("keeper"), F.count("*").alias("seen")
        )
    )
    collision_counts = checkpointed(
        collisions.groupBy("digest").agg(F.count("*").alias("leaving"))
    )
    remaining = assignments.join(collisions, "row", "left_anti").join(
        collision_counts, "digest", "left"
    )
    resized = remaining.withColumn(
        "seen", F.col("seen") - F.zeroifnull("leaving")
    ).drop("leaving")
    return resized.unionByName(collisions.join(groups, "content").drop("content"))
