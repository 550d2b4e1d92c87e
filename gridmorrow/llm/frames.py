"""DataFrame helpers shared by several operators.

When a join key may be skewed, read both sides from checkpoints or scans, never directly from an
aggregation on that key. Otherwise adaptive query execution cannot split the skewed partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.session import scratch_folder

BROADCAST_LIMIT_BYTES = 32 << 20
BYTES_PER_FIELD = 16
SAMPLE_SLACK = 100


def stash_input_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Append ``working_cols`` and rename the input columns by position to avoid name collisions."""
    return rows.select("*", *working_cols.values()).toDF(
        *map(_stashed_column_name, range(len(rows.columns))), *working_cols
    )


def restore_input_columns(
    stashed: DataFrame, original: DataFrame, **results: Column
) -> DataFrame:
    """Undo :func:`stash_input_columns` and append ``results``, replacing input columns with the same names."""
    input_cols = [
        F.col(_stashed_column_name(i)).alias(name)
        for i, name in enumerate(original.columns)
        if name.lower() not in results
    ]
    return stashed.select(
        *input_cols, *(result.alias(name) for name, result in results.items())
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column."""
    stashed = stash_input_columns(rows, result=struct)
    return restore_input_columns(
        stashed,
        rows,
        **{
            name: F.col("result")[name]
            for name in stashed.schema["result"].dataType.names
        },
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a flat DataFrame if its measured size is small, to avoid shuffling document text.

    Larger DataFrames fall back to a shuffle join, with the same result.
    """
    lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    size_bytes = (
        df.agg(F.sum(sum(lengths, F.lit(BYTES_PER_FIELD * len(df.columns))))).first()[0]
        or 0
    )
    return F.broadcast(df) if size_bytes <= BROADCAST_LIMIT_BYTES else df


def sample_by_hash(rows: DataFrame, lot: Column, size: int) -> DataFrame:
    """Return up to ``size`` rows with the smallest values of ``lot``, a 64-bit hash column.

    Rows are prefiltered on the hash, since a plain top-k would send ``size`` rows per partition to one task.
    """
    fraction = min((2 * size + SAMPLE_SLACK) / max(rows.count(), 1), 1)
    candidates = stash_input_columns(rows, lot=lot).filter(
        F.col("lot") <= int(fraction * 2**64) - 2**63 - 1
    )
    return restore_input_columns(candidates.orderBy("lot").limit(size), rows)


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to Parquet in the shared scratch folder and read them back, for iterative self-joins.

    A checkpoint inherits its plan's size estimate, which is the product of the join inputs' sizes. In a loop,
    that estimate's digit count grows exponentially until planning stalls. A Parquet scan uses the actual size.
    """
    path = scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _stashed_column_name(position: int) -> str:
    return f"input_{position}"
