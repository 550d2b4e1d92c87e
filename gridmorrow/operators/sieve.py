"""Prefilter rows at scan time against a key set that is too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIEVE_BYTES = 32 * 2**20
# Memory footprint of one 64-bit word stored as a row of a broadcast table.
BYTES_PER_WORD = 64


class BloomFilter:
    """A single-hash Bloom filter over the keys in ``keys_df``, stored in a table capped at ``SIEVE_BYTES``.

    There are no false negatives. Hash collisions cause false positives, which become more likely as the
    filter fills, so an exact join must follow. The keys must have the same types on both sides.
    """

    def __init__(self, keys_df: DataFrame, *keys: Column | str):
        key_hash = F.xxhash64(*keys)
        word_index = F.pmod(F.shiftright(key_hash, 6), SIEVE_BYTES // BYTES_PER_WORD)
        bit_index = F.pmod(key_hash, 64).cast("int")
        bitmask = F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
        self._words = F.broadcast(
            keys_df.groupBy(word_index.alias("sieve_word")).agg(
                bitmask.alias("sieve_bits")
            )
        )
        self._matches = (word_index == F.col("sieve_word")) & (
            F.getbit("sieve_bits", bit_index) == 1
        )

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set, including false positives."""
        return rows.join(self._words, self._matches, "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the set, the complement of :meth:`possible`."""
        return rows.join(self._words, self._matches, "left_anti")
