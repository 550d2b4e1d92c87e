"""NumPy utilities for vectorized, character-level processing of Arrow text batches within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridmorrow.llm.expressions import sanitize_utf8
from gridmorrow.session import apply_default_settings

# Intermediate arrays take tens of bytes per character, so batches are processed in slices of about this size.
SLICE_BYTES = 1 << 19
# By default Spark sends up to 64 MB of text per batch. The buffers are off-heap and retained for reuse by both
# the JVM and Python, so large batches permanently cost each executor hundreds of MB.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15

BatchFunction = Callable[[pa.Array], pa.Array]


def map_text_batches(
    column: str, result_type: str, make_batch_fn: Callable[[], BatchFunction]
) -> Column:
    """Apply a batch function to a text column, one slice of rows at a time.

    ``make_batch_fn`` is called once per task to create the function, which receives nulls as empty strings.
    If the session has no Arrow batch size configured, a small one is set and left in place, because Spark
    only reads the setting at execution time.
    """
    apply_default_settings(SparkSession.active(), SMALL_BATCH_CONF)

    @F.arrow_udf(result_type)
    def map_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for texts in batches:
            yield pa.concat_arrays(
                [batch_fn(text_slice) for text_slice in iter_slices(texts)]
            )
        pa.default_memory_pool().release_unused()

    return map_texts(sanitize_utf8(column))


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES`` without splitting any text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position in the given ranges and the index of the range it belongs to."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
        range_ids,
    )


class CodePoints:
    """A text represented as an array of Unicode code points."""

    def __init__(self, text: str):
        self.values = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
        self._occurring = np.flatnonzero(np.bincount(self.values))
        self._alphabet = pa.array(map(chr, self._occurring), pa.string())

    def mapped(self, char_fn: BatchFunction) -> np.ndarray:
        """Apply ``char_fn`` to every character, evaluating each distinct character only once."""
        results = char_fn(self._alphabet).to_numpy(zero_copy_only=False)
        lookup = np.zeros(self._occurring.max(initial=0) + 1, results.dtype)
        lookup[self._occurring] = results
        return lookup[self.values]


class TokenizedBatch:
    """A batch of texts split into words (runs of letters), with a 64-bit rolling hash for any substring.

    Positions are code point offsets into the newline-joined texts, including a leading and trailing newline.
    Hashes are case-insensitive and treat non-letters as spaces, so a substring may include word boundaries.
    """

    def __init__(self, texts: pa.Array):
        self.points = CodePoints("\n".join(["", *texts.to_pylist(), ""]))
        self.text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
        folded = self.points.mapped(_fold_case)
        boundaries = np.flatnonzero(np.diff(folded != ord(" "))) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.words_per_text = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.text_of_word = np.repeat(np.arange(len(texts)), self.words_per_text)
        self._sums = np.zeros(len(folded) + 1, np.uint64)
        np.cumsum(_powers(HASH_BASE, len(folded)) * folded, out=self._sums[1:])
        self._unshift = _powers(pow(HASH_BASE, -1, 1 << 64), len(folded))

    def keys(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent polynomial hash of each substring."""
        return ((self._sums[ends] - self._sums[starts]) * self._unshift[starts]).view(
            np.int64
        )

    def word_keys(self) -> np.ndarray:
        """Return the hash of each word, including the boundary character on each side."""
        return self.keys(self.starts - 1, self.ends + 1)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the hashes that :class:`TokenizedBatch` computes for these strings wherever they occur."""
    batch = TokenizedBatch(strings)
    return batch.keys(batch.text_starts[:-1], batch.text_starts[1:] - 1)


def _fold_case(characters: pa.Array) -> pa.Array:
    folded = pc.if_else(
        pc.match_substring_regex(characters, r"[\p{L}\p{M}]"),
        pc.utf8_lower(characters),
        " ",
    )
    return pa.array(map(ord, folded.to_pylist()), pa.uint32())


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
