"""Word shingling, MinHash signatures, and executor-side comparisons for near-deduplication."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridmorrow.llm.batches import HASH_BASE, expand_ranges, lengths_to_offsets

# Signature length. The set of coordinates a text is indexed under fits in one 64-bit mask.
NUM_PERMUTATIONS = 64
SKETCH_SCHEMA = "n_shingles bigint, signature array<int>, parity binary"
PROBE_SCHEMA = "leader bigint, node bigint, partners array<bigint>, candidates bigint, distance double"
PARITY_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: two shingle sets match if their Jaccard similarity is at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``shingle_words``
    words forms one shingle. ``miss_rate`` bounds the MinHash false negative rate for pairs exactly at
    the threshold; the rate drops sharply at higher similarities.
    """

    percent: int = 75
    shingle_words: int = 5
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or self.least_matches < 1
        ):
            raise ValueError(
                f"Signatures of {NUM_PERMUTATIONS} coordinates cannot serve {self}."
            )

    @property
    def least_matches(self) -> int:
        """Minimum matching coordinates. Each matches independently, with probability equal to the similarity."""
        p = self.percent / 100
        pmf = (
            comb(NUM_PERMUTATIONS, k) * p**k * (1 - p) ** (NUM_PERMUTATIONS - k)
            for k in range(NUM_PERMUTATIONS)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute the distinct shingle count, MinHash signature and parity bitmap of each text."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 63, size=(NUM_PERMUTATIONS, 1), dtype=np.uint64
            )
            * 2
            + 1
        )
        shingle_sets = [_distinct(hashes) for hashes in self._shingle_hashes(texts)]
        columns = [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(
                [_compute_signature(hashes, multipliers) for hashes in shingle_sets],
                pa.list_(pa.int32()),
            ),
            pa.array(map(_compute_parity_bitmap, shingle_sets), pa.binary()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "signature", "parity"]
        )

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def confirm(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each pair meets the threshold, using exact Jaccard similarity on unhashed shingles."""
        results = []
        for left_text, right_text in zip(left_texts, right_texts):
            left = self.shingles(left_text.as_py())
            right = self.shingles(right_text.as_py())
            overlap = len(left & right)
            results.append(
                overlap > 0
                and 100 * overlap >= self.percent * (len(left) + len(right) - overlap)
            )
        return pa.array(results, pa.bool_())

    def merge_tiles(
        self, batches: Iterator[pa.RecordBatch], nearest_only: bool
    ) -> Iterator[pa.RecordBatch]:
        """Find candidate pairs in posting-list tiles, each given as a row with ``leader`` and ``entries``.

        Emits a row for each probe that has candidates: their count (``candidates``), their minimum
        ``distance``, and their node ids (``partners``), limited to the nearest if ``nearest_only`` is set.
        """
        min_matches = self.least_matches
        column_names = ["leader", "node", "partners", "candidates", "distance"]
        for batch in batches:
            for leader, entries in zip(batch["leader"].to_pylist(), batch["entries"]):
                probes = [
                    (
                        leader,
                        node,
                        partners[:1] if nearest_only else partners,
                        len(partners),
                        distance,
                    )
                    for node, partners, distance in self._merge(
                        entries.values, min_matches
                    )
                ]
                if probes:
                    yield pa.record_batch(
                        [pa.array(column) for column in zip(*probes)], column_names
                    )

    def _merge(
        self, entries: pa.StructArray, min_matches: int
    ) -> Iterator[tuple[int, np.ndarray, float]]:
        """Yield each probe's candidates in other components, filtered by size, parity bitmap and collision count.

        A pair that shares several posting lists is reported only by the leader group that owns the first one.
        """
        node, component, size, mask, leader_mask, is_probe, is_outsider = (
            entries.field(name).to_numpy(zero_copy_only=False)
            for name in (
                "node",
                "component",
                "n_shingles",
                "mask",
                "led",
                "is_probe",
                "is_outsider",
            )
        )
        signatures = (
            entries.field("signature")
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_PERMUTATIONS)
        )
        parities = ParityBitmaps(entries.field("parity").to_pylist())
        for probe in np.flatnonzero(is_probe):
            # Nodes outside the leader's component probe each other, so compare those pairs in one direction only.
            is_eligible = (
                ~is_probe
                & (component != component[probe])
                & (~is_outsider | (node < node[probe]))
            )
            max_differences = (
                (size + size[probe]) * (100 - self.percent) // (100 + self.percent)
            )
            members = np.flatnonzero(
                is_eligible & (np.abs(size - size[probe]) <= max_differences)
            )
            differences = parities.least_differences(probe, members)
            within_bound = differences <= max_differences[members]
            members = members[within_bound]
            differences = differences[within_bound]
            match_bits = np.packbits(
                signatures[members] == signatures[probe], bitorder="little"
            ).view("<u8")
            prefix_matches = match_bits.view(np.int64) & mask[members] & mask[probe]
            owns_first_match = (
                prefix_matches & -prefix_matches & leader_mask[probe]
            ) != 0
            is_candidate = owns_first_match & (
                np.bitwise_count(match_bits) >= min_matches
            )
            if is_candidate.any():
                distances = differences[is_candidate] / (
                    size[members[is_candidate]] + size[probe]
                )
                yield node[probe], node[members[is_candidate]][
                    np.argsort(distances, kind="stable")
                ], distances.min()

    def _shingle_hashes(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the 64-bit shingle hashes of each text. Each distinct word in the batch is hashed once."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        word_counts = np.bincount(
            pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
            minlength=len(texts),
        )
        encoded = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]

        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        starts, text_idx = expand_ranges(
            lengths_to_offsets(word_counts)[:-1], shingle_counts
        )
        hashes = np.zeros(len(starts), np.uint64)
        text_lengths = word_counts[text_idx]
        for i in range(self.shingle_words):
            hashes = (
                hashes + word_hashes.take(starts + i, mode="clip") * (i < text_lengths)
            ) * np.uint64(HASH_BASE)
            hashes ^= hashes >> np.uint64(32)
        return np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1])


class ParityBitmaps:
    """Parity bitmap filter (Sandes et al., 2017). Bitmaps of different widths are XOR-folded to the narrowest."""

    def __init__(self, bitmaps: list[bytes]):
        self._bitmaps = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
        self._widths = np.array([len(bitmap) for bitmap in self._bitmaps])
        self._folded: dict[int, np.ndarray] = {}

    def least_differences(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a lower bound on the symmetric difference between the probe's and each candidate's shingles.

        Shared shingles flip the same bit in both bitmaps, so each differing bit implies an unshared shingle.
        """
        width = self._widths[candidates].min(initial=self._widths[probe])
        if width not in self._folded:
            foldable = (
                bitmap.reshape(-1, width)
                for bitmap in self._bitmaps
                if len(bitmap) >= width
            )
            self._folded[width] = np.array(
                [np.bitwise_xor.reduce(chunks) for chunks in foldable]
            )
        folded = self._folded[width]
        row_idx = np.cumsum(self._widths >= width) - 1
        return np.bitwise_count(
            folded[row_idx[candidates]] ^ folded[row_idx[probe]]
        ).sum(axis=1)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))


def _compute_signature(
    hashes: np.ndarray, multipliers: np.ndarray, chunk_size: int = 2048
) -> np.ndarray:
    """Return the low 32 bits of the minimum product per multiplier, since a minimum's high bits are mostly zero."""
    min_hashes = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), chunk_size):
        np.minimum(
            min_hashes,
            (multipliers * hashes[start : start + chunk_size]).min(axis=1),
            out=min_hashes,
        )
    return min_hashes.astype(np.int32)


def _compute_parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap with a power-of-two width by flipping one bit per shingle."""
    width = 1 << max(PARITY_BITS_PER_SHINGLE * len(hashes), 63).bit_length()
    flip_counts = np.bincount(hashes.view(np.int64) & (width - 1), minlength=width)
    return np.packbits(flip_counts.astype(np.uint8) & 1, bitorder="little").tobytes()
