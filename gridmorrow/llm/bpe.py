"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning its bytes encode to that same pair. Each prefix of a piece (pre-token) therefore has a unique
last token: the candidate ending there that is compatible with the last token of the preceding prefix.
An Aho-Corasick automaton finds the candidates, and backtracking recovers the token ids.
Encoding is linear in the length of the piece and requires no shuffle.
"""

import json
import re
from array import array
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.llm.batches import CodePoints, lengths_to_offsets, map_text_batches
from gridmorrow.llm.frames import with_struct_fields
from gridmorrow.sources import files

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, SPACE = range(4)
WHITE_SPACE = r"[\x09-\x0D\x85\p{Z}]"
# Per-task cache limits: entries in each of the piece and pair caches, and the size of a cached piece.
MAX_CACHE_ENTRIES = 500_000
MAX_CACHED_PIECE_BYTES = 64
UNMERGED = -1


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, (left, right, result) merges in rank order, and special token ids."""

    tokens: tuple[bytes, ...]
    merges: tuple[tuple[int, int, int], ...]
    specials: dict[str, int]


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a byte-level BPE file in the JSON format of the ``tokenizers`` library."""
    config = json.loads(files.read_text(spark, path))
    _require_plain_byte_level(config)
    ids = config["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    specials = {
        token["content"]: token["id"] for token in config.get("added_tokens", [])
    }
    tokens = {
        token_id: bytes(map(char_to_byte.get, name))
        for name, token_id in ids.items()
        if name not in specials
    }
    tokens |= {token_id: name.encode() for name, token_id in specials.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = tuple((ids[left], ids[right], ids[left + right]) for left, right in pairs)
    return Vocabulary(
        tuple(tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)),
        merges,
        specials,
    )


class Encoder:
    """Per-task BPE encoder with its own Aho-Corasick automaton and caches."""

    def __init__(self, vocabulary: Vocabulary):
        self._specials = {
            name.encode(): _pack_ids([token_id])
            for name, token_id in vocabulary.specials.items()
        }
        self._size = len(vocabulary.tokens)
        self._rank_of_pair: dict[int, int] = {}
        self._pair_memo: dict[int, bool] = {}
        self._piece_memo: dict[bytes, bytes] = {}
        # (rank, left, right) for each token reachable through merges. Unreachable tokens must not be matched.
        self._origin = {
            token_id: (UNMERGED, 0, 0)
            for token_id, token in enumerate(vocabulary.tokens)
            if len(token) == 1
        }
        for rank, (left, right, result) in enumerate(vocabulary.merges):
            if (
                left in self._origin
                and right in self._origin
                and self.compatible(left, right)
            ):
                self._origin[result] = (rank, left, right)
                self._rank_of_pair[left * self._size + right] = rank
        self._automaton = ahocorasick.Automaton()
        for token_id in self._origin:
            token = vocabulary.tokens[token_id]
            self._automaton.add_word(token.decode("latin-1"), (token_id, len(token)))
        self._automaton.make_automaton()
        self._lengths = [len(token) for token in vocabulary.tokens]

    def compatible(self, left: int, right: int) -> bool:
        """Return True if no merge would cross the boundary between two tokens.

        Undoes their merges in reverse rank order. At each step, the two subtokens at the boundary must not
        have a merge that precedes the one just undone. On equal ranks, the leftmost merge applies first.
        """
        rank_limit = float("inf")
        while (
            self._rank_of_pair.get(left * self._size + right, rank_limit) >= rank_limit
        ):
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank == UNMERGED:
                return True
            else:
                rank_limit, right = right_rank + 1, right_prefix
        return False

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode a piece by finding the last token of each prefix, longest candidate first, then backtracking."""
        last_tokens = []
        prefix_end = -1
        pair_cache = self._pair_memo
        vocab_size = self._size
        for end, (token, length) in self._automaton.iter(piece.decode("latin-1")):
            if end == prefix_end:
                continue
            if length <= end:
                prev_token = last_tokens[end - length]
                is_compatible = pair_cache.get(prev_token * vocab_size + token)
                if is_compatible is None:
                    is_compatible = pair_cache[prev_token * vocab_size + token] = (
                        self.compatible(prev_token, token)
                    )
                if not is_compatible:
                    continue
            last_tokens.append(token)
            prefix_end = end
        ids = []
        while prefix_end >= 0:
            ids.append(last_tokens[prefix_end])
            prefix_end -= self._lengths[last_tokens[prefix_end]]
        return ids[::-1]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct piece in the batch is looked up or encoded once."""
        for cache in (self._piece_memo, self._pair_memo):
            if len(cache) > MAX_CACHE_ENTRIES:
                cache.clear()
        pieces, text_offsets = pre_tokenize(
            texts, [name.decode() for name in self._specials]
        )
        dict_array = pieces.dictionary_encode()
        get_cached = self._piece_memo.get
        packed = [
            get_cached(piece) or self._learn(piece)
            for piece in dict_array.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        ids_by_piece = pa.ListArray.from_arrays(
            lengths_to_offsets(np.fromiter(map(len, packed), np.int64) // ids.itemsize),
            ids,
        )
        ordered_ids = ids_by_piece.take(dict_array.indices)
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(text_offsets), ordered_ids.values
        )

    def _learn(self, piece: bytes) -> bytes:
        ids = self._specials.get(piece) or _pack_ids(self.encode_piece(piece))
        if len(piece) <= MAX_CACHED_PIECE_BYTES:
            self._piece_memo[piece] = ids
        return ids


class Decoder:
    """Decodes token ids to text. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.binary())

    def decode(self, sequences: pa.Array) -> pa.Array:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        )
        offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``ids``, ``n_tokens`` and, if ``decode_again`` is set, the round-tripped ``decoded``.

    Null and empty texts produce no tokens. Special tokens found in the text map to their own ids, but none
    are inserted. No truncation or padding is applied.
    """

    def make_batch_fn():
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)

        def encode_batch(texts: pa.Array) -> pa.StructArray:
            ids = encoder.encode(texts)
            fields = {"ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}
            if decode_again:
                fields["decoded"] = decoder.decode(ids)
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return encode_batch

    schema = "ids array<int>, n_tokens bigint" + (
        ", decoded string" if decode_again else ""
    )
    return with_struct_fields(docs, map_text_batches("text", schema, make_batch_fn))


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into ``decoded``, keeping special tokens. Null and empty arrays decode to an empty string."""
    decoded = F.arrow_udf(Decoder(vocabulary).decode, "string")("ids")
    return with_struct_fields(df, F.struct(decoded.alias("decoded")))


def pre_tokenize(
    texts: pa.Array, specials: list[str]
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into independently encoded pieces. Return the pieces and each text's offset into them.

    A piece is a special token, an English contraction, or a run of letters, numbers, other symbols or
    whitespace. The last whitespace character before a run joins it if it is a space, or else is its own piece.
    """
    strings = texts.to_pylist()
    joined = "".join(strings)
    text_starts = lengths_to_offsets(np.fromiter(map(len, strings), np.int64))
    special_re = re.compile(
        "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or "(?!)"
    )
    spans = [
        offset + np.array(match.span())
        for offset, text in zip(text_starts, strings)
        for match in special_re.finditer(text)
    ]
    boundaries = np.concatenate([text_starts, *spans])

    is_start = _piece_start_mask(joined, boundaries)
    for start, end in spans:
        is_start[start + 1 : end] = False
    positions = np.flatnonzero(is_start)
    data = joined.encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    buffers = [
        None,
        pa.py_buffer(byte_offsets[positions].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(positions) - 1, buffers
    ), np.searchsorted(positions, text_starts)


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _piece_start_mask(text: str, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of piece starts in ``text``, including its end position. No rule matches across ``boundaries``."""
    padded = CodePoints(text + " " * max(map(len, CONTRACTIONS)))
    code_points = padded.values
    char_class = padded.mapped(_classify_characters)
    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:] |= char_class[1:] != char_class[:-1]
    is_last_space = (
        (char_class[:-1] == SPACE) & (char_class[1:] != SPACE) & ~is_boundary[1:]
    )
    is_start[:-1] |= is_last_space
    is_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start[: len(text) + 1]


def _classify_characters(characters: pa.Array) -> pa.Array:
    is_space = pc.match_substring_regex(characters, WHITE_SPACE)
    conditions = pc.make_struct(
        pc.utf8_is_alpha(characters), pc.utf8_is_numeric(characters), is_space
    )
    return pc.case_when(conditions, LETTER, NUMBER, SPACE, OTHER).cast(pa.int8())


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest count up from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(key)
            for token in config.get("added_tokens", [])
            for key in ("lstrip", "rstrip", "single_word")
        ),
    ]
    is_byte_level = (
        model.get("type") == "BPE" and pre_tokenizer.get("type") == "ByteLevel"
    )
    if (
        not is_byte_level
        or any(unsupported_options)
        or not _byte_alphabet().keys() <= model["vocab"].keys()
    ):
        raise ValueError(
            "Only byte-level BPE with all 256 bytes and without further options is supported."
        )
