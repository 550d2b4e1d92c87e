"""Language identification using word frequencies with character n-gram backoff.

A known word is scored by its log frequency in each language. An out-of-vocabulary word is scored by the
mean log frequency of its known character n-grams, using the highest order with a match. A text's score
is the mean of its word scores. The method follows Jauhiainen, Lindén and Jauhiainen (2016).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.guards import require_positive
from gridmorrow.llm.batches import (
    TokenizedBatch,
    expand_ranges,
    hash_strings,
    map_text_batches,
)
from gridmorrow.llm.expressions import extract_matches
from gridmorrow.llm.frames import with_struct_fields
from gridmorrow.session import checkpointed

UNDETERMINED = "und"
LETTERS = r"\p{L}\p{M}"
# Longer runs of letters, such as sentences in scripts without spaces, are modelled by their n-grams only.
MAX_WORD_LENGTH = 64
# Counts are keyed by n-gram order (length). This sentinel order denotes whole words.
WHOLE_WORD_ORDER = 0
# Smoothing: entries unseen in a language get this fraction of the lowest frequency of the same order.
UNSEEN_FRACTION = 0.1
# Exceeds the number of written languages, so a column with more distinct values cannot be language labels.
MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class FrequencyTable:
    """Log frequencies of words or of n-grams of one order, with a row per language and a column per key."""

    keys: pd.Index
    log_frequencies: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, sorted by descending training letter count, and a frequency table for each order."""

    languages: tuple[str, ...]
    tables: dict[int, FrequencyTable]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            scores = self.mean_scores(texts)[:, has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                scores.argmax(axis=0)
            ]
            confidence[has_letters] = 1 / np.exp(scores - scores.max(axis=0)).sum(
                axis=0
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), confidence], ["lang_pred", "score"]
        )

    def mean_scores(self, texts: pa.Array) -> np.ndarray:
        """Return the mean word scores, with a row per language and a column per text."""
        words = TokenizedBatch(texts)
        totals = np.zeros((len(self.languages), len(texts)))
        unscored = np.arange(len(words.starts))
        for order in sorted(
            self.tables, key=lambda order: (order != WHOLE_WORD_ORDER, -order)
        ):
            keys, word_idx = _hash_ngrams(words, unscored, order)
            key_idx = self.tables[order].keys.get_indexer(keys)
            key_idx, word_idx = key_idx[key_idx >= 0], word_idx[key_idx >= 0]
            match_counts = np.bincount(word_idx, minlength=len(unscored))
            text_idx = words.text_of_word[unscored[word_idx]]
            weights = 1 / match_counts[word_idx]
            for total, log_frequencies in zip(
                totals, self.tables[order].log_frequencies
            ):
                total += np.bincount(
                    text_idx, weights * log_frequencies[key_idx], len(texts)
                )
            unscored = unscored[match_counts == 0]
        return totals / np.maximum(words.words_per_text, 1)


def fit_language_model(
    labelled: DataFrame, longest_gram: int = 4, max_cells: int = 1_000_000
) -> LanguageModel:
    """Fit a model by counting words and n-grams over all rows that have a ``text`` and a ``lang``.

    To bound the model size, entries are ranked by their highest frequency in any language and truncated
    to fit within ``max_cells`` stored frequencies. Rarer words are handled by n-gram backoff.
    """
    require_positive(longest_gram, "longest_gram")
    require_positive(max_cells, "max_cells")
    counts = checkpointed(
        _count_ngrams(labelled.where(F.col("lang").isNotNull()), longest_gram)
    )
    totals = checkpointed(
        counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
    )
    letter_totals = totals.where(F.col("order") == 1).orderBy(F.desc("total"), "lang")
    languages = tuple(row.lang for row in letter_totals.take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values.")
    if not languages:
        return LanguageModel((), {})
    freqs = counts.join(F.broadcast(totals), ["lang", "order"]).withColumn(
        "share", F.col("count") / F.col("total")
    )
    ranked = freqs.groupBy("order", "gram").agg(F.max("share").alias("top"))
    # Relative frequencies sum to one, so a minimum frequency bounds the number of entries to sort.
    ranked = ranked.where(F.col("top") >= UNSEEN_FRACTION / max_cells).orderBy(
        F.desc("top"), "order", "gram"
    )
    top_freqs = freqs.join(
        F.broadcast(ranked.limit(max_cells // len(languages))),
        ["order", "gram"],
        "left_semi",
    )
    cells = top_freqs.select("order", "gram", "lang", "share").toArrow().to_pandas()
    return LanguageModel(
        languages,
        {
            order: _build_frequency_table(rows, languages)
            for order, rows in cells.groupby("order")
        },
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the per-word likelihood normalised across languages.

    Uses only the ``text`` column, in full, and needs no shuffle. Returns ``und`` and 0 if the text is
    null, the text has no letters, or the model is empty. Ties go to the language with the most training
    letters, then to the first by name.
    """
    return with_struct_fields(
        docs,
        map_text_batches(
            "text", "lang_pred string, score double", lambda: model.predict
        ),
    )


def _count_ngrams(labelled: DataFrame, longest_gram: int) -> DataFrame:
    """Return a ``count`` per ``lang``, ``order`` and ``gram``, extracting n-grams once per distinct word."""
    lang = F.col("lang").cast("string").alias("lang")
    words = labelled.select(
        lang, F.explode(extract_matches(F.col("text"), f"[{LETTERS}]+")).alias("word")
    )
    word_counts = words.groupBy("lang", "word").count()
    padded = word_counts.withColumn(
        "word", F.concat(F.lit(" "), F.lower("word"), F.lit(" "))
    )
    ngrams_by_order = F.array(
        F.when(F.length("word") <= MAX_WORD_LENGTH, F.array("word")),
        *(
            F.regexp_extract_all("word", F.lit(f"(?=([ {LETTERS}]{{{n}}}))"), 1)
            for n in range(1, longest_gram + 1)
        ),
    )
    ngram_lists = padded.select(
        "lang", "count", F.posexplode(ngrams_by_order).alias("order", "grams")
    )
    ngrams = ngram_lists.withColumn("gram", F.explode("grams")).where(
        F.col("gram") != " "
    )
    return ngrams.groupBy("lang", "order", "gram").agg(F.sum("count").alias("count"))


def _build_frequency_table(
    cells: pd.DataFrame, languages: tuple[str, ...]
) -> FrequencyTable:
    key_idx, keys = pd.factorize(hash_strings(pa.array(cells["gram"].tolist())))
    frequencies = np.full(
        (len(languages), len(keys)), cells["share"].min() * UNSEEN_FRACTION
    )
    np.maximum.at(
        frequencies,
        (pd.Index(languages).get_indexer(cells["lang"]), key_idx),
        cells["share"].to_numpy(),
    )
    return FrequencyTable(pd.Index(keys), np.log(frequencies).astype(np.float32))


def _hash_ngrams(
    words: TokenizedBatch, selected: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hash keys for the selected words or their n-grams, and each key's word index within ``selected``."""
    starts = words.starts[selected] - 1
    ends = words.ends[selected] + 1
    if order == WHOLE_WORD_ORDER:
        return words.keys(starts, ends), np.arange(len(selected))
    ngram_starts, word_idx = expand_ranges(
        starts, np.maximum(ends - starts - order + 1, 0)
    )
    return words.keys(ngram_starts, ngram_starts + order), word_idx
