"""Toxicity scoring with multiple-instance learning: sentences are scored, but only documents are labelled.

A document is toxic if any of its sentences is, so its probability is the noisy-OR of the sentence
probabilities. Each of those is a logistic function of the weights of the sentence's cues (word and stem
features). Weights are non-negative, so benign words cannot offset toxic ones. A sentence without cues
scores exactly 0, so length alone does not raise a document's score. A leak probability accounts for
toxic labels that no sentence explains.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.guards import require_positive
from gridmorrow.llm.batches import (
    TokenizedBatch,
    lengths_to_offsets,
    map_text_batches,
    iter_slices,
)
from gridmorrow.llm.descent import minimize_adam
from gridmorrow.llm.expressions import sanitize_utf8
from gridmorrow.llm.frames import sample_by_hash, with_struct_fields
from gridmorrow.session import checkpointed

SENTENCE_END = r"[.!?\n…。！？]"
STEM_LENGTHS = (4, 5, 6, 7)
RESULT_COLUMNS = "score double, predicted int, sentences array<struct<start: int, end: int, score: double>>"
BAG_COLUMNS = "sentence array<int>, cue array<int>"

# Sentence intercept in log odds. It is negative so that one weak cue scores low while several score high.
SENTENCE_BIAS = -3.0
# A cue's minimum toxic document count (support) and minimum toxic-to-clean frequency ratio (lift).
LEAST_SUPPORT = 2
LEAST_LIFT = 4.0
# L1 and L2 penalties, in nats. L1 keeps spurious cues at zero. L2 spreads the weight across
# co-occurring cues, any of which may appear alone in unseen text.
SPARSITY = 0.3
RIDGE = 0.3
LEAST_LEAK = 1e-4


class SentenceBatch:
    """Sentence segmentation and cue extraction for a batch of texts. Sentences without words are skipped."""

    def __init__(self, texts: pa.Array):
        self._words = words = TokenizedBatch(texts)
        self._stops = np.flatnonzero(
            words.points.mapped(
                lambda chars: pc.match_substring_regex(chars, SENTENCE_END)
            )
        )
        first_words = np.searchsorted(words.starts, self._stops)
        self._opening_stop = np.flatnonzero(np.diff(first_words))
        self._first_word = first_words[self._opening_stop]
        self._of_word = np.repeat(
            np.arange(len(self._opening_stop)), np.diff(first_words)[self._opening_stop]
        )
        self.text = words.text_of_word[self._first_word]

    def cues(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and sentence index of every word and stem."""
        starts = self._words.starts
        lengths = self._words.ends - self._words.starts
        keys = [self._words.word_keys()]
        sentence_indices = [self._of_word]
        for length in STEM_LENGTHS:
            long_enough = np.flatnonzero(lengths >= length)
            keys.append(
                self._words.keys(starts[long_enough] - 1, starts[long_enough] + length)
            )
            sentence_indices.append(self._of_word[long_enough])
        return np.concatenate(keys), np.concatenate(sentence_indices)

    def known_cues(self, vocabulary: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary index and sentence index of every cue found in ``vocabulary``."""
        keys, sentence_idx = self.cues()
        cue_idx = vocabulary.get_indexer(keys)
        found = np.flatnonzero(cue_idx >= 0)
        return cue_idx[found], sentence_idx[found]

    def spans(self, sentence_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given sentences' offsets within their texts, from the first word up to the terminator."""
        text_start = self._words.text_starts[self.text[sentence_idx]]
        start = self._words.starts[self._first_word[sentence_idx]]
        end = self._stops[self._opening_stop[sentence_idx] + 1]
        return start - text_start, end - text_start


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted cue keys, cue weights and leak. The noisy-OR is computed as a sum of hazards, -log(1 - p)."""

    cues: pd.Index
    weights: np.ndarray
    leak_hazard: float

    def predict(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        sentences = SentenceBatch(texts)
        cue_idx, sentence_idx = sentences.known_cues(self.cues)
        hazard = _hazard(
            np.bincount(sentence_idx, self.weights[cue_idx], len(sentences.text))
        )
        score = -np.expm1(
            -self.leak_hazard - np.bincount(sentences.text, hazard, len(texts))
        )
        is_toxic = score >= threshold
        sentence_score = -np.expm1(-hazard)

        max_score = np.zeros(len(texts))
        np.maximum.at(max_score, sentences.text, sentence_score)
        meets_cutoff = (sentence_score > 0) & (
            sentence_score >= np.minimum(max_score, threshold)[sentences.text]
        )
        flagged = np.flatnonzero(meets_cutoff & is_toxic[sentences.text])
        bounds = [bound.astype(np.int32) for bound in sentences.spans(flagged)]
        spans = pa.StructArray.from_arrays(
            [*bounds, sentence_score[flagged]], ["start", "end", "score"]
        )
        spans_by_text = pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(sentences.text[flagged], minlength=len(texts))
            ),
            spans,
        )
        predicted = is_toxic.astype(np.int32)
        return pa.StructArray.from_arrays(
            [score, predicted, spans_by_text], ["score", "predicted", "sentences"]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    max_cues: int = 5_000,
) -> ToxicityModel:
    """Fit a model on the texts in ``docs`` that have a 0/1 label in ``labels`` (``doc_id``, ``toxic``).

    Training uses the ``max_documents`` labelled documents with the lowest id hashes. Spark counts all
    their cues and selects the ``max_cues`` most significant; only the indices of those are collected.
    Null ids and labels are ignored. Texts are deduplicated and count as toxic if any duplicate is.
    If either class is missing, the model is empty and every text scores nearly 0.
    """
    require_positive(max_documents, "max_documents")
    require_positive(max_cues, "max_cues")
    sample = checkpointed(_sample_labelled_docs(docs, labels, max_documents))
    n_toxic, n_clean = sample.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    cues = pd.Index(
        (
            _select_significant_cues(sample, n_toxic, n_clean, max_cues)
            if n_toxic and n_clean
            else []
        ),
        dtype=np.int64,
    )
    if cues.empty:
        return ToxicityModel(cues, np.zeros(0), LEAST_LEAK)
    bag = map_text_batches(
        "text", BAG_COLUMNS, lambda: lambda texts: _build_cue_bags(texts, cues)
    )
    bags = checkpointed(
        sample.select("toxic", F.xxhash64("text").alias("lot"), bag.alias("bag"))
    )
    # An id can map to any number of texts, so sample again to bound the rows collected to the driver.
    training_bags = sample_by_hash(bags, F.col("lot"), max_documents).select(
        "toxic", "bag.*"
    )
    weights, leak = _fit_noisy_or(training_bags.toArrow(), len(cues))
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each full text, adding ``score``, ``predicted`` (1 at or above ``threshold``) and ``sentences``.

    For a toxic document, ``sentences`` lists those that reach the threshold or, if none does, the highest
    scoring ones, each with ``start``, ``end`` (code points, end exclusive) and ``score``. Null or empty
    text scores the leak probability. Reads only ``text`` and requires no shuffle.
    """
    return with_struct_fields(
        docs,
        map_text_batches(
            "text",
            RESULT_COLUMNS,
            lambda: lambda texts: model.predict(texts, threshold),
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, preserving the input schema."""
    scored = map_text_batches(
        "text", RESULT_COLUMNS, lambda: lambda texts: model.predict(texts, threshold)
    )
    return docs.where(scored["predicted"] == 0)


def _hazard(evidence: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, SENTENCE_BIAS + evidence) - np.logaddexp(0, SENTENCE_BIAS)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    doc_labels = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = sample_by_hash(
        checkpointed(matched_labels), F.xxhash64("doc_id"), max_documents
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy(sanitize_utf8("text").alias("text")).agg(
        F.max("toxic").alias("toxic")
    )


def _select_significant_cues(
    sample: DataFrame, n_toxic: int, n_clean: int, max_cues: int
) -> list[int]:
    """Return the keys of the top cues by log-likelihood ratio (G-test), after filtering on support and lift."""
    counts = sample.mapInArrow(
        _count_cues, "cue long, in_toxic long, in_clean long"
    ).groupBy("cue")
    counts = counts.agg(
        F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean")
    )
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")

    def g_test_term(count: Column, class_size: int) -> Column:
        return F.zeroifnull(
            count
            * F.log(count / (in_toxic + in_clean) * (n_toxic + n_clean) / class_size)
        )

    candidates = counts.where(
        (in_toxic >= LEAST_SUPPORT)
        & (in_toxic / n_toxic >= LEAST_LIFT * in_clean / n_clean)
    )
    ranked = candidates.orderBy(
        (g_test_term(in_toxic, n_toxic) + g_test_term(in_clean, n_clean)).desc(), "cue"
    )
    return [row.cue for row in ranked.select("cue").take(max_cues)]


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each cue's toxic and clean document frequencies per slice of texts."""
    for batch in batches:
        for is_toxic in (True, False):
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
            ):
                sentences = SentenceBatch(texts)
                keys, sentence_idx = sentences.cues()
                codes, unique_keys = pd.factorize(keys)
                doc_counts = np.bincount(
                    pd.unique(codes * len(texts) + sentences.text[sentence_idx])
                    // len(texts)
                )
                counts = [doc_counts * is_toxic, doc_counts * (not is_toxic)]
                yield pa.record_batch(
                    [unique_keys, *counts], ["cue", "in_toxic", "in_clean"]
                )


def _build_cue_bags(texts: pa.Array, cues: pd.Index) -> pa.StructArray:
    """Return the sentence and vocabulary indices of each text's known cues, ordered by sentence."""
    sentences = SentenceBatch(texts)
    cue_idx, sentence_idx = sentences.known_cues(cues)
    order = np.argsort(sentence_idx, kind="stable")
    offsets = lengths_to_offsets(
        np.bincount(sentences.text[sentence_idx], minlength=len(texts))
    )
    columns = [
        pa.ListArray.from_arrays(offsets, values[order].astype(np.int32))
        for values in (sentence_idx, cue_idx)
    ]
    return pa.StructArray.from_arrays(columns, ["sentence", "cue"])


def _fit_noisy_or(bags: pa.Table, cue_count: int) -> tuple[np.ndarray, float]:
    """Fit the cue weights and leak hazard by maximizing the penalized likelihood of the document labels."""
    is_toxic = bags["toxic"].to_numpy()
    cues = bags["cue"].combine_chunks()
    raw_sentence_idx = bags["sentence"].combine_chunks().flatten().to_numpy()
    cue_idx = cues.flatten().to_numpy()
    cue_to_doc = pc.list_parent_indices(cues).to_numpy()
    is_new_sentence = (np.diff(raw_sentence_idx, prepend=-1) != 0) | (
        np.diff(cue_to_doc, prepend=-1) != 0
    )
    sentence_idx = np.cumsum(is_new_sentence) - 1
    sentence_to_doc = cue_to_doc[is_new_sentence]

    def gradient(parameters: np.ndarray) -> np.ndarray:
        evidence = np.bincount(sentence_idx, parameters[cue_idx])
        leak = LEAST_LEAK * np.exp(parameters[-1])
        hazard = leak + np.bincount(sentence_to_doc, _hazard(evidence), len(is_toxic))
        grad_hazard = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        grad_evidence = grad_hazard[sentence_to_doc] / (
            1 + np.exp(-SENTENCE_BIAS - evidence)
        )
        grad_weights = (
            np.bincount(cue_idx, grad_evidence[sentence_idx], cue_count)
            + SPARSITY
            + RIDGE * parameters[:-1]
        )
        return np.append(grad_weights, leak * grad_hazard.sum())

    fitted = minimize_adam(
        gradient, np.zeros(cue_count + 1), steps=800, rate=0.4, floor=0.0
    )
    return fitted[:-1], float(LEAST_LEAK * np.exp(fitted[-1]))
