import math
import re
from collections import Counter
from statistics import fmean

import pyarrow as pa
import pytest

from gridmorrow.llm import queries
from gridmorrow.llm.language import (
    UNSEEN_FRACTION,
    fit_language_model,
    identify_language,
)
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    documents,
    collect_rows,
    read_sample_table,
    get_preserved_columns,
    with_colliding_columns,
)

TRAINING_TEXTS = {
    "en": "The weather with the thing and the other thought was nothing within",
    "de": "Die Zeitung und die Ordnung sind schön und schnell",
    "zh": "今天天气很好" * 20,
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, text, lang) for lang, text in TRAINING_TEXTS.items()]
    edge_case_rows = [(None, "unlabelled words", None), (3, None, "fr"), (4, "1", "es")]
    return fit_language_model(documents(spark, rows + edge_case_rows))


def grams(word: str, order: int) -> list[str]:
    padded = f" {word} "
    if order == 0:
        return [padded] if len(padded) <= 64 else []
    return [
        ngram
        for i in range(len(padded) - order + 1)
        if (ngram := padded[i : i + order]) != " "
    ]


def reference_scores(text: str, languages: tuple[str, ...]) -> list[float]:
    def score_word(word: str, lang: str) -> float:
        for order in (0, 4, 3, 2, 1):
            counts_by_lang = {
                training_lang: Counter(
                    ngram
                    for training_word in training_text.lower().split()
                    for ngram in grams(training_word, order)
                )
                for training_lang, training_text in TRAINING_TEXTS.items()
            }
            unseen_frequency = UNSEEN_FRACTION * min(
                count / counts.total()
                for counts in counts_by_lang.values()
                for count in counts.values()
            )
            if known_ngrams := [
                ngram
                for ngram in grams(word, order)
                if any(ngram in counts for counts in counts_by_lang.values())
            ]:
                return fmean(
                    math.log(
                        counts_by_lang[lang][ngram]
                        / max(counts_by_lang[lang].total(), 1)
                        or unseen_frequency
                    )
                    for ngram in known_ngrams
                )
        return 0.0

    return [
        fmean(score_word(word, lang) for word in re.findall(r"[^\W\d_]+", text.lower()))
        for lang in languages
    ]


def test_scores_match_reference_backoff(model):
    texts = ["the ORDNUNG", "Heizungen, anything!", "xö", "天空 the", "qqq und"]
    for scores, text in zip(model.mean_scores(pa.array(texts)).T, texts, strict=True):
        assert scores == pytest.approx(
            reference_scores(text, model.languages), abs=1e-5
        )


def test_handles_unseen_words_edge_case_texts_and_ties(spark, model):
    long_text = "the " * 1_000 + "und " * 300_000
    expected = {
        "Heizung": "de",
        "anything": "en",
        "天空": "zh",
        long_text: "de",
        "жук": "zh",
        "12 ?!": "und",
        "": "und",
    }
    rows = collect_rows(
        identify_language(documents(spark, [*expected, None]), model), "doc_id"
    )
    assert [row["lang_pred"] for row in rows] == [*expected.values(), "und"]
    assert [row["score"] for row in rows[4:]] == pytest.approx([1 / 3, 0, 0, 0])


def test_handles_edge_case_tables(spark, model):
    assert identify_language(documents(spark, []), model).count() == 0
    first, second = collect_rows(
        identify_language(
            with_colliding_columns(documents(spark, [(None, "und")] * 2)), model
        )
    )
    assert first == second and get_preserved_columns(first) == set(
        COLLIDING_COLUMNS
    ) - {"score"}
    (row,) = collect_rows(
        identify_language(
            documents(spark, ["words"]), fit_language_model(documents(spark, []))
        )
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_model_respects_size_limit_and_learns_from_very_long_word(spark):
    model = fit_language_model(
        documents(spark, [(1, "ab" * 100_000, "x"), (2, TRAINING_TEXTS["en"], "y")]),
        max_cells=40,
    )
    assert sum(table.log_frequencies.size for table in model.tables.values()) == 40
    assert model.predict(pa.array(["baba"])).field("lang_pred").to_pylist() == ["x"]


def test_held_out_accuracy(spark, small_inputs):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_table(small_inputs, "documents")
    }
    held_out = [
        row
        for row in collect_rows(queries.document_languages(spark, small_inputs))
        if row["held_out"]
    ]
    assert (
        len(held_out) > 150
        and fmean(row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out)
        >= 0.98
    )
