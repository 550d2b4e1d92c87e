from random import Random

import pytest

from gridmorrow.llm import queries, toxicity
from gridmorrow.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    documents,
    collect_rows,
    generate_random_words,
    read_sample_table,
    get_preserved_columns,
    with_colliding_columns,
)

# Synthetic insults that share a stem.
INSULTS = ["zorblat", "zorbling", "zorbhead"]
LABEL_SCHEMA = "doc_id long, toxic int"
VOCABULARY = generate_random_words(200)


def sentence(rng: Random, *extra_words: str) -> str:
    return " ".join([*rng.choices(VOCABULARY, k=7), *extra_words]).capitalize()


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = Random(8), []
    for doc_id in range(300):
        sentences = [sentence(rng) for _ in range(6)]
        if doc_id % 5 == 0:
            sentences[rng.randrange(6)] = sentence(rng, rng.choice(INSULTS))
        texts.append(". ".join(sentences))
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(301)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, [*texts, None]), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_learns_sentence_toxicity_from_document_labels(spark, model):
    rng = Random(9)
    clean = sentence(rng)
    toxic_seen = sentence(rng, "ZORBLAT")
    toxic_unseen = sentence(rng, "zorbish")
    texts = [
        f"😀 {clean}! {toxic_seen}? {clean}.\n{toxic_unseen}",
        toxic_seen,
        toxic_unseen,
        f"{clean}. {clean}.",
    ]
    combined_row, seen_row, unseen_row, clean_row = collect_rows(
        score_toxicity(documents(spark, texts), model), "doc_id"
    )
    assert [
        texts[0][span["start"] : span["end"]] for span in combined_row["sentences"]
    ] == [toxic_seen, toxic_unseen]
    assert (
        combined_row["predicted"],
        clean_row["predicted"],
        clean_row["sentences"],
    ) == (1, 0, [])
    assert (1 - combined_row["score"]) * (1 - clean_row["score"]) == pytest.approx(
        (1 - seen_row["score"]) * (1 - unseen_row["score"])
    )


def test_document_length_does_not_affect_prediction(spark, model):
    long_text = ". ".join(sentence(Random(seed)) for seed in range(20_000))
    texts = [None, "", "?!", long_text, long_text + " zorblat"]
    rows = collect_rows(score_toxicity(documents(spark, texts), model), "doc_id")
    assert [row["predicted"] for row in rows] == [0, 0, 0, 0, 1]
    assert len({row["score"] for row in rows[:4]}) == 1 and 0 < rows[0]["score"] < 0.05


def test_handles_null_ids_empty_input_and_column_collisions(spark, model):
    assert score_toxicity(documents(spark, []), model).count() == 0
    docs_df = with_colliding_columns(
        documents(spark, [(None, "fine"), (None, "fine"), (1, "zorblat")])
    )
    assert get_preserved_columns(
        collect_rows(score_toxicity(docs_df, model))[0]
    ) == set(COLLIDING_COLUMNS) - {"score"}
    assert [
        get_preserved_columns(row) for row in collect_rows(drop_toxic(docs_df, model))
    ] == [set(COLLIDING_COLUMNS)] * 2
    untrained_model = fit_toxicity_model(
        docs_df, spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert drop_toxic(docs_df, untrained_model).count() == 3


def test_training_sample_respects_max_documents_with_duplicate_ids(spark, monkeypatch):
    rng = Random(3)
    original_fit = toxicity._fit_noisy_or
    sample_sizes = []

    def fit_spy(bags, cue_count):
        sample_sizes.append(len(bags))
        return original_fit(bags, cue_count)

    monkeypatch.setattr(toxicity, "_fit_noisy_or", fit_spy)
    rows = [(i % 2, sentence(rng, *INSULTS[: i % 2])) for i in range(200)]
    labels_df = spark.createDataFrame([(0, 0), (1, 1)], LABEL_SCHEMA)
    fit_toxicity_model(documents(spark, rows), labels_df, max_documents=30)
    assert sample_sizes == [30]


def test_held_out_accuracy(spark, small_inputs):
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_sample_table(small_inputs, "labels")
    }
    rows = [
        row
        for row in collect_rows(queries.toxicity_scores(spark, small_inputs))
        if row["held_out"]
    ]
    toxic_preds, clean_preds = (
        [row["predicted"] for row in rows if label_by_id.get(row["doc_id"]) == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.8 * len(toxic_preds) > 0 and sum(
        clean_preds
    ) <= 0.02 * len(clean_preds)
