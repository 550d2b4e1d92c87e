"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from gridmorrow.llm import queries
from gridmorrow.llm.pii.candidates import PII_KINDS
from gridmorrow.llm.pii.formats import generate_annotated_examples
from gridmorrow.llm.pii.model import PiiModel, calibrate, fit_pii_model, extract_trees
from gridmorrow.llm.pii.redaction import redact_pii
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    PYTHON_NODES,
    documents,
    collect_rows,
    get_executed_plan,
    read_sample_table,
    get_preserved_columns,
    with_colliding_columns,
)

STRICT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in STRICT_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def to_span_tuples(spans: list[dict] | None) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in spans or []]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_annotated_examples(spark))


def test_validated_spans_match_reference_regexes_on_random_text(spark, model):
    rng = Random(10)
    fragments = [
        *"0129.. --@@+()a😀\n",
        "255.",
        "256.",
        "007.",
        "1.2.3.4",
        "x@y.z",
        "4111111111111111",
        "+44 20 7946 0000",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 16))) for _ in range(2_000)
    ] + ["a@b.c_d@e.f"]
    for row, text in zip(
        collect_rows(redact_pii(documents(spark, texts), model), "doc_id"),
        texts,
        strict=True,
    ):
        assert to_span_tuples(
            [span for span in row["spans"] if span["proven"]]
        ) == reference_pii_spans(text), text


def test_model_redacts_pii_missed_by_strict_patterns_without_false_positives(
    spark, model
):
    expected_redactions = {
        "😀 Mail jo@example.org from 10.0.0.7.": "😀 Mail [EMAIL] from [IP].",
        "Write to jo [at] example [dot] com today": "Write to [EMAIL] today",
        "Call (415) 555-0134 or 415-555-0199.": "Call [PHONE] or [PHONE].",
        "both +1 (208) 555-0177 4111111111111111 given": "both [PHONE] [CARD] given",
        "login from 2001:db8::1 failed": "login from [IP] failed",
        "paid by 4111.1111.1111.1111 then": "paid by [CARD] then",
    }
    non_pii_texts = ["order 415-555-0199 shipped", "on 03.04.2021 at 10:30:15"]
    non_pii_texts += ["licence 4.0, version 3.", "look at this.Then"]
    rows = collect_rows(
        redact_pii(documents(spark, [*expected_redactions, *non_pii_texts]), model),
        "doc_id",
    )
    assert [row["redacted"] for row in rows] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_held_out_precision_and_recall(spark, model):
    rows = collect_rows(
        redact_pii(
            generate_annotated_examples(spark, 2_000, seed=1).withColumnRenamed(
                "spans", "truth"
            ),
            model,
        )
    )
    predicted_spans, true_spans = (
        {
            (i, *span)
            for i, row in enumerate(rows)
            for span in to_span_tuples(row[column])
        }
        for column in ("spans", "truth")
    )
    model_spans = {
        (i, *to_span_tuples([span])[0])
        for i, row in enumerate(rows)
        for span in row["spans"]
        if not span["proven"]
    }
    assert len(predicted_spans & true_spans) >= 0.93 * len(true_spans) and len(
        model_spans & true_spans
    ) >= 0.95 * len(model_spans)


def test_compiled_tree_scores_match_spark_ml(spark):
    train_df = spark.range(200).selectExpr(
        "array(id % 7 / 3, id % 11 * 1D) AS values", "double(id % 7 > id % 11) AS label"
    )
    train_df = train_df.withColumn("features", array_to_vector("values")).coalesce(1)
    gbt_model = GBTClassifier(maxIter=3, maxDepth=2).fit(train_df)
    candidates_expr = "array(struct('ip' AS kind, 0 AS start, 1 AS `end`, false AS proven, values AS features))"
    score_diff = (
        PiiModel(extract_trees(gbt_model), {}).scored(candidates_expr)[0]["score"]
        - vector_to_array("probability")[1]
    )
    assert (
        gbt_model.transform(train_df).agg(F.max(F.abs(score_diff))).first()[0] < 1e-12
    )


def test_calibration_selects_lowest_thresholds_meeting_target_precision(spark):
    rows = [
        ("phone", 0.95, 1.0),
        ("phone", 0.85, 1.0),
        ("phone", 0.705, 0.0),
        ("ip", 0.9, 1.0),
        ("card", 0.9, 0.0),
    ]
    scored_df = spark.createDataFrame(rows, "kind string, score double, label double")
    assert calibrate(scored_df, 0.9) == {"phone": 0.71, "ip": 0.5}


def test_handles_very_long_texts(spark, model):
    texts = [
        "7" * 200_000,
        "a" * 500_000 + " @",
        "a@" + "b." * 50_000 + "c",
        "é a@b.cd " * 5_000,
    ]
    rows = collect_rows(redact_pii(documents(spark, texts), model), "doc_id")
    assert [row["redacted"] for row in rows] == [
        *texts[:2],
        "[EMAIL]",
        "é [EMAIL] " * 5_000,
    ]


def test_handles_nulls_empty_input_and_column_collisions(spark, model):
    assert redact_pii(documents(spark, []), model).count() == 0
    untrained_model = fit_pii_model(generate_annotated_examples(spark, 0))
    docs_df = with_colliding_columns(
        documents(spark, [(None, "a@b.c 415-555-0199")] * 2 + [(1, None), (2, "")])
    )
    rows = collect_rows(redact_pii(docs_df, untrained_model), "doc_id")
    assert [row["redacted"] for row in rows] == ["[EMAIL] 415-555-0199"] * 2 + ["", ""]
    assert get_preserved_columns(rows[0]) == set(COLLIDING_COLUMNS) - {"spans"}


def test_query_is_native_projection_and_finds_no_spans_in_clean_documents(
    spark, small_inputs, model, monkeypatch
):
    monkeypatch.setattr(queries, "fit_pii_model", lambda _: model)
    result_df = queries.personal_data(spark, small_inputs)
    assert not any(
        node in get_executed_plan(result_df) for node in (*PYTHON_NODES, "Exchange")
    )
    text_by_id = {
        row["doc_id"]: row["text"]
        for row in read_sample_table(small_inputs, "documents")
    }
    for row in collect_rows(result_df):
        spans = reference_pii_spans(text_by_id[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
        assert (
            set(serialized_spans) <= set(row["spans"].split(","))
            if spans
            else row["spans"] == ""
        )
