from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from gridmorrow.llm import queries
from gridmorrow.llm.mixing import (
    MixTarget,
    mix_in_training_order,
    mix_sources,
    compute_source_weights,
)
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    PYTHON_NODES,
    documents,
    collect_rows,
    get_executed_plan,
    get_preserved_columns,
    with_colliding_columns,
)

SIZES = {"web": 90_000, "books": 9_000, "code": 1_000}
WORDS = 10


def collect_source_weights(spark, target: MixTarget) -> dict[str, dict]:
    sizes_df = spark.createDataFrame(list(SIZES.items()), "source string, tokens long")
    return {
        row["source"]: row
        for row in collect_rows(compute_source_weights(sizes_df, target))
    }


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size // WORDS)]
    return documents(
        spark,
        [
            (doc_id, "word " * WORDS, "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )


def test_weight_exponent_achieves_target_entropy(spark):
    rows = collect_source_weights(spark, MixTarget(entropy=0.8, max_epochs=100))
    assert -sum(
        row["weight"] * log(row["weight"]) for row in rows.values()
    ) == pytest.approx(0.8, abs=1e-6)
    assert sum(row["weight"] for row in rows.values()) == pytest.approx(1)
    assert rows["web"]["weight"] / rows["books"]["weight"] == pytest.approx(
        10 ** rows["web"]["exponent"]
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    assert collect_source_weights(spark, MixTarget(entropy=1.09, max_epochs=3))["code"][
        "budget"
    ] == pytest.approx(3_000)
    assert (
        collect_source_weights(spark, MixTarget(entropy=0.01))["web"]["exponent"] == 1
    )
    with pytest.raises(ValueError, match="cannot make a mix"):
        collect_source_weights(spark, MixTarget(budget_tokens=300_000, max_epochs=2))


def test_mix_fills_source_budgets_with_shuffled_epochs(spark, corpus):
    target = MixTarget(max_epochs=2.5)
    rows = collect_rows(mix_sources(corpus, target), "position")
    for source, allocation in collect_source_weights(spark, target).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert abs(WORDS * len(source_rows) - allocation["budget"]) <= WORDS / 2
        assert [
            row["position"] * allocation["budget"] for row in source_rows
        ] == pytest.approx(range(5, WORDS * len(source_rows), WORDS))
        assert (
            max(Counter((row["doc_id"], row["epoch"]) for row in source_rows).values())
            == 1
        )
        assert sum(row["source"] == source for row in rows[:1_000]) == pytest.approx(
            1_000 * allocation["weight"], abs=2
        )
    first_epoch, second_epoch, third_epoch = (
        [r["doc_id"] for r in rows if (r["source"], r["epoch"]) == ("code", e)]
        for e in range(3)
    )
    assert (
        first_epoch != second_epoch
        and sorted(first_epoch) == sorted(second_epoch)
        and (len(first_epoch), len(third_epoch)) == (100, 50)
    )

    ordered_rows = collect_rows(mix_in_training_order(corpus.repartition(7), target))
    assert [row["doc_id"] for row in ordered_rows] == [row["doc_id"] for row in rows]


def test_handles_nulls_empty_input_and_column_collisions(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b c d", None, "s"),
        (2, None),
        (3, " ", None, "t"),
    ]
    mixed_rows = collect_rows(
        mix_sources(with_colliding_columns(documents(spark, rows))), "doc_id"
    )
    assert [(row["doc_id"], row["source"], row["weight"]) for row in mixed_rows] == [
        *[(None, None, 0.5)] * 2,
        (1, "s", 0.5),
    ]
    assert get_preserved_columns(mixed_rows[0]) == set(COLLIDING_COLUMNS) - {"position"}
    assert mix_sources(documents(spark, [])).count() == 0


def test_accepts_custom_token_count_and_does_not_truncate_long_text(spark):
    (row,) = collect_rows(
        mix_sources(documents(spark, ["x" * 1_000_000]), tokens=F.length("text"))
    )
    assert row["n_tokens"] == len(row["text"]) == 1_000_000


def test_query_avoids_python_udfs_and_token_shares_match_weights(spark, small_inputs):
    result_df = queries.source_mix(spark, small_inputs)
    assert not any(node in get_executed_plan(result_df) for node in PYTHON_NODES)
    result_pdf = result_df.toArrow().to_pandas()
    token_shares = (
        result_pdf.groupby("source")["n_tokens"].sum() / result_pdf["n_tokens"].sum()
    )
    assert token_shares.to_list() == pytest.approx(
        result_pdf.groupby("source")["weight"].first().to_list(), abs=0.005
    )
