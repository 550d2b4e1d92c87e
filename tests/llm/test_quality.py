import re
from collections import Counter
from random import Random

import pytest

from gridmorrow.llm import queries
from gridmorrow.llm.quality import QualityRule, apply_rules
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    PYTHON_NODES,
    documents,
    collect_rows,
    get_executed_plan,
    generate_text,
    generate_random_words,
    read_sample_table,
    get_preserved_columns,
    with_colliding_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str | None) -> dict:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def test_quality_metrics_match_reference_counts(spark):
    rng = Random(1)
    fragments = ["a", "b", "é😀", "#", " ", " ", "\n", "\t", "\r", "\xa0", "\x00"]
    texts = [
        None,
        "",
        " \n ",
        "a",
        "a a a a",
        "x y z q x y z",
        generate_text(60_000) * 2,
        "w " * 100_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)]
    for row, text in zip(
        collect_rows(apply_rules(documents(spark, texts)), "doc_id"), texts, strict=True
    ):
        assert reference_counts(text).items() <= row.items()


def test_each_violation_fails_only_its_own_rule(spark):
    lines = [generate_text(12, seed) for seed in range(20)]
    failing_texts = {
        "too_short": generate_text(49),
        "word_length": " ".join(
            word if word == "the" else word * 4 for word in generate_text(80).split()
        ),
        "symbols": generate_text(80) + " #########",
        "capitals": generate_text(80).upper(),
        "digits": generate_text(60) + " " + " ".join(str(10**6 + n) for n in range(40)),
        "stop_words": " ".join(generate_random_words(80)),
        "duplicate_lines": generate_text(200) + "\nmenu" * 9,
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}... " for line in lines),
        "repetition": f"{generate_text(40)} {generate_text(40)}",
    }
    rows = collect_rows(
        apply_rules(documents(spark, [*failing_texts.values(), generate_text(50)])),
        "doc_id",
    )
    assert [row["failed_rules"] for row in rows] == [
        *([rule_name] for rule_name in failing_texts),
        [],
    ]
    assert [row["kept"] for row in rows] == [False] * len(failing_texts) + [True]


def test_custom_rules_use_inclusive_bounds_and_reject_unknown_metrics(spark):
    rules = [QualityRule("loud", "n_symbols", per="n_words", maximum=0.5)]
    rows = collect_rows(
        apply_rules(documents(spark, ["a #", "a ##", None]), rules), "doc_id"
    )
    assert [row["kept"] for row in rows] == [True, False, True]
    with pytest.raises(ValueError, match="measures"):
        apply_rules(documents(spark, []), [QualityRule("odd", "n_colours")])


def test_handles_empty_input_duplicates_and_column_collisions(spark):
    assert apply_rules(documents(spark, [])).count() == 0
    first, second = collect_rows(
        apply_rules(
            with_colliding_columns(documents(spark, [(None, generate_text(60))] * 2))
        )
    )
    assert first == second and first["kept"] is True
    assert get_preserved_columns(first) == set(COLLIDING_COLUMNS) - {"kept"}


def test_query_is_native_projection_and_matches_labels(spark, small_inputs):
    result_df = queries.quality_verdicts(spark, small_inputs)
    assert not any(
        node in get_executed_plan(result_df)
        for node in (*PYTHON_NODES, "Exchange", "Generate")
    )
    rows_by_id = {row["doc_id"]: row for row in collect_rows(result_df)}
    for row in rows_by_id.values():
        assert row["base_failed"] == (
            row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    labels = [
        label
        for label in read_sample_table(small_inputs, "labels")
        if not rows_by_id[label["doc_id"]]["base_failed"]
    ]
    assert sum(
        rows_by_id[label["doc_id"]]["kept"] == label["quality"] for label in labels
    ) >= 0.98 * len(labels)
