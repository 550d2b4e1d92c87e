"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

No shuffle or UDF is needed. Each text is split into words and lines once per row, and only the
metrics referenced by the rules are evaluated.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    count_matches,
    let,
    extract_matches,
    null_to_empty,
)
from gridmorrow.llm.frames import with_struct_fields

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this are from have not
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch
    le la les de et un une du en est que qui dans pour pas sur au avec par ne
    el los las y del se por con no una su para es al lo como
    """.split())


class QualityRule(NamedTuple):
    """A rule requiring the metric ``measure``, divided by ``per`` if set, to lie within inclusive bounds.

    A ratio with a zero denominator passes, since empty texts are handled by the length rules.
    """

    name: str
    measure: str
    per: str | None = None
    minimum: float | None = None
    maximum: float | None = None


RULES = (
    QualityRule("too_short", "n_words", minimum=50),
    QualityRule("word_length", "word_chars", per="n_words", minimum=2.5, maximum=12),
    QualityRule("symbols", "n_symbols", per="n_words", maximum=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", maximum=0.4),
    QualityRule("digits", "n_digits", per="word_chars", maximum=0.3),
    QualityRule("stop_words", "n_stop_words", per="n_words", minimum=0.02),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", maximum=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", maximum=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", maximum=0.3),
    QualityRule("repetition", "n_repeat_words", per="n_words", maximum=0.5),
)
REPEAT_WINDOW = 3


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add the metrics referenced by the rules, ``failed_rules`` (names in rule order) and ``kept``.

    Null text is treated as empty, so all its metrics are 0. Texts are never truncated, and rule
    bounds are inclusive.
    """
    return with_struct_fields(docs, judge(F.col("text"), rules, stop_words))


def judge(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> Column:
    """Evaluate the rules in one expression, returning a struct of metrics, ``failed_rules`` and ``kept``."""
    metric_fns = _build_metric_functions(stop_words)
    required_metrics = list(
        dict.fromkeys(
            name for rule in rules for name in (rule.measure, rule.per) if name
        )
    )
    if not required_metrics or not set(required_metrics) <= set(metric_fns):
        raise ValueError(
            f"Rules must use some of the measures {sorted(metric_fns)}, not {required_metrics}."
        )

    def compute_metrics(parts: Column) -> Column:
        return F.struct(
            *(
                metric_fns[name](parts).cast("long").alias(name)
                for name in required_metrics
            )
        )

    def evaluate_rules(metrics: Column) -> Column:
        failed = F.array_compact(
            F.array(
                *(F.when(_violates_rule(rule, metrics), rule.name) for rule in rules)
            )
        )
        values = (metrics[name].alias(name) for name in required_metrics)
        return F.struct(
            *values, failed.alias("failed_rules"), (F.size(failed) == 0).alias("kept")
        )

    return let(
        let(let(null_to_empty(text), _tokenize_text), compute_metrics), evaluate_rules
    )


def _tokenize_text(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.struct(
        text.alias("text"),
        extract_matches(text, WORD_PATTERN).alias("words"),
        lines.alias("lines"),
    )


def _build_metric_functions(
    stop_words: Iterable[str],
) -> dict[str, Callable[[Column], Column]]:
    """Map each metric name to a function of the tokenized text. Lines without words are not counted."""
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def make_line_counter(pattern: str) -> Callable[[Column], Column]:
        return lambda parts: F.size(
            F.filter(parts["lines"], lambda line: line.rlike(pattern))
        )

    return {
        "n_words": lambda parts: F.size(parts["words"]),
        "word_chars": lambda parts: F.length(F.concat_ws("", parts["words"])),
        "n_symbols": lambda parts: count_matches(parts["text"], "[#*$%&|<>]"),
        "n_capitals": lambda parts: count_matches(parts["text"], r"\p{Lu}"),
        "n_digits": lambda parts: count_matches(parts["text"], "[0-9]"),
        "n_stop_words": lambda parts: F.size(
            F.filter(parts["words"], lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": lambda parts: _count_repeated_words(parts["words"]),
        "n_lines": lambda parts: F.size(parts["lines"]),
        "n_dup_lines": lambda parts: F.size(parts["lines"])
        - F.size(F.array_distinct(parts["lines"])),
        "n_bullet_lines": make_line_counter(r"^\s*+[-*•‣◦▪]\s"),
        "n_ellipsis_lines": make_line_counter(r"(?s)^(?>.*\S)(?<=\.\.\.|…)"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicates adjacent."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )

    def build_ngram(first_word: Column, index: Column) -> Column:
        phrase = F.concat_ws(
            " ",
            first_word,
            *(F.get(words, index + offset) for offset in range(1, REPEAT_WINDOW)),
        )
        return F.struct(phrase.alias("phrase"), index.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["phrase"].isin(
                F.get(sorted_ngrams, index - 1)["phrase"],
                F.get(sorted_ngrams, index + 1)["phrase"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        counts = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return array_sum(counts)

    return let(
        let(F.sort_array(F.transform(first_words, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )


def _violates_rule(rule: QualityRule, metrics: Column) -> Column:
    value = (
        F.try_divide(metrics[rule.measure], metrics[rule.per])
        if rule.per
        else metrics[rule.measure]
    )
    return (value < F.lit(rule.minimum)) | (value > F.lit(rule.maximum))
