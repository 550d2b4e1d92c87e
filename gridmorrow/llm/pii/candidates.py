"""Regex patterns that generate candidate PII spans, and feature extraction for those spans.

Every repeated group is possessive or bounded, and every pattern matches only from the start of a run of
its characters. This prevents regex stack overflows and quadratic matching time on any input.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmorrow.llm.expressions import (
    array_sum,
    count_matches,
    let,
    extract_matches,
    prefix_scan,
)

PII_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 32

# Context keywords that indicate each PII kind. Negative cues indicate similar-looking non-PII numbers.
CUE_WORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv4|ipv6|host|server|address|client|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono",
}
NEGATIVE_CUE_WORDS = "order|invoice|isbn|version|build|serial|tracking|ticket|ref|sku|id|total|price|date|timestamp"
UNITS = r"[%€$]|(?:usd|eur|km|kg|ms|bytes|people|units)\b"
COMMON_TLDS = "com|org|net|edu|gov|info|io|de|fr|es|uk|nl"

_LOCAL = r"[\p{L}\p{N}._%+-]"
_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_OCTET = r"(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]?)?)"


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        array_sum(
            F.transform(F.reverse(extract_matches(digits, "[0-9]")), weight_digit)
        )
        % 10
    )


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\[?\.\]?{_OCTET}){{3}}\z")


def _is_card(value: Column) -> Column:
    return F.length(extract_digits(value)).between(14, 19) & (
        luhn_remainder(value) == 0
    )


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(10, 15)


class PatternRecognizer(NamedTuple):
    """A regex for one PII kind. Matches that pass the ``proves`` validator are PII regardless of score."""

    kind: str
    pattern: str
    proves: Callable[[Column], Column] = lambda value: F.lit(False)


RECOGNIZERS = (
    PatternRecognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PatternRecognizer(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    PatternRecognizer("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    PatternRecognizer("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
    # Obfuscated ("at", "dot") or non-ASCII email addresses.
    PatternRecognizer(
        "email",
        rf"(?i)(?<!{_LOCAL}){_LOCAL}{{1,64}}+{_AT}{_LABEL}(?:{_DOT}{_LABEL}){{1,5}}",
    ),
    # Defanged IPv4 addresses, and IPv6 addresses.
    PatternRecognizer(
        "ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\[\.\]|\.)[0-9]{1,3}){3}(?![0-9])"
    ),
    PatternRecognizer(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    # Card numbers without separators or in standard digit groups, even when adjacent to other numbers.
    PatternRecognizer("card", r"(?<![0-9])[0-9]{13,19}+(?![0-9])"),
    PatternRecognizer(
        "card",
        r"(?<![0-9-])[0-9]{4}([\h./_-]{1,3})(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    # North American numbers, and any groups of digits after a trunk or country prefix.
    PatternRecognizer(
        "phone",
        r"(?<![0-9])(?:\+?1[\h.-]?)?(?:\([0-9]{3}\)|[0-9]{3})[\h.-]?[0-9]{3}[\h.-]?[0-9]{4}(?![0-9])",
    ),
    PatternRecognizer(
        "phone",
        r"(?<![0-9])(?:\+|\(?0)[0-9]{1,14}+(?:[\h()./-]{1,2}[0-9]{1,8}+(?![0-9])){0,6}",
    ),
)
# No numeric PII value is shorter than the shortest IPv4 address.
MIN_NUMBER_LENGTH = len("1.1.1.1")


def find_candidate_spans(text: Column) -> Column:
    """Return an array of spans (``kind``, ``start``, ``end``, ``proven``, ``features``), which may overlap."""
    spans = F.array_distinct(
        F.concat(_find_email_spans(text), _find_number_spans(text))
    )

    def add_features(candidates: Column) -> Column:
        # Slicing a character array takes constant time, whereas substring scans from the start of the text.
        characters = F.when(F.size(candidates) > 0, F.split(text, ""))
        return let(
            characters,
            lambda chars: F.transform(
                candidates, lambda span: _with_features(span, chars)
            ),
        )

    return let(spans, add_features)


def stretch(characters: Column, start: Column, end: Column) -> Column:
    return F.array_join(F.slice(characters, start + 1, end - start), "")


def _find_email_spans(text: Column) -> Column:
    """Find email candidates. Most texts have none, so a cheap prefilter runs before the full patterns."""
    has_obfuscation = text.rlike(
        r"(?i)[ \[({](?:dot[ \])}]|at(?:[\])}]| [^\s.]{1,63}+\.\S))"
    )
    recognizers = [
        recognizer for recognizer in RECOGNIZERS if recognizer.kind == "email"
    ]
    return _find_spans(
        F.when(text.contains("@") | has_obfuscation, text).otherwise(""), recognizers
    )


def _find_number_spans(text: Column) -> Column:
    recognizers = [
        recognizer for recognizer in RECOGNIZERS if recognizer.kind != "email"
    ]
    spans = _find_spans(F.when(text.rlike("[0-9]"), text).otherwise(""), recognizers)
    return F.filter(
        spans, lambda span: span["end"] - span["start"] >= MIN_NUMBER_LENGTH
    )


def _find_spans(text: Column, recognizers: list[PatternRecognizer]) -> Column:
    return let(
        text,
        lambda source: F.concat(
            *(_locate_matches(source, recognizer) for recognizer in recognizers)
        ),
    )


def _locate_matches(text: Column, recognizer: PatternRecognizer) -> Column:
    """Return a recognizer's matches as spans. End offsets are the cumulative sum of gap and match lengths."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(
            F.split(
                F.when(F.size(matches) > 0, text).otherwise(""), recognizer.pattern
            ),
            1,
            F.size(matches),
        )
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        return F.zip_with(matches, ends, build_span)

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        proven = recognizer.proves(value)
        kind = F.lit(recognizer.kind)
        return F.struct(
            kind.alias("kind"),
            start.alias("start"),
            end.alias("end"),
            proven.alias("proven"),
        )

    return let(extract_matches(text, recognizer.pattern), to_spans)


def _with_features(span: Column, characters: Column) -> Column:
    start, end = span["start"], span["end"]
    before = stretch(
        characters, F.greatest(start - CONTEXT_CHARACTERS, F.lit(0)), start
    )
    parts = F.array(
        before,
        stretch(characters, start, end),
        stretch(characters, end, end + CONTEXT_CHARACTERS),
    )
    return span.withField(
        "features",
        let(
            parts, lambda part: _build_features(span["kind"], part[0], part[1], part[2])
        ),
    )


def _build_features(
    kind: Column, before: Column, value: Column, after: Column
) -> Column:
    def is_preceded_by(words: str) -> Column:
        return before.rlike(rf"(?iU)\b(?:{words})\b\D*\z")

    format_features = [
        *(kind == name for name in PII_KINDS),
        F.length(extract_digits(value)),
        count_matches(value, "[0-9]+"),
        F.array_max(
            F.transform(extract_matches(value, "[0-9]+"), lambda run: F.length(run))
        ),
        F.substring(extract_digits(value), 1, 1).try_cast("int"),
        *(count_matches(value, separator) for separator in (r"\.", "-", r"\h", ":")),
        luhn_remainder(value) == 0,
        _is_ipv4_address(value),
        value.rlike(r"^[+(]"),
        value.rlike(r"[@\[({]|::|(?i: dot )"),
        value.rlike(rf"(?i)\b(?:{COMMON_TLDS})\z"),
        value.rlike(
            r"^[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}\b|^[0-9]+\.[0-9]+\z"
        ),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(words))
                for name, words in CUE_WORDS.items()
            )
        ),
        is_preceded_by(NEGATIVE_CUE_WORDS),
        before.rlike(r"(?:[\p{L}\p{N}#$€=/_]|[\p{L}\p{N}][.,-])\z")
        | after.rlike(r"^[.:,/-]?[\p{L}\p{N}]"),
        before.rlike(r"[0-9]\h\z"),
        after.rlike(rf"(?i)^\h?(?:{UNITS})"),
    ]
    return F.array(
        *(
            F.coalesce(feature.cast("double"), F.lit(0.0))
            for feature in (*format_features, *context_features)
        )
    )
