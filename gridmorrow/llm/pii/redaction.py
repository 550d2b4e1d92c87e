"""Select PII spans from the scored candidates and replace them with redaction tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm.expressions import let, sanitize_utf8, prefix_scan
from gridmorrow.llm.frames import restore_input_columns, stash_input_columns
from gridmorrow.llm.pii.candidates import PII_KINDS, find_candidate_spans, stretch
from gridmorrow.llm.pii.model import PiiModel


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``spans`` and ``redacted``, the full text with each span replaced by a tag such as ``[EMAIL]``.

    A span has a ``kind``, ``start`` and ``end`` (code points, end exclusive), a ``score`` and ``proven``.
    Validated (``proven``) spans are always selected. Others must score at or above their kind's threshold and
    not be nested in a selected span. Spans are ordered by start, kind and end, and overlapping spans share a tag.
    Null text is treated as empty: it has no spans and ``redacted`` is an empty string.
    """
    df = stash_input_columns(docs, text=sanitize_utf8("text")).withColumn(
        "candidates", find_candidate_spans(F.col("text"))
    )
    df = df.withColumn("spans", _select_spans(model.scored("candidates"), model))
    return restore_input_columns(
        df,
        docs,
        spans=F.col("spans"),
        redacted=_replace_spans(F.col("text"), F.col("spans")),
    )


def _select_spans(candidates: Column, model: PiiModel) -> Column:
    def is_accepted(span: Column) -> Column:
        return span["proven"] | (span["score"] >= model.threshold(span["kind"]))

    def drop_nested(spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, index: span["proven"] | (span["end"] > max_ends[index]),
            )

        return let(_max_preceding_end(spans), filter_by_end)

    accepted = F.filter(candidates, is_accepted)
    sorted_spans = _sort_spans(
        accepted,
        lambda span: [span["start"], -span["end"], ~span["proven"], -span["score"]],
    )
    kind_order = F.lit(list(PII_KINDS))
    return _sort_spans(
        let(sorted_spans, drop_nested),
        lambda span: [span["start"], F.array_position(kind_order, span["kind"])],
    )


def _sort_spans(spans: Column, key_fn) -> Column:
    return F.sort_array(
        F.transform(spans, lambda span: F.struct(*key_fn(span), span.alias("span")))
    )["span"]


def _max_preceding_end(spans: Column) -> Column:
    """Return the running maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def _replace_spans(text: Column, spans: Column) -> Column:
    def redact(characters: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= max_ends[index],
                F.concat(stretch(characters, max_ends[index], span["start"]), tag),
            )

        suffix = stretch(characters, F.element_at(max_ends, -1), F.size(characters))
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    redacted = let(
        F.split(text, ""),
        lambda chars: let(
            _max_preceding_end(spans), lambda max_ends: redact(chars, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
