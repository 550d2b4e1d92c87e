"""PII detection and redaction using regex candidates scored by gradient-boosted trees.

High-recall patterns generate overlapping candidate spans (:mod:`.candidates`). The trees score each span on
format and context features, with a threshold calibrated per PII kind (:mod:`.model`). Spans that meet the
threshold or pass strict validation are redacted (:mod:`.redaction`). The trees are compiled into a SQL
expression, so detection is a projection of built-in functions with no shuffle and no Python on the executors.
"""
