"""Operators that turn crawled pages and raw documents into training data for language models.

A document table has ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator returns
all input rows, including duplicates, with its results as additional columns. Output columns overwrite
input columns of the same name, other columns pass through unchanged, and empty input produces
empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value with each task so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
