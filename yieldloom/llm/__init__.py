"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. Documents are DataFrames with ``doc_id`` and
``text`` columns. Each operator documents how it handles nulls, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
