"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, operators read the columns `doc_id` (an integer) and `text`, treat
null text as empty, and return an empty result for empty input. Other columns, regardless of name,
are ignored by reporting operators and preserved by operators that return documents.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
