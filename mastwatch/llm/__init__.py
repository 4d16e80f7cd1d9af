"""Corpus preparation for language-model training: cleaning, deduplication, filtering, tokenization and archiving.

Operators take and return DataFrames. Those that annotate documents preserve all rows and unrelated
columns, and overwrite existing columns that share a name with an output column, like ``withColumn``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
