"""Preparing text for language-model training: filters, deduplication, mixing and tokenization.

Each module holds one operator with its own interface on DataFrames, and a ``run_*`` job of
``(spark, root)`` that applies it to a whole input table. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them: executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
