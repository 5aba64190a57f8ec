"""Preparing text corpora for language-model training with Spark.

Functions of this package travel to Spark's Python workers by value, so the workers need not
have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
