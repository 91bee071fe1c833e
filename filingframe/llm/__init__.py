"""Operators for preparing language-model training data with Spark.

Each module holds one operator over DataFrames. Functions that run in Python
workers are sent to them by value, so workers need not have this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
