"""Spam filtering on Spark: load and profile mail, train and compare filters, and run plaintext or encrypted scoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
