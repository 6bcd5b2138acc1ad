"""Credit-risk analytics on Spark: profile loans, build features, train, evaluate and score."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that executors can run its tasks without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
