"""Forecast-market analytics on Spark: ingestion, features, models and forecast evaluation."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that the few Python functions that run on executors are
# serialized with the task and the package does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
