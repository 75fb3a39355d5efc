"""Churn scoring, drift monitoring and retention economics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship the few NumPy helpers with the tasks that use them, so
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
