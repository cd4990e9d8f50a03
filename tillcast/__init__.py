"""Retail demand analytics, forecasting and retrieval on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers used inside tasks are serialised with the job and executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
