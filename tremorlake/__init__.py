"""Earthquake ingestion, regional forecasting and user alerts on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize this package's functions by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
