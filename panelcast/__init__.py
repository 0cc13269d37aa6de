"""Monthly meal demand and spend forecasts from canteen check-in logs, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
