"""Feature engineering, profiling and regression for sale prices, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy kernels with the tasks that call them, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
