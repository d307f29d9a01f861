"""Apache Spark jobs for a recommendation platform: ingestion, feature engineering, recommenders and evaluation."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
