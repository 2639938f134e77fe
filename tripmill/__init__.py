"""Spark jobs that clean, enrich, audit and analyse taxi trip records."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few functions that run in Python workers are serialized
# with their tasks and the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
