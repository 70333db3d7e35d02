"""Beatbook: a police-incident warehouse and its analytics, written as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# A few jobs run NumPy inside their tasks. Pickling by value ships that code with the task, so the
# package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
