"""Exam-integrity analytics on Spark: which test centers should be audited first, and why."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship the few NumPy helpers with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
