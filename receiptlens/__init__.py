"""Extract the grand total from scanned receipts with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the helpers that run inside Python tasks by value, so executors
# need NumPy and PyArrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
