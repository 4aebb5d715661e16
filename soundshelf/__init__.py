"""Catalog analytics, clustering and song recommendations as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers are serialized with the tasks that use them. Executors then
# need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
