"""Spark jobs that generate product recommendations from customer reviews.

``functions`` contains column expressions, ``sources`` reads and writes tables, ``operators`` contains
DataFrame transformations, ``plans`` and ``streaming`` compose them into batch and streaming jobs,
and ``queries`` runs any of these against a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
