"""Operators that turn crawled pages and raw documents into training data for language models.

Each operator reads only the specified input columns, so other columns never collide with its own.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
