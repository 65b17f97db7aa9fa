"""LLM training data preparation: text filtering, deduplication, mixing and packing.

Spark handles partitioning and shuffles; each task processes batches of a few megabytes with NumPy
and Arrow.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
