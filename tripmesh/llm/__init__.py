"""Text corpus preparation for language model training: filtering, deduplication, mixing, formatting and packing."""

import sys

from pyspark import cloudpickle

# Pickle by value to ship this package's NumPy code with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
