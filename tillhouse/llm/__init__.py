"""Prepare text corpora for language model training: extraction, filtering, deduplication, mixing and sharding.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need numpy and pyarrow installed, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
