"""Prepare text corpora for training language models: from extraction to search and packing.

The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
