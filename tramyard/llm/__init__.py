"""Turn a text corpus into training data: filter, deduplicate, decontaminate, pack and write it."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
