"""Prepare a corpus of `documents` for language model training: filter, deduplicate, score, mix and pack.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's modules by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
