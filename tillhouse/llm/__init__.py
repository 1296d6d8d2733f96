"""Operators that prepare text for training language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors need NumPy and PyArrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
