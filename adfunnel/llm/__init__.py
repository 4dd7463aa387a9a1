"""Operators that prepare a text corpus for language-model training.

Executor-side functions are pickled by value, so executors need NumPy, PyArrow and `regex` but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
