"""Kernels for the corpus operators, run in Python workers on size-bounded Arrow batches.

These modules import nothing from the rest of the library and are pickled by value with each task,
so the library does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
