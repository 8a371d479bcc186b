"""The only code that runs in Python workers: three small kernels that SQL cannot express.

Spark partitions, bounds and sorts their input and passes it in as Arrow batches. They import nothing
from the rest of the package and are pickled by value with the task, so executors need not install it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
