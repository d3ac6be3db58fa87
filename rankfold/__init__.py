"""Return prediction and portfolio evaluation on stock-by-month panels, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few executor-side functions by value, so executors need only NumPy and
# PyArrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
