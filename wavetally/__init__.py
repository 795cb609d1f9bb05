"""Apache Spark reconciliation jobs for a customer migration that runs in waves."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
