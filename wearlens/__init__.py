"""Machine-health analytics on Spark: failure prediction, model explainability and auditing."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value into task closures, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
