"""Operators that prepare text collections for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their tasks, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
