"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. It requires the ``llm`` extra on the executors.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
