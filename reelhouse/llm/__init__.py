"""Operators that prepare text corpora for language-model training.

Functions of this package that run inside Spark tasks are sent to the executors
with the task, so executors need the third-party libraries but no copy of this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
