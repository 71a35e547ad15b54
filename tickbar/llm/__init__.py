"""Operators that prepare text corpora for language-model training.

Functions that run inside Spark tasks are shipped with each job, so executors need NumPy,
pandas and PyArrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
