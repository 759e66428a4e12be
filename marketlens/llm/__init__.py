"""Operators that prepare text corpora for training language models.

Functions of this package travel to the executors by value, so a cluster needs only numpy
and pyarrow beside Spark, not an installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
