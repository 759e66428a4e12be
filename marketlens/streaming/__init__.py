"""Structured Streaming jobs.

Functions of this package that run on executors travel there by value, so a cluster needs only
pandas and pyarrow beside Spark, not an installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
