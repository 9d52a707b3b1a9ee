"""Jobs that prepare language-model training data: deduplication, filtering, tokenisation and sharding.

Functions that run in tasks are sent to the executors by value, so those need
not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
