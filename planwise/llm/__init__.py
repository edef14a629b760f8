"""Operators that prepare text corpora for training language models.

Functions of this package travel to the executors with their code, so it need not be installed there.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
