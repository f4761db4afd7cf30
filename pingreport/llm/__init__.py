"""Operators that prepare text and vectors for training language models.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies
them to stored tables. Functions that run inside Python workers are pickled by
value, so executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
