"""Operators that prepare text corpora for language-model training.

Functions that run in tasks travel with the job, so executors need not have this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
