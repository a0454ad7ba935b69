"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run on executors travel with their job, so the package needs no installation there.
register_pickle_by_value(sys.modules[__name__])
