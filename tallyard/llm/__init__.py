"""LLM training corpus preparation: language identification, deduplication, filtering, scoring and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
