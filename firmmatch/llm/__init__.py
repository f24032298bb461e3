"""Operators for preparing large text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their modules, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
