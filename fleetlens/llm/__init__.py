"""Preparing text corpora for language-model training: rules, extraction, deduplication, mixing, output."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel with the jobs that use them; executors need not have it installed.
register_pickle_by_value(sys.modules[__name__])
