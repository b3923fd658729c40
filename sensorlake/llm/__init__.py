"""Operators that prepare a text corpus for LLM training: filtering, deduplication, tokenization and archiving."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so that executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
