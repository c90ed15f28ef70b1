"""Preparing text corpora for training language models: cleaning, deduplication, tokens and scores.

Functions of this package that run in Python tasks are pickled by value, so
executors need the libraries it uses but no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
