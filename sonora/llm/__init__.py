"""Operators that prepare text corpora and embeddings for language-model training.

Each module holds one operator with a general DataFrame interface;
``queries`` applies them to whole tables with production parameters.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run in Python workers; ship them by value, so that
# executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
