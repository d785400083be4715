"""Preparing text corpora for language-model training: cleaning, deduplication,
scoring, mixing, packing, chat formatting and exact vector search."""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors with their code, so these need no
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
