"""Prepare text corpora for language model training: filtering, deduplication, mixing and token files.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``. Nothing else in scrubline
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task closure, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
