"""Prepare language model training data from crawled text.

The operators take DataFrames with the columns `doc_id` and `text`, or `html` for pages. `queries` applies each of them
to the stored tables. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
