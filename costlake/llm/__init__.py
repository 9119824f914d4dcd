"""Corpus preparation for language model training: filtering, deduplication, scoring, sharding and packing.

Operators expect ``doc_id`` and ``text`` columns for documents, and ``page_id``, ``url`` and ``html`` for web pages.
Unless documented otherwise, null text is treated as empty, null is a valid id, duplicate rows produce duplicate
results, empty input produces empty output, and extra columns are ignored or passed through regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
