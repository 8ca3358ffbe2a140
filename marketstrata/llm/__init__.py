"""Prepare a text corpus for language model training: filtering, deduplication, mixing and token output.

The operators take ``documents``, a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as an empty string, texts are never truncated, and empty input produces empty output.
Other columns do not affect the result and pass through unchanged, except that an output column overwrites an input
column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
