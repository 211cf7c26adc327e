"""Operators that prepare a text corpus for training language models.

Text operators read the columns `doc_id` (an integer) and `text`. They ignore all other columns regardless of
name, and filters pass them through unchanged. Null text is treated as empty, and empty input yields an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
