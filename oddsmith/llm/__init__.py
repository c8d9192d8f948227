"""Operators that turn a web crawl into training data for language models.

Unless documented otherwise, they take a DataFrame with ``doc_id`` and ``text`` and return one row per
input row, including duplicates. Null text is treated as empty. Columns listed in ``keep`` are passed
through unless a result column has the same name and replaces them; all other columns are ignored.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
