"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame with ``doc_id`` and ``text`` columns (``vec_id`` and ``embedding`` for vectors).
Unless documented otherwise, null text is treated as empty, null and duplicate IDs pass through unchanged,
and empty input produces empty output. Other columns are preserved, except that an output column
overwrites an input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
