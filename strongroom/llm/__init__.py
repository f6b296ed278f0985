"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame with ``doc_id`` and ``text`` columns. Other columns may have any name, including one
that an operator uses internally: filters and rewrites pass them through, and reports omit them. Long texts
are processed in full and never truncated, but each must fit in the memory of a single task.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
