"""Operators that turn a raw document corpus into training data for language models.

Each operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. It selects only
the columns it needs, so extra input columns never collide with its internal ones.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
