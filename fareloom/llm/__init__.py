"""Operators that prepare text, conversations and embeddings for training language models.

Nothing else in fareloom imports this package. Its README lists the operators and how they handle edge cases.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with each task, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
