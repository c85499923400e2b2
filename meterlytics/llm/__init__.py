"""Operators that prepare text, chat and embedding tables for model training.

Functions of this package that run in Python workers are sent with their code,
so the workers need no copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
