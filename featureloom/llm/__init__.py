"""Operators that turn a raw corpus into training data for language models.

This package is optional: it depends on the rest of the library, which never imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
