"""Prepare text for training language models: filter, deduplicate, audit, mix, format and pack it.

Operators take and return DataFrames. They read the columns listed in their docstrings and pass
all others through; an output column replaces an input column of the same name. ``jobs`` applies
them to whole tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
