"""Prepare a text corpus for training a language model: filter, deduplicate and pack it.

Each operator is a DataFrame transformation in its own module. ``jobs`` applies the operators to
the tables under an input root. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
