"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import wardline

# Pickle functions by value so that the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(wardline)
