"""Operators that prepare text for training language models.

Python code of this package that runs inside tasks is shipped by value, so
executors need the third-party libraries it uses but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
