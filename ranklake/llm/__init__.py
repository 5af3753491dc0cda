"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``queries`` applies them to whole tables.  The
rest of the library does not import this subpackage.

The operators' task functions are sent to Python workers with their code, so
the workers need no copy of this package on their path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
