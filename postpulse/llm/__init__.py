"""Operators for preparing language-model training data.

Each module holds one operator and the query that runs it over a data folder.
Functions that run on executors are shipped by value, so workers need not have
this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
