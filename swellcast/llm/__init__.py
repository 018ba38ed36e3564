"""Operators that turn a web crawl into training data for language models.

Unless documented otherwise, operators evaluate each input row individually, so null and duplicate
ids need no prior cleanup. When input columns are passed through, any that share a name with an
output column are overwritten and the rest are unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
