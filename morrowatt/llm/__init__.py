"""Operators that prepare text corpora for training language models.

Unless documented otherwise, an operator treats null text as an empty string and reads only the
columns it names, so other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's numerical helpers by value so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
