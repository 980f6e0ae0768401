"""Lag selection, random forests and linear baselines, fitted for all areas in the same Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle this package's numerical helpers by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
