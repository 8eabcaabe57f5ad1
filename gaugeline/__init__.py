"""Validate river simulations against gauge records across many runs with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the package's Python UDFs by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
