"""Spark pipelines for market trade data, from feed frames through a topic and a table to charts."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
