"""Coldtrail: archive a partitioned event log to object storage, with verification at every step."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that the few functions that run on executors work without it being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
