"""Spark jobs for hourly weather and solar output across a fleet of sites."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run inside tasks by value, so
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
