"""Machine liveness monitoring on Spark: derive status changes and fleet reports from heartbeats."""

import sys

from pyspark import cloudpickle

from pulsekeep.model import HEALTHY, INITIALIZING, UNHEALTHY, LivenessRules

__all__ = ["HEALTHY", "INITIALIZING", "UNHEALTHY", "LivenessRules"]

# Pickle the few functions that run in Python workers by value, so executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
