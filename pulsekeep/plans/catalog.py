"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulsekeep.plans import (
    followers,
    heartbeat_history,
    heartbeat_log,
    housekeeping,
    liveness,
    status_history,
    status_log,
)

PLAN_MODULES = (
    liveness,
    followers,
    heartbeat_log,
    heartbeat_history,
    status_log,
    status_history,
    housekeeping,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in PLAN_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
