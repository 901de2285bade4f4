"""Weibull fits of each machine's time to failure.

A shape below 1 indicates early failures (the machine tends to fail soon after a restart).
A shape above 1 indicates wear-out failures.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.functions.times import SECOND_MS
from pulsekeep.model import HEALTHY, UNHEALTHY
from pulsekeep.operators.outages import compute_episode_durations
from pulsekeep.primitives.joins import lookup
from pulsekeep.workspace import checkpoint

# The initial estimate bins episodes whose log ratios match to this relative precision. This bounds
# each machine's summary size regardless of episode count, with an error of about precision squared.
_POOLING_PRECISION = 1e-4
_BISECTION_STEPS = 50


def fit_uptime_weibull(changes: DataFrame, min_failures: int = 5) -> DataFrame:
    """Estimate the Weibull `shape` and `scale_s` of each machine's uptime by maximum likelihood.

    Ongoing episodes are right-censored. A machine needs at least `min_failures` completed
    episodes, not all of the same duration. The likelihood uses the log ratio ln(longest / length),
    stored as `shortfall`, so its exponentials cannot overflow for any shape. An initial estimate
    from binned episodes is refined by one Newton step over all episodes, which squares its error.
    """
    length_ms = F.col("length_ms")
    longest_ms = F.col("longest_ms")
    episodes = checkpoint(
        compute_episode_durations(changes, HEALTHY, UNHEALTHY).where(length_ms > 0)
    )
    uncensored_ms = F.when(F.col("ended"), length_ms)
    is_eligible = (F.count(uncensored_ms) >= min_failures) & (
        F.min(uncensored_ms) < F.max(uncensored_ms)
    )
    eligible_machines = (
        episodes.groupBy("machine_name")
        .agg(F.when(is_eligible, F.max(length_ms)).alias("longest_ms"))
        .dropna()
    )
    log_ratio = F.log1p((longest_ms - length_ms) / length_ms)
    with_ratios = lookup(episodes, eligible_machines, ["machine_name"]).withColumn(
        "shortfall", log_ratio
    )
    return _newton_step(
        lookup(with_ratios, _estimate_initial_shapes(with_ratios), ["machine_name"])
    )


def _estimate_initial_shapes(episodes: DataFrame) -> DataFrame:
    log_ratio = F.col("shortfall")
    summaries = (
        episodes.groupBy("machine_name", F.floor(F.log(log_ratio) / _POOLING_PRECISION))
        .agg(
            F.count("*").alias("spells"),
            F.avg(log_ratio).alias("shortfall"),
            F.count_if("ended").alias("failures"),
            F.sum(F.when(F.col("ended"), log_ratio)).alias("failure_shortfall"),
        )
        .groupBy("machine_name")
        .agg(
            (F.sum("failure_shortfall") / F.sum("failures")).alias("mean_shortfall"),
            F.sort_array(F.collect_list(F.struct("shortfall", "spells"))).alias(
                "pools"
            ),
        )
    )
    initial_shape = F.pandas_udf(_solve_weibull_shape, "double")(
        "pools.shortfall", "pools.spells", "mean_shortfall"
    )
    return summaries.select("machine_name", initial_shape.alias("start"))


def _newton_step(episodes: DataFrame) -> DataFrame:
    """Refine the initial shape in `start` with one Newton step and derive the scale.

    See `_solve_weibull_shape` for the likelihood equation.
    """
    log_ratio = F.col("shortfall")
    initial_shape = F.col("start")
    weight = F.exp(-initial_shape * log_ratio)
    total_weight = F.sum(weight)
    num_failures = F.count_if("ended")
    mean = F.sum(weight * log_ratio) / total_weight
    variance = F.sum(weight * log_ratio * log_ratio) / total_weight - mean * mean
    residual = 1 / initial_shape + mean - F.avg(F.when(F.col("ended"), log_ratio))
    step = residual / (1 / (initial_shape * initial_shape) + variance)
    scale_ms = F.col("longest_ms") * F.pow(
        total_weight * F.exp(-step * mean) / num_failures, 1 / (initial_shape + step)
    )
    fits = episodes.groupBy("machine_name", "longest_ms", "start").agg(
        num_failures.alias("ended"),
        (F.count("*") - num_failures).alias("censored"),
        (initial_shape + step).alias("shape"),
        (scale_ms / SECOND_MS).alias("scale_s"),
    )
    return fits.drop("longest_ms", "start")


def _solve_weibull_shape(
    shortfalls: pd.Series, counts: pd.Series, mean_of_ended: pd.Series
) -> pd.Series:
    """Solve the likelihood equation for the shape by bisection, vectorized across machines.

    `shortfalls` holds each machine's binned log ratios. With weights exp(-shape * log_ratio), the
    equation is 1 / shape + weighted mean log ratio = `mean_of_ended`. The weighted mean lies
    between 0 and ln(episode count) / shape, which gives the initial bracket.
    """
    machine_idx = np.repeat(np.arange(len(shortfalls)), shortfalls.map(len))
    log_ratio = np.concatenate(shortfalls.tolist())
    count = np.concatenate(counts.tolist())
    target = mean_of_ended.to_numpy()
    low = 1 / target
    high = (1 + np.log(np.bincount(machine_idx, count))) / target
    for _ in range(_BISECTION_STEPS):
        shape = (low + high) / 2
        weight = count * np.exp(-shape[machine_idx] * log_ratio)
        total_weight = np.bincount(machine_idx, weight)
        too_low = (
            1 / shape + np.bincount(machine_idx, weight * log_ratio) / total_weight
            > target
        )
        low = np.where(too_low, shape, low)
        high = np.where(too_low, high, shape)
    return pd.Series(shape)
