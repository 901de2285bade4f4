"""Resample a corpus to target domain weights, with fractional domain membership per document.

A document with t tokens, memberships p and sampling rate r adds r * t * p to the domains' expected
token totals. Rates are fitted by projected gradient descent on the squared distance between those
totals and their targets. Each step is one aggregation over all documents and collects only one
value per domain to the driver. The implementation uses only built-in DataFrame functions.
"""

import math
import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekeep.llm.columns import eval_once, with_struct_fields
from pulsekeep.workspace import checkpoint

_SAMPLING_RESOLUTION = 1 << 30
_DEVIATION_WARNING_THRESHOLD = 0.01


def mix_to_targets(
    docs: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Add a nonnegative sampling `rate` and an integer `copies` count sampled with that mean.

    `docs` must have `doc_id`, plus `n_tokens` and `memberships` from `with_memberships`. `weights`
    allocates `total_tokens`, which defaults to the corpus token count. A domain without a weight
    has a target of 0, and the weight of a domain without tokens is redistributed to the others.
    Infeasible targets are approximated as closely as possible. Fitting stops when a step changes no
    domain's total by more than `tolerance` times the token budget, or after `max_steps`. Rates are
    unbounded unless `max_rate` is set. A warning reports the actual and target totals of each
    domain whose deviation exceeds both 1% of its target and the `tolerance`.

    Documents without tokens get rate 0. If no weighted domain has tokens, all other rates are 1.
    The random draw depends only on the id and `seed`, so duplicate rows get the same `copies`, and
    null ids share one draw. Existing columns with the same name as an output column are replaced.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    docs = checkpoint(docs)
    memberships_df = checkpoint(docs.select("n_tokens", "memberships"))
    available = _expected_tokens_by_domain(memberships_df, F.lit(1.0))
    total_weight = sum(weights.get(domain, 0.0) for domain in available)
    steps: list[dict[str, float]] = []
    if total_weight:
        budget = sum(available.values()) if total_tokens is None else total_tokens
        targets = {
            domain: budget * weights.get(domain, 0.0) / total_weight
            for domain in available
        }
        totals, max_delta = available, float("inf")
        while max_delta > tolerance * budget and len(steps) < max_steps:
            # Dividing by the available tokens bounds the curvature by 1, so a full step never overshoots.
            steps.append(
                {
                    name: (targets[name] - totals[name]) / available[name]
                    for name in available
                }
            )
            previous, totals = totals, _expected_tokens_by_domain(
                memberships_df, _sampling_rate(steps, max_rate)
            )
            max_delta = max(abs(totals[name] - previous[name]) for name in available)
        _warn_on_missed_targets(totals, targets, tolerance * budget)

    draw = (
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_SAMPLING_RESOLUTION))
        / _SAMPLING_RESOLUTION
    )
    sampling_struct = eval_once(
        _sampling_rate(steps, max_rate),
        lambda rate: F.struct(rate.alias("rate"), F.floor(rate + draw).alias("copies")),
    )
    return with_struct_fields(docs, sampling_struct)


def repeat_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy_no` column."""
    copy_numbers = F.sequence(F.lit(0), F.col("copies") - 1)
    return mixed_df.filter(F.col("copies") > 0).withColumn(
        "copy_no", F.explode(copy_numbers)
    )


def _warn_on_missed_targets(
    totals: Mapping[str, float], targets: Mapping[str, float], abs_tol: float
) -> None:
    messages = [
        f"{name} has {totals[name]:.0f} tokens for a target of {target:.0f}"
        for name, target in sorted(targets.items())
        if abs(totals[name] - target)
        > max(_DEVIATION_WARNING_THRESHOLD * target, abs_tol)
    ]
    if messages:
        warnings.warn(
            f"the mixture misses its targets: {'; '.join(messages)}", stacklevel=3
        )


def _sampling_rate(steps: Sequence[Mapping[str, float]], max_rate: float) -> Column:
    """Build the rate expression: start at 1, apply each gradient step and clip to [0, `max_rate`].

    A document's gradient is the sum of the domain errors, weighted by its memberships. Replaying
    the steps is cheaper than materializing all rates after each one.
    """

    def apply_step(rate: Column, step: Column) -> Column:
        def add_domain_update(acc: Column, membership: Column) -> Column:
            domain_update = F.coalesce(
                F.try_element_at(step, membership["key"]), F.lit(0.0)
            )
            return acc + membership["value"] * domain_update

        updated_rate = F.aggregate(
            F.map_entries("memberships"), rate, add_domain_update
        )
        return F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate)))

    step_maps = [
        F.map_from_arrays(F.lit(list(step)), F.lit(list(step.values())))
        for step in steps
    ]
    fitted_rate = F.aggregate(
        F.array(*step_maps).cast("array<map<string, double>>"), F.lit(1.0), apply_step
    )
    return F.when(F.col("n_tokens") > 0, fitted_rate).otherwise(0.0)


def _expected_tokens_by_domain(
    memberships_df: DataFrame, rate: Column
) -> dict[str, float]:
    """Return the expected token count at `rate` for each domain that has tokens in the corpus."""
    exploded_df = (
        memberships_df.filter(F.col("n_tokens") > 0)
        .select((rate * F.col("n_tokens")).alias("tokens"), "memberships")
        .select("tokens", F.explode("memberships").alias("domain", "share"))
        .filter(F.col("share") > 0)
    )
    return dict(
        exploded_df.groupBy("domain")
        .agg(F.sum(F.col("tokens") * F.col("share")))
        .collect()
    )
