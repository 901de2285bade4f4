"""Predict whether a machine is about to stop sending heartbeats.

Heartbeats tend to slow down before they stop, and machines with past silences are likely to have
more. A logistic regression scores these features at regular check times (`mark_ms`).
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekeep.functions.times import SECOND_MS, ceil_to_multiple
from pulsekeep.operators.activity import SILENCE_THRESHOLD_MS
from pulsekeep.operators.beats import compute_heartbeat_gaps, get_heartbeat_time_range
from pulsekeep.workspace import checkpoint_and_measure

CHECK_INTERVAL_MS = 5 * SECOND_MS
FEATURES = ("slowdown", "last_slowdown", "quiet_s", "silence_rate")

_ALIVE_WITHIN_MS = SECOND_MS
_BASELINE_INTERVALS = 60
_LABEL_DELAY_MS = CHECK_INTERVAL_MS + SILENCE_THRESHOLD_MS

# Smoothing prior: assume one silence per 1,000 gaps for a machine with no history.
_PRIOR_SILENCES = 0.1
_PRIOR_GAPS = 100


def predict_silences(heartbeats: DataFrame, train_percent: int = 70) -> DataFrame:
    """Train on the first `train_percent` of the time range and score all later examples.

    `risk` uses only heartbeats up to `at_time`; `went_silent` is the observed outcome.
    """
    first_ms, last_ms = get_heartbeat_time_range(heartbeats)
    cutoff_ms = first_ms + (last_ms - first_ms) * train_percent // 100
    check_ms = F.col("mark_ms")
    is_train = check_ms + _LABEL_DELAY_MS <= cutoff_ms
    examples, train_counts = checkpoint_and_measure(
        build_silence_examples(heartbeats).filter(
            check_ms + _LABEL_DELAY_MS <= last_ms
        ),
        cases=F.count_if(is_train),
        silences=F.count_if(is_train & F.col("went_silent")),
    )
    if 0 < train_counts["silences"] < train_counts["cases"]:
        risk = fit_risk_model(examples.filter(is_train))
    else:
        risk = F.lit((train_counts["silences"] + 1) / (train_counts["cases"] + 2))
    return examples.filter(check_ms > cutoff_ms).select(
        "machine_name",
        F.timestamp_millis(check_ms).alias("at_time"),
        "went_silent",
        risk.alias("risk"),
    )


def build_silence_examples(heartbeats: DataFrame) -> DataFrame:
    """Return the `FEATURES` and label for each machine and check time with a recent heartbeat.

    `went_silent` is true if a silence starts between that heartbeat and the next check time.
    """
    check_ms = F.col("mark_ms")
    last_ms = F.col("last_ms")
    intervals = _aggregate_intervals(heartbeats)
    # The window sorts only one row per machine and check time, regardless of heartbeat volume.
    machine_window = Window.partitionBy("machine_name").orderBy(check_ms)
    sum_cols = ("gaps", "log_sum", "silences")
    intervals = intervals.withColumns(
        {f"all_{name}": F.sum(name).over(machine_window) for name in sum_cols}
    )
    gaps, log_sum, silences = (
        F.col(f"all_{name}")
        - F.lag(f"all_{name}", _BASELINE_INTERVALS, 0).over(machine_window)
        for name in sum_cols
    )
    baseline = F.try_divide(log_sum, gaps)

    def compute_slowdown(log_gap: Column) -> Column:
        return F.least(F.greatest(log_gap - baseline, F.lit(0.0)), F.lit(1.0))

    # A silence is recorded in the interval where it ends, at most two rows ahead. The silence
    # after a machine's final heartbeat never ends, so it is handled separately.
    final_beat_ms = F.when(
        F.lead(check_ms, 2).over(machine_window).isNull(),
        F.coalesce(F.lead(last_ms).over(machine_window), last_ms),
    )
    next_silence_ms = F.least(
        *[F.lead("silent_from_ms", offset).over(machine_window) for offset in (1, 2)],
        final_beat_ms,
    )
    examples = intervals.select(
        "machine_name",
        check_ms,
        (next_silence_ms <= check_ms + CHECK_INTERVAL_MS)
        .eqNullSafe(True)
        .alias("went_silent"),
        compute_slowdown(F.try_divide("log_sum", "gaps")).alias("slowdown"),
        compute_slowdown(F.col("last_log_gap")).alias("last_slowdown"),
        ((check_ms - last_ms) / SECOND_MS).alias("quiet_s"),
        F.log((silences + _PRIOR_SILENCES) / (gaps + _PRIOR_GAPS)).alias(
            "silence_rate"
        ),
    )
    return examples.filter(F.col("quiet_s") < _ALIVE_WITHIN_MS / SECOND_MS)


def fit_risk_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return a column that scores `build_silence_examples` rows."""
    labelled = examples.withColumn("label", F.col("went_silent").cast("double"))
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(assembled)
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _aggregate_intervals(heartbeats: DataFrame) -> DataFrame:
    """Aggregate normal gaps and silences by machine and the check interval in which they end."""
    gap_ms = F.col("gap_ms")
    log_gap = F.when(gap_ms <= SILENCE_THRESHOLD_MS, F.log(gap_ms))
    silence_start_ms = F.when(gap_ms > SILENCE_THRESHOLD_MS, F.col("from_ms"))
    return (
        compute_heartbeat_gaps(heartbeats)
        .dropna(subset=["to_ms"])
        .groupBy(
            "machine_name",
            ceil_to_multiple(F.col("to_ms"), CHECK_INTERVAL_MS).alias("mark_ms"),
        )
        .agg(
            F.max("to_ms").alias("last_ms"),
            F.count(log_gap).alias("gaps"),
            F.coalesce(F.sum(log_gap), F.lit(0.0)).alias("log_sum"),
            F.max_by(log_gap, "to_ms").alias("last_log_gap"),
            F.count(silence_start_ms).alias("silences"),
            F.min(silence_start_ms).alias("silent_from_ms"),
        )
    )
