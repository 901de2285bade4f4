"""Tests for sketches and models against exact results, held-out data and degenerate input."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulsekeep.jobs.active_machines import ActiveMachineSketches
from pulsekeep.learning import behaviour
from pulsekeep.learning.forecast import forecast_failures
from pulsekeep.learning.lifetimes import fit_uptime_weibull
from pulsekeep.learning.silence import predict_silences
from pulsekeep.model import HEALTHY, UNHEALTHY
from pulsekeep.operators.activity import GAP_QUANTILES
from pulsekeep.operators.beats import get_heartbeat_time_range
from pulsekeep.operators.changes import get_valid_changes
from pulsekeep.plans import heartbeat_history, sql, status_history
from pulsekeep.sources.tables import read_table
from tests.awkward_tables import DAY, HOUR, generate_edge_case_tables, write_tables
from tests.builders import make_df, collect_sorted_rows, statuses
from tests.comparison import assert_same_rows, run_sql

SILENCE_CASES_SQL = """
    , marks AS (
        SELECT DISTINCT machine_name, ceil(ms / 5000)::BIGINT * 5000 AS mark FROM beats
        WHERE mark - ms < 1000
    ), ends AS (
        SELECT * FROM beats
        QUALIFY (lead(gap) OVER (PARTITION BY machine_name ORDER BY ms) <= 2000) IS NOT TRUE
    )
    SELECT machine_name, epoch_ms(mark) AS at_time, EXISTS (
        FROM ends e
        WHERE e.machine_name = m.machine_name AND ms > mark - 1000 AND ms <= mark + 5000
    ) AS went_silent
    FROM marks m
    WHERE mark + 7000 <= (SELECT max(ms) FROM beats)
      AND mark * 10 > (SELECT 3 * min(ms) + 7 * max(ms) FROM beats)
"""


def run_reference_query(cte_name: str, query: str, data_dir: str):
    return run_sql(f"WITH {sql.render_sql(f'shared/{cte_name}')} {query}", data_dir)


def log_likelihood(durations, observed, shape, scale) -> float:
    log_scaled = np.log(durations / scale)
    log_hazards = np.log(shape / scale) + (shape - 1) * log_scaled[observed]
    return log_hazards.sum() - np.exp(shape * log_scaled).sum()


def assert_maximizes_likelihood(durations, observed, shape, scale) -> None:
    fitted_log_likelihood = log_likelihood(durations, observed, shape, scale)
    for step in (1e-5, -1e-5):
        assert (
            log_likelihood(durations, observed, shape * (1 + step), scale)
            < fitted_log_likelihood
        )
        assert (
            log_likelihood(durations, observed, shape, scale * (1 + step))
            < fitted_log_likelihood
        )


def test_active_machine_estimates_are_close_to_exact_counts(spark, data_dir):
    query = """
        SELECT grain, date_trunc(grain, time), count(DISTINCT machine_name)
        FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM (
            SELECT machine_name, event_time AS time FROM logged_heartbeats UNION ALL
            SELECT machine_name, event_time::TIMESTAMP FROM heartbeat_history))
        WHERE machine_name IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    expected_rows = run_reference_query(
        "logged_heartbeats", query, data_dir
    ).to_pylist()
    estimates = collect_sorted_rows(
        heartbeat_history.approx_active_machines(spark, data_dir)
    )
    for (grain, start, estimate), row in zip(estimates, expected_rows, strict=True):
        *period, exact_count = row.values()
        assert [grain, start.replace(tzinfo=None)] == period
        assert abs(estimate - exact_count) <= max(2, exact_count * 0.05)


def test_sketches_stay_small_and_do_not_double_count_overlapping_loads(spark, tmp_path):
    heartbeats_df = spark.range(300_000).select(
        F.col("id").cast("string").alias("machine_name"),
        F.timestamp_seconds(F.col("id") % 180).alias("event_time"),
    )
    sketches = ActiveMachineSketches(spark, str(tmp_path))
    sketches.add(heartbeats_df)
    sketches.add(heartbeats_df)
    for grain, estimate in collect_sorted_rows(
        sketches.estimates(), "grain", "machines"
    ):
        assert estimate == pytest.approx(
            100_000 if grain == "minute" else 300_000, rel=0.03
        )
    assert (
        spark.read.parquet(str(tmp_path)).agg(F.max(F.length("sketch"))).first()[0]
        < 17_000
    )


def test_gap_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = (
        "SELECT list(gap ORDER BY gap) FROM beats WHERE gap > 0 GROUP BY ms // 60000"
    )
    gaps_by_minute = (
        run_reference_query("beats", f"{query} ORDER BY ms // 60000", data_dir)
        .column(0)
        .to_pylist()
    )
    estimates = collect_sorted_rows(
        heartbeat_history.approx_gap_quantiles(spark, data_dir)
    )
    for (_, count, *values), gaps in zip(estimates, gaps_by_minute, strict=True):
        assert count == len(gaps) and values == sorted(values)
        tolerance = count / 2_000 + 1
        for value, quantile in zip(values, GAP_QUANTILES.values()):
            min_rank = gaps.index(value) + 1
            max_rank = np.searchsorted(gaps, value, "right")
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_weibull_fits_maximize_likelihood(spark, data_dir):
    query = """
        SELECT machine_name, list(length_ms / 1000) AS lengths, list(end_ms IS NOT NULL) AS ended
        FROM spells WHERE status = 'Healthy' AND length_ms > 0 GROUP BY machine_name
        HAVING count(end_ms) >= 5 AND count(DISTINCT end_ms - start_ms) > 1 ORDER BY machine_name
    """
    fits = collect_sorted_rows(status_history.uptime_weibull_fit(spark, data_dir))
    for fit, row in zip(
        fits, run_reference_query("spells", query, data_dir).to_pylist(), strict=True
    ):
        observed = np.array(row["ended"])
        assert fit[:3] == (row["machine_name"], observed.sum(), (~observed).sum())
        assert_maximizes_likelihood(np.array(row["lengths"]), observed, *fit[3:])


def test_weibull_fit_handles_large_samples_and_nearly_equal_durations(spark):
    rng = random.Random(6)
    uptimes_by_machine = {
        "busy": [1 + int(rng.weibullvariate(50_000, 0.7)) for _ in range(20_000)],
        "punctual": [HOUR + jitter for jitter in (0, 900, 0, 2_000, 1_500)],
        "too even": [HOUR] * 5,
        "too few": [1, 2, 3, 4],
    }
    rows = []
    for name, durations in uptimes_by_machine.items():
        for day, duration in enumerate(durations):
            rows += [
                (name, day * DAY, HEALTHY),
                (name, day * DAY + duration, UNHEALTHY),
            ]
    fits = collect_sorted_rows(
        fit_uptime_weibull(get_valid_changes(statuses(spark, rows)))
    )
    assert [fit[0] for fit in fits] == ["busy", "punctual"]
    assert fits[0][3:] == pytest.approx((0.7, 50), rel=0.03)
    for name, num_observed, _, shape, scale in fits:
        assert_maximizes_likelihood(
            np.array(uptimes_by_machine[name]) / 1_000,
            np.full(num_observed, True),
            shape,
            scale,
        )


def test_silence_risk_has_high_auc_on_held_out_data(spark, data_dir):
    scored_df = heartbeat_history.silence_prediction(spark, data_dir)
    assert_same_rows(
        scored_df.drop("risk"),
        run_reference_query("beats", SILENCE_CASES_SQL, data_dir),
    )
    scored_pdf = scored_df.toPandas()
    num_positive = scored_pdf.went_silent.sum()
    num_negative = (~scored_pdf.went_silent).sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.went_silent].mean() - (num_positive + 1) / 2
    ) / num_negative
    assert scored_pdf.risk.between(0, 1).all() and auc > 0.85


def test_silence_labels_match_reference_on_edge_cases(spark, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_tables(seed=2))
    scored_df = heartbeat_history.silence_prediction(spark, data_dir)
    assert_same_rows(
        scored_df.drop("risk"),
        run_reference_query("beats", SILENCE_CASES_SQL, data_dir),
    )


def test_silence_risk_does_not_leak_future_data(spark, data_dir):
    history_df = read_table(spark, data_dir, "heartbeat_history")
    cutoff_ms = get_heartbeat_time_range(history_df)[1] // 5_000 * 5_000 - 60_000
    history_with_gap_df = history_df.where(
        ~F.unix_millis("event_time").between(cutoff_ms + 1, cutoff_ms + 30_000)
    )
    baseline_df, perturbed_df = (
        predict_silences(heartbeats_df)
        .where(F.unix_millis("at_time") <= cutoff_ms)
        .drop("went_silent")
        for heartbeats_df in (history_df, history_with_gap_df)
    )
    assert_same_rows(baseline_df, perturbed_df)


def test_clusters_converge_and_explain_most_of_the_variance(spark, data_dir):
    query = """
        SELECT machine_name, avg(ln(gap)) AS log_mean, stddev_pop(ln(gap)) AS log_spread,
               avg((gap > 1000)::INT) AS long_share
        FROM beats GROUP BY machine_name HAVING count(gap) >= 50
    """
    clustered_df = heartbeat_history.machine_behaviour_clusters(spark, data_dir)
    assert_same_rows(
        clustered_df.drop("cluster_no"), run_reference_query("beats", query, data_dir)
    )
    machines_pdf = clustered_df.toPandas()
    features = machines_pdf[list(behaviour.FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(machines_pdf.cluster_no).mean()
    distances = pd.DataFrame(
        {
            cluster_no: ((standardized - c) ** 2).sum(axis=1)
            for cluster_no, c in centroids.iterrows()
        }
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.idxmin(axis=1) == machines_pdf.cluster_no).all()
    assert distances.min(axis=1).sum() <= (standardized**2).to_numpy().sum() / 2


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_cluster_count_matches_distinct_profile_count(spark, distinct):
    log_means = [6.2] * 40 + [6.3, 6.4, 900.0][: distinct - 1]
    rows = [(str(i), log_mean, 0.1, 0.0) for i, log_mean in enumerate(log_means)]
    schema = (
        "machine_name string, log_mean double, log_spread double, long_share double"
    )
    clustered_df = behaviour.cluster_profiles(make_df(spark, rows, schema))
    assert clustered_df.select("cluster_no").distinct().count() == distinct


def test_forecast_outperforms_mean_baseline_on_held_out_week(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    hours = (
        run_reference_query("failures", "SELECT ms // 3600000 FROM failures", data_dir)
        .column(0)
        .to_numpy()
    )
    start = hours.min() // 24 * 24
    end = hours.max() // 24 * 24 + 24
    train_counts, test_counts = np.split(
        np.bincount(hours - start, minlength=end - start), [-168]
    )
    _, failures, forecast = zip(
        *collect_sorted_rows(status_history.outage_forecast(spark, data_dir))
    )
    assert list(failures) == list(test_counts)
    assert (
        np.abs(test_counts - forecast).mean()
        <= 0.6 * np.abs(test_counts - train_counts.mean()).mean()
    )


def test_forecast_ignores_test_week_and_is_zero_without_training_data(spark):
    train_rows = [
        ("a", hour * HOUR + n, UNHEALTHY) for hour in range(48) for n in range(hour % 3)
    ]
    quiet_week = [("a", 8 * DAY, UNHEALTHY)]
    busy_week = quiet_week + [("b", 3 * DAY + n, UNHEALTHY) for n in range(500)]
    quiet_forecast, busy_forecast, untrained_forecast = (
        collect_sorted_rows(
            forecast_failures(statuses(spark, rows)), "hour_start", "forecast"
        )
        for rows in (train_rows + quiet_week, train_rows + busy_week, busy_week)
    )
    assert quiet_forecast == busy_forecast
    assert [value for _, value in quiet_forecast] == pytest.approx([0, 1, 2] * 56)
    assert [value for _, value in untrained_forecast] == [0] * 168
