"""Queries on the archive of status changes: availability, outages and failure patterns."""

from pyspark.sql import DataFrame, SparkSession

from pulsekeep.learning import forecast, lifetimes
from pulsekeep.operators import changes, failures, outages, throttle
from pulsekeep.sources.tables import read_table


def status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity intervals for point-in-time lookups of each machine's status."""
    return changes.build_status_intervals(_read_valid_changes(spark, data_dir))


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time in each status and the fraction spent healthy, per machine and day."""
    return changes.daily_availability(_read_valid_changes(spark, data_dir))


def transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions per day, flagging those that the liveness rules cannot produce."""
    return changes.audit_transitions(_read_valid_changes(spark, data_dir))


def fleet_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the machines in each status at the start of every hour."""
    return changes.count_statuses_by_hour(_read_valid_changes(spark, data_dir))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outage from failure to full recovery, with its number of start attempts."""
    return outages.outage_episodes(_read_valid_changes(spark, data_dir))


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's mean time between failures (MTBF) and to recovery (MTTR)."""
    return outages.compute_reliability_metrics(_read_valid_changes(spark, data_dir))


def recovery_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve: the probability that an outage lasts beyond each duration."""
    return outages.estimate_recovery_curve(_read_valid_changes(spark, data_dir))


def uptime_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each machine's uptimes to tell early failure from wear-out."""
    return lifetimes.fit_uptime_weibull(_read_valid_changes(spark, data_dir))


def flapping_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a machine failed at least five times within ten minutes."""
    return failures.detect_flapping_periods(_read_status_history(spark, data_dir))


def mass_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incidents in which at least 5% of the fleet failed within five minutes."""
    return failures.detect_mass_outages(_read_status_history(spark, data_dir))


def worst_machines_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's top ten machines by failure count, with their previous week's results."""
    return failures.rank_machines_by_weekly_failures(
        _read_status_history(spark, data_dir)
    )


def co_failing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machine pairs that repeatedly fail in the same second.

    Such pairs are likely to share a power supply, network or host.
    """
    return failures.find_co_failing_pairs(_read_status_history(spark, data_dir))


def failure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failure domains: the connected components of the graph of co-failing pairs."""
    return failures.find_failure_groups(_read_status_history(spark, data_dir))


def alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle failure alerts to one per machine per hour, reporting what each alert suppresses."""
    return throttle.throttle_alerts(_read_status_history(spark, data_dir))


def outage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's actual and forecast failure counts for each hour of the last week."""
    return forecast.forecast_failures(_read_status_history(spark, data_dir))


def _read_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_history")


def _read_valid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.get_valid_changes(_read_status_history(spark, data_dir))
