"""Queries on the heartbeat archive: machine activity, heartbeat cadence and silence prediction."""

from pyspark.sql import DataFrame, SparkSession

from pulsekeep.jobs.active_machines import ActiveMachineSketches
from pulsekeep.jobs.archives import HeartbeatArchive
from pulsekeep.learning import behaviour, grace, silence
from pulsekeep.operators import activity, audits
from pulsekeep.operators.messages import to_heartbeats
from pulsekeep.sources.tables import read_table
from pulsekeep.workspace import create_scratch_path


def latest_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest heartbeat time for each machine."""
    return activity.get_latest_heartbeats(_read_heartbeat_history(spark, data_dir))


def heartbeat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's heartbeats and report the gap after each session."""
    return activity.sessionize_heartbeats(_read_heartbeat_history(spark, data_dir))


def heartbeat_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's heartbeat gap statistics and how often gaps exceed the grace period."""
    return activity.compute_gap_stats(_read_heartbeat_history(spark, data_dir))


def heartbeat_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of expected heartbeats received per machine and minute."""
    return activity.compute_heartbeat_coverage(_read_heartbeat_history(spark, data_dir))


def live_machine_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the machines that are live, came online and went offline in each second."""
    return activity.count_live_machines(_read_heartbeat_history(spark, data_dir))


def shared_machine_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by several machines, where one live sender masks the others' failures."""
    return activity.find_shared_machine_names(_read_heartbeat_history(spark, data_dir))


def silence_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each silence by cause; spooled heartbeats indicate that only the network failed."""
    spool = read_table(spark, data_dir, "heartbeat_spool")
    return activity.classify_silence_causes(
        _read_heartbeat_history(spark, data_dir), spool
    )


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the archive from the spool and return each spooled heartbeat's outcome."""
    history = _read_heartbeat_history(spark, data_dir)
    archive = HeartbeatArchive(spark, create_scratch_path(spark, "archive"))
    archive.seed(history)
    spool = read_table(spark, data_dir, "heartbeat_spool")
    return archive.backfill(spool, history, load_id="heartbeat_spool")


def stale_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored statuses that are inconsistent with the heartbeat history."""
    stored_statuses = read_table(spark, data_dir, "machine_status")
    return audits.audit_against_heartbeats(
        stored_statuses, _read_heartbeat_history(spark, data_dir)
    )


def approx_active_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct machines per minute, hour and day across the archive and the raw log."""
    history = _read_heartbeat_history(spark, data_dir)
    recent = to_heartbeats(read_table(spark, data_dir, "heartbeat_log")).select(
        history.columns
    )
    sketches = ActiveMachineSketches(spark, create_scratch_path(spark, "sketches"))
    sketches.add(history.union(recent))
    return sketches.estimates()


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide percentiles of the time between heartbeats, per minute."""
    return activity.compute_gap_quantiles(_read_heartbeat_history(spark, data_dir))


def adaptive_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a timeout per machine and evaluate it against the fixed timeout on later heartbeats."""
    return grace.evaluate_adaptive_grace(_read_heartbeat_history(spark, data_dir))


def silence_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that a machine is about to stop sending, scored on a holdout period."""
    return silence.predict_silences(_read_heartbeat_history(spark, data_dir))


def machine_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines into four clusters by sending behaviour, e.g. steady, jittery, flaky, slow."""
    return behaviour.cluster_profiles(
        behaviour.build_heartbeat_profiles(_read_heartbeat_history(spark, data_dir))
    )


def _read_heartbeat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "heartbeat_history")
