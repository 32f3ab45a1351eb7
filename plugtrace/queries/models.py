"""Reports based on machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from plugtrace.functions.times import utc_day
from plugtrace.models import clusters
from plugtrace.models.fault_risk import score_fault_risk
from plugtrace.models.power_curve import score_recent_readings
from plugtrace.operators.live import get_lookback_cutoff
from plugtrace.operators.sessions import reconstruct_sessions, extract_session_readings
from plugtrace.operators.tracing import sessionize_events
from plugtrace.sources.snapshot import raw_events


def session_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster completed sessions into four usage patterns."""
    return clusters.cluster_sessions(reconstruct_sessions(raw_events(spark, folder)))


def charging_curve_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last three days' readings with the power predicted from earlier sessions."""
    events = raw_events(spark, folder)
    readings = extract_session_readings(
        sessionize_events(events, "power_offered_w"), "power_offered_w"
    )
    return score_recent_readings(readings, today=utc_day(get_lookback_cutoff(events)))


def fault_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted fault risk and actual outcomes per charger for the last three full days."""
    return score_fault_risk(raw_events(spark, folder))
