"""Export sessions as JSON Lines for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from plugtrace.sources import files

DOCUMENT_SCHEMA = (
    "sessionId string, stationId string, status string, startTime timestamp, endTime timestamp, "
    "duration double, totalEnergyConsumed struct<value double, unit string>, eventCount bigint"
)
_ISO_UTC_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def export_sessions(sessions: DataFrame, folder: str) -> None:
    """Write sessions as JSON, overwriting any previous export. Null fields are included."""
    files.require_safe_overwrite(sessions.sparkSession, folder, "part-")
    energy = struct(col("total_energy_kwh").alias("value"), lit("kWh").alias("unit"))
    documents = sessions.select(
        col("session_id").alias("sessionId"),
        col("charger_id").alias("stationId"),
        "status",
        col("start_time").alias("startTime"),
        col("end_time").alias("endTime"),
        "duration",
        energy.alias("totalEnergyConsumed"),
        col("event_count").alias("eventCount"),
    )
    documents.write.mode("overwrite").options(
        ignoreNullFields=False, **_ISO_UTC_OPTIONS
    ).json(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported documents and flatten them, using the session table's column names."""
    documents = (
        spark.read.schema(DOCUMENT_SCHEMA)
        .options(mode="FAILFAST", **_ISO_UTC_OPTIONS)
        .json(folder)
    )
    return documents.select(
        col("sessionId").alias("session_id"),
        col("stationId").alias("charger_id"),
        "status",
        col("startTime").alias("start_time"),
        col("endTime").alias("end_time"),
        "duration",
        col("totalEnergyConsumed.value").alias("total_energy_kwh"),
        col("totalEnergyConsumed.unit").alias("energy_unit"),
        col("eventCount").alias("event_count"),
    )
