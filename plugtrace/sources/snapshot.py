"""Readers for a snapshot of a fleet's inputs: a folder with one Parquet table per source."""

from pyspark.sql import DataFrame, SparkSession

from plugtrace import schemas


def _read_parquet(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the frames that have already been ingested."""
    return _read_parquet(spark, folder, "raw_events", schemas.RAW_EVENTS)


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the live feed lines that have not been ingested yet."""
    return _read_parquet(spark, folder, "feed_lines", schemas.FEED_LINES)


def read_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed lines as a stream. The glob matches the table as either a file or a folder."""
    return spark.readStream.schema(schemas.FEED_LINES).parquet(
        f"{folder}/{{feed_lines}}.parquet"
    )


def drop_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the names and arrival times of the historical log files pending ingestion."""
    return _read_parquet(spark, folder, "drop_files", schemas.DROP_FILES)


def drop_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the numbered lines of the pending historical log files."""
    return _read_parquet(spark, folder, "drop_lines", schemas.DROP_LINES)


def charger_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Read the operator's charger-to-site lookup table."""
    return _read_parquet(spark, folder, "charger_sites", schemas.CHARGER_SITES)
