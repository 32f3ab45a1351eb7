"""Profile and preview warehouse tables."""

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from plugtrace.operators.explorer import PREVIEW_ROWS, preview_table
from plugtrace.runtime import empty_dataframe
from plugtrace.sources import files
from plugtrace.sources.tables import ORIGIN_COLUMN
from plugtrace.sources.warehouse import ARCHIVE_TABLE, SESSIONS_TABLE, Warehouse

_PROFILE_SCHEMA = (
    "table_name string, column_name string, data_type string, ordinal_position int, "
    "row_count bigint"
)


def read_stored_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return all stored tables, keyed by name.

    Schemas are inferred from the data files. A table with no files uses its declared schema.
    """
    declared = {table.path: table for table in warehouse.declared_tables()}
    tables = {}
    for name in files.list_visible_names(warehouse.spark, warehouse.root):
        path = f"{warehouse.root}/{name}"
        try:
            tables[name] = warehouse.spark.read.parquet(path).drop(ORIGIN_COLUMN)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            if path in declared:
                tables[name] = declared[path].read()
    return tables


def register_views(warehouse: Warehouse) -> None:
    """Register each stored table as a temporary view of the same name for ``spark.sql``."""
    for name, df in read_stored_tables(warehouse).items():
        df.createOrReplaceTempView(name)


def profile_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored table and column, with the table's exact row count."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        columns = [
            struct(lit(column), lit(data_type), lit(position))
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.groupBy().count().select(lit(name), inline(array(*columns)), "count")

    profiles = [
        profile_table(name, df) for name, df in read_stored_tables(warehouse).items()
    ]
    return reduce(
        DataFrame.union, profiles, empty_dataframe(warehouse.spark, _PROFILE_SCHEMA)
    )


def table_preview(warehouse: Warehouse, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows of the archive and sessions tables in a common schema."""

    def build_preview(
        name: str, df: DataFrame, key_col: str, time_col: str, detail_col: str
    ) -> DataFrame:
        return preview_table(
            df.select(key_col, "charger_id", time_col, detail_col), key_col, num_rows
        ).select(
            lit(name).alias("table_name"),
            col(key_col).alias("row_id"),
            "charger_id",
            col(time_col).alias("row_time"),
            col(detail_col).alias("detail"),
            "total_rows",
        )

    archive = warehouse.archive.read()
    sessions = warehouse.sessions.read()
    return build_preview(
        ARCHIVE_TABLE, archive, "event_id", "ingest_ts", "payload"
    ).unionByName(
        build_preview(
            SESSIONS_TABLE, sessions, "start_event_id", "start_time", "status"
        )
    )
