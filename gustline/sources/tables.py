"""Access to the base tables kept as one Parquet dataset each in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BASE_TABLES = (
    "sensor_readings",
    "reading_lines",
    "turbine_status",
    "power_readings",
    "power_predictions",
    "model_runs",
    "model_promotions",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read base table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str, names=BASE_TABLES) -> None:
    """Expose the base tables to SQL under their own names."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
