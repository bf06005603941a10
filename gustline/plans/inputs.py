"""Loading the base tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators.labelling import clean_readings, label_readings
from gustline.session import prepare
from gustline.sources.tables import read_table


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "sensor_readings")


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a turbine id, torque dropped."""
    return clean_readings(readings(spark, folder))


def status(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "turbine_status")


def power(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "power_readings")


def gold(spark: SparkSession, folder: str) -> DataFrame:
    """Silver readings left-joined to turbine status."""
    return label_readings(silver(spark, folder), status(spark, folder))
