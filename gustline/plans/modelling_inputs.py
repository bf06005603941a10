"""Jobs that clean, label and prepare readings for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import features as FT
from gustline.operators.quality import Expectation, apply_expectations, metric_rows, write_batch_metrics
from gustline.plans import inputs
from gustline.plans.dashboards import GOLD_SQL
from gustline.session import fresh_workspace
from gustline.sources.files import register_location

SILVER_CLEAN_SQL = """
SELECT reading_id, source_file, ID, "TIMESTAMP", AN3, AN4, AN5, AN6, AN7, AN8, AN9, AN10, SPEED
FROM sensor_readings WHERE ID IS NOT NULL
"""

LABEL_LEFT_JOIN_SQL = GOLD_SQL

LABEL_REQUIRED_JOIN_SQL = f"SELECT * FROM ({GOLD_SQL}) g WHERE g.status IS NOT NULL"

FEATURE_ROWS_SQL = f"""
SELECT AN3, AN4, AN5, AN6, AN7, AN8, AN9, AN10, SPEED AS Speed, status FROM ({GOLD_SQL}) g
WHERE status IS NOT NULL
  AND AN3 IS NOT NULL AND NOT isnan(AN3) AND AN4 IS NOT NULL AND NOT isnan(AN4)
  AND AN5 IS NOT NULL AND NOT isnan(AN5) AND AN6 IS NOT NULL AND NOT isnan(AN6)
  AND AN7 IS NOT NULL AND NOT isnan(AN7) AND AN8 IS NOT NULL AND NOT isnan(AN8)
  AND AN9 IS NOT NULL AND NOT isnan(AN9) AND AN10 IS NOT NULL AND NOT isnan(AN10)
  AND SPEED IS NOT NULL AND NOT isnan(SPEED)
"""

INDEX_STATUS_LABEL_SQL = f"""
SELECT status, rows, CAST(row_number() OVER (ORDER BY rows DESC, status) - 1 AS DOUBLE) AS label
FROM (SELECT status, CAST(count(*) AS BIGINT) AS rows FROM ({FEATURE_ROWS_SQL}) f GROUP BY status) c
"""

SCALE_SENSOR_FEATURES_SQL = f"""
WITH f AS ({FEATURE_ROWS_SQL}),
d AS (SELECT stddev_samp(AN3) s3, stddev_samp(AN4) s4, stddev_samp(AN5) s5, stddev_samp(AN6) s6,
             stddev_samp(AN7) s7, stddev_samp(AN8) s8, stddev_samp(AN9) s9, stddev_samp(AN10) s10 FROM f)
SELECT CASE WHEN coalesce(s3, 0) = 0 THEN 0.0 ELSE AN3 / s3 END AS AN3,
       CASE WHEN coalesce(s4, 0) = 0 THEN 0.0 ELSE AN4 / s4 END AS AN4,
       CASE WHEN coalesce(s5, 0) = 0 THEN 0.0 ELSE AN5 / s5 END AS AN5,
       CASE WHEN coalesce(s6, 0) = 0 THEN 0.0 ELSE AN6 / s6 END AS AN6,
       CASE WHEN coalesce(s7, 0) = 0 THEN 0.0 ELSE AN7 / s7 END AS AN7,
       CASE WHEN coalesce(s8, 0) = 0 THEN 0.0 ELSE AN8 / s8 END AS AN8,
       CASE WHEN coalesce(s9, 0) = 0 THEN 0.0 ELSE AN9 / s9 END AS AN9,
       CASE WHEN coalesce(s10, 0) = 0 THEN 0.0 ELSE AN10 / s10 END AS AN10,
       status
FROM f, d
"""

LIMIT_TRAINING_ROWS_SQL = f"""
SELECT * FROM ({FEATURE_ROWS_SQL}) f
ORDER BY AN3, AN4, AN5, AN6, AN7, AN8, AN9, AN10, Speed, status LIMIT 1000
"""


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a turbine id and without the torque column."""
    return inputs.silver(spark, folder)


def label_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean reading with the status of every matching status row (left join)."""
    return inputs.gold(spark, folder)


VALID_STATUS = Expectation("valid_id", "status IS NOT NULL", "drop")


def label_required(gold: DataFrame):
    """Drop gold rows without a status; returns ``(rows, observation)``.

    The observation's ``passed_0`` and ``__rows`` give the kept and total rows,
    so the violations of ``valid_id`` are their difference.
    """
    return apply_expectations(gold, [VALID_STATUS], label="label_required_join")


def label_required_join(spark: SparkSession, folder: str, table: str = "turbine_gold") -> DataFrame:
    """Gold rows that have a status, stored as a table; dropped rows are recorded as ``valid_id`` violations.

    The counts ride along the table write (no second pass) and land in the
    quality-metrics folder next to the table, queryable with the other metrics.
    """
    ws = fresh_workspace(spark, "labelled")
    rows, observation = label_required(inputs.gold(spark, folder))
    rows.write.mode("overwrite").parquet(f"{ws}/{table}")
    write_batch_metrics(spark, metric_rows(table, [VALID_STATUS], observation, 0), f"{ws}/_quality_metrics", 0)
    return spark.read.parquet(f"{ws}/{table}")


def features(spark: SparkSession, folder: str) -> DataFrame:
    return FT.feature_rows(inputs.gold(spark, folder))


def feature_table_build(spark: SparkSession, folder: str, table: str = "turbine_gold_for_ml") -> DataFrame:
    """Write the complete-case feature table and register it in the catalog by location."""
    path = fresh_workspace(spark, "features") + "/" + table
    features(spark, folder).write.mode("overwrite").parquet(path)
    register_location(spark, table, path)
    return spark.table(table)


def index_status_label(spark: SparkSession, folder: str) -> DataFrame:
    """Status values numbered by falling frequency among the feature rows."""
    return FT.label_index(features(spark, folder))


def scale_sensor_features(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors divided by their sample standard deviation, status kept."""
    f = features(spark, folder).drop("Speed")
    return FT.scale_by_deviation(f, FT.sample_deviations(f))


def limit_training_rows(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The first ``n`` feature rows in column order."""
    return FT.first_rows(features(spark, folder), n)


def train_test_split(spark: SparkSession, folder: str, seed: int = 5) -> DataFrame:
    """Every feature row once, marked 'train' (90%) or 'test' (10%) by a seeded hash."""
    return FT.hash_split(features(spark, folder), (0.9, 0.1), seed)
