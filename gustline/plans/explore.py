"""Exploration jobs: densities, regression lines and quantiles of the sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import explore as X
from gustline.operators.labelling import label_readings
from gustline.plans import inputs
from gustline.plans.dashboards import GOLD_SQL

PAIR_REGRESSION_SQL = f"""
WITH p AS (SELECT AN3, SPEED FROM ({GOLD_SQL}) g
           WHERE AN3 IS NOT NULL AND NOT isnan(AN3) AND SPEED IS NOT NULL AND NOT isnan(SPEED))
SELECT 'AN3' AS x_column, 'SPEED' AS y_column, CAST(count(*) AS BIGINT) AS n,
       regr_slope(SPEED, AN3) AS slope, regr_intercept(SPEED, AN3) AS intercept,
       CASE WHEN var_pop(AN3) > 0 AND var_pop(SPEED) > 0 THEN power(corr(AN3, SPEED), 2) END AS r2 FROM p
UNION ALL
SELECT 'SPEED', 'AN3', CAST(count(*) AS BIGINT), regr_slope(AN3, SPEED), regr_intercept(AN3, SPEED),
       CASE WHEN var_pop(AN3) > 0 AND var_pop(SPEED) > 0 THEN power(corr(AN3, SPEED), 2) END FROM p
"""


def _gold_pairs(spark: SparkSession, folder: str, columns) -> DataFrame:
    silver = inputs.silver(spark, folder).select("ID", *columns)
    return label_readings(silver, inputs.status(spark, folder))


def density_1d(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of AN3 and of SPEED over gold on 256-point grids."""
    return X.density_1d(_gold_pairs(spark, folder, ["AN3", "SPEED"]), ("AN3", "SPEED"))


def density_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Joint kernel density of (AN3, SPEED) over gold on a 64 x 64 grid."""
    return X.density_2d(_gold_pairs(spark, folder, ["AN3", "SPEED"]), "AN3", "SPEED")


def pair_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares lines of AN3 on SPEED and SPEED on AN3 over gold."""
    return X.pair_regression(_gold_pairs(spark, folder, ["AN3", "SPEED"]), "AN3", "SPEED")


def sensor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of every sensor and the speed over all readings."""
    return X.quantiles(inputs.readings(spark, folder))
