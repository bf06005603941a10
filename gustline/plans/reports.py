"""Fleet reports that bring vibration, rotor speed and energy together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.turbine import SENSORS
from gustline.plans import inputs
from gustline.plans.deliveries import latest_delivery

#: Power is measured in slots of ten minutes.
SLOTS_PER_HOUR = 6

TURBINE_DAILY_REPORT_SQL = f"""
WITH latest AS (SELECT DISTINCT ON (reading_id) * FROM sensor_readings ORDER BY reading_id, source_file DESC),
readings AS (
    SELECT ID AS turbine_id, CAST("TIMESTAMP" AT TIME ZONE 'UTC' AS DATE) AS day,
           CASE WHEN NOT isnan(SPEED) THEN SPEED END AS speed,
           list_filter([{", ".join(SENSORS)}], lambda x: x IS NOT NULL AND NOT isnan(x)) AS levels
    FROM latest WHERE ID IS NOT NULL AND "TIMESTAMP" IS NOT NULL
),
vibration AS (
    SELECT turbine_id, day, count(*) AS readings, avg(speed) AS avg_speed,
           sqrt(sum(list_sum(list_transform(levels, lambda x: x * x))) / nullif(sum(len(levels)), 0)) AS vibration_rms
    FROM readings GROUP BY ALL
),
slots AS (
    SELECT turbine_id, date, avg(power) AS power,
           avg(CASE WHEN NOT isnan(theoretical_power_curve) THEN theoretical_power_curve END) AS expected
    FROM (SELECT DISTINCT * FROM power_readings) WHERE power IS NOT NULL AND NOT isnan(power) GROUP BY ALL
),
energy AS (
    SELECT CAST(turbine_id AS DOUBLE) AS turbine_id, CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS slots,
           sum(power) / {SLOTS_PER_HOUR} AS energy_kwh, sum(expected) / {SLOTS_PER_HOUR} AS expected_kwh
    FROM slots GROUP BY ALL
)
SELECT turbine_id, day, coalesce(readings, 0) AS readings, avg_speed, vibration_rms, coalesce(slots, 0) AS slots,
       energy_kwh, expected_kwh
FROM vibration FULL JOIN energy USING (turbine_id, day)
"""


def _known(name: str) -> Column:
    """The column as a double, with null for NaN."""
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def daily_vibration(readings: DataFrame) -> DataFrame:
    """``turbine_id, day, readings, avg_speed, vibration_rms``; each reading counts once, as its last delivery has it.

    ``vibration_rms`` is the root of the mean square over all vibration channels.  Readings
    without a turbine or a time don't count, missing values are left out.
    """
    columns = ["reading_id", "source_file", "ID", "TIMESTAMP", *SENSORS, "SPEED"]
    rows = latest_delivery(readings.select(*columns)).where("ID IS NOT NULL AND TIMESTAMP IS NOT NULL")
    levels = [_known(c) for c in SENSORS]
    squares = sum((F.coalesce(x * x, F.lit(0.0)) for x in levels), F.lit(0.0))
    values = sum((x.isNotNull().cast("long") for x in levels), F.lit(0))
    return rows.groupBy(F.col("ID").alias("turbine_id"), F.to_date("TIMESTAMP").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(_known("SPEED")).alias("avg_speed"),
        F.sqrt(F.try_divide(F.sum(squares), F.sum(values))).alias("vibration_rms"),
    )


def daily_energy(power: DataFrame) -> DataFrame:
    """``turbine_id, day, slots, energy_kwh, expected_kwh``; a slot's rows are averaged, repeated rows count once."""
    rows = power.distinct().where(_known("power").isNotNull())
    slots = rows.groupBy("turbine_id", "date").agg(
        F.avg("power").alias("power"), F.avg(_known("theoretical_power_curve")).alias("expected")
    )
    return slots.groupBy(F.col("turbine_id").cast("double").alias("turbine_id"), F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("slots"),
        (F.sum("power") / SLOTS_PER_HOUR).alias("energy_kwh"),
        (F.sum("expected") / SLOTS_PER_HOUR).alias("expected_kwh"),
    )


def turbine_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Vibration, rotor speed and energy per turbine and day, also for days that only one feed covers."""
    vibration, energy = daily_vibration(inputs.readings(spark, folder)), daily_energy(inputs.power(spark, folder))
    none = F.lit(0).cast("long")
    return vibration.join(energy, ["turbine_id", "day"], "full").select(
        "turbine_id",
        "day",
        F.coalesce("readings", none).alias("readings"),
        "avg_speed",
        "vibration_rms",
        F.coalesce("slots", none).alias("slots"),
        "energy_kwh",
        "expected_kwh",
    )
