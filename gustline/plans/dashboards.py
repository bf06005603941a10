"""Dashboard jobs over gold readings and the power feed.

The ``*_SQL`` constants state the same results in plain SQL over the base
tables (as views named after them); the test suite checks each job against
its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import dashboards as D
from gustline.plans import inputs
from gustline.session import prepare
from gustline.sources.tables import read_table

# Gold in SQL: readings with an id, left-joined to status on the numeric id.
GOLD_SQL = """
SELECT r.reading_id, r.source_file, r.ID, r."TIMESTAMP", r.AN3, r.AN4, r.AN5, r.AN6,
       r.AN7, r.AN8, r.AN9, r.AN10, r.SPEED, s.status
FROM sensor_readings r
LEFT JOIN turbine_status s ON r.ID = CAST(s.id AS DOUBLE)
WHERE r.ID IS NOT NULL
"""

GOLD_ROW_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS rows FROM ({GOLD_SQL}) g"

DAILY_AVG_SPEED_SQL = f"""
SELECT CAST(g."TIMESTAMP" AT TIME ZONE 'UTC' AS DATE) AS date, avg(g.SPEED) AS avg_speed
FROM ({GOLD_SQL}) g GROUP BY 1
"""

DAILY_AVG_SPEED_BY_STATUS_SQL = f"""
SELECT CAST(g."TIMESTAMP" AT TIME ZONE 'UTC' AS DATE) AS date, g.status,
       avg(g.SPEED) AS avg_speed, CAST(count(*) AS BIGINT) AS readings
FROM ({GOLD_SQL}) g GROUP BY 1, 2
"""

FLEET_STATUS_SQL = f"""
SELECT CAST(count(DISTINCT g.ID) AS BIGINT) AS c, g.status,
       387 AS instant_energy,
       CAST(round(387.0 / 501.0, 6) AS DECIMAL(10,6)) AS instant_energy_per_turbine,
       CAST(3.2 AS DECIMAL(2,1)) AS efficiency_impact,
       502 AS total
FROM ({GOLD_SQL}) g GROUP BY g.status
"""

POWER_OUTPUT_SQL = """
SELECT 4130 AS max_potential, CAST(p.date AT TIME ZONE 'UTC' AS DATE) AS date, p.power
FROM (SELECT date, CAST(sum(power) AS DOUBLE) AS power FROM power_readings GROUP BY date) p
"""

POWER_OUTPUT_DAILY_SQL = """
SELECT 4130 AS max_potential, CAST(date AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(sum(power) AS DOUBLE) AS power
FROM power_readings GROUP BY 2
"""

_DASHBOARD_SECTOR_CASE = """
CASE WHEN wind_direction >= 349 AND wind_direction < 11 THEN 'N'
     WHEN wind_direction >= 12 AND wind_direction < 33 THEN 'NNE'
     WHEN wind_direction >= 34 AND wind_direction < 56 THEN 'NE'
     WHEN wind_direction >= 57 AND wind_direction < 78 THEN 'ENE'
     WHEN wind_direction >= 79 AND wind_direction < 101 THEN 'E'
     WHEN wind_direction >= 102 AND wind_direction < 123 THEN 'ESE'
     WHEN wind_direction >= 124 AND wind_direction < 146 THEN 'SE'
     WHEN wind_direction >= 147 AND wind_direction < 168 THEN 'SSE'
     WHEN wind_direction >= 169 AND wind_direction < 191 THEN 'S'
     WHEN wind_direction >= 192 AND wind_direction < 213 THEN 'SSW'
     WHEN wind_direction >= 214 AND wind_direction < 236 THEN 'SW'
     WHEN wind_direction >= 237 AND wind_direction < 258 THEN 'WSW'
     WHEN wind_direction >= 259 AND wind_direction < 281 THEN 'W'
     WHEN wind_direction >= 282 AND wind_direction < 303 THEN 'WNW'
     WHEN wind_direction >= 304 AND wind_direction < 326 THEN 'NW'
     WHEN wind_direction >= 327 AND wind_direction < 348 THEN 'NNW'
     ELSE 'S' END
"""

WIND_ROSE_SQL = f"""
SELECT direction, CAST(sum(power) AS DOUBLE) AS power_sum,
       CAST(sum(wind_speed) AS DOUBLE) AS wind_speed_sum,
       CAST(avg(wind_speed) AS DOUBLE) AS wind_speed_avg
FROM (SELECT {_DASHBOARD_SECTOR_CASE} AS direction, power, wind_speed FROM power_readings) t
GROUP BY direction
"""

WIND_ROSE_CORRECTED_SQL = """
SELECT direction, CAST(sum(power) AS DOUBLE) AS power_sum,
       CAST(sum(wind_speed) AS DOUBLE) AS wind_speed_sum,
       CAST(avg(wind_speed) AS DOUBLE) AS wind_speed_avg
FROM (SELECT CASE WHEN wind_direction IS NULL THEN NULL ELSE
        ['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW']
        [CAST(floor((((CAST(wind_direction AS DOUBLE) + 11.25) % 360 + 360) % 360) / 22.5) AS INTEGER) + 1]
        END AS direction, power, wind_speed FROM power_readings) t
GROUP BY direction
"""

WIND_ROSE_BY_STATUS_SQL = f"""
SELECT status, direction, CAST(sum(power) AS DOUBLE) AS power_sum,
       CAST(sum(wind_speed) AS DOUBLE) AS wind_speed_sum,
       CAST(avg(wind_speed) AS DOUBLE) AS wind_speed_avg
FROM (SELECT s.status, {_DASHBOARD_SECTOR_CASE} AS direction, p.power, p.wind_speed
      FROM power_readings p LEFT JOIN turbine_status s ON p.turbine_id = s.id) t
GROUP BY status, direction
"""

APPROX_FLEET_STATUS_EXACT_SQL = f"""
SELECT g.status, CAST(count(DISTINCT g.ID) AS BIGINT) AS c_approx
FROM ({GOLD_SQL}) g GROUP BY g.status
"""


POWER_CURVE_GAP_SQL = """
SELECT turbine_id, CAST(floor(wind_speed / 1.0) AS INTEGER) AS wind_band, CAST(count(*) AS BIGINT) AS slots,
       avg(CAST(power AS DOUBLE)) AS mean_power, avg(CAST(theoretical_power_curve AS DOUBLE)) AS mean_expected,
       avg(CAST(power AS DOUBLE) - CAST(theoretical_power_curve AS DOUBLE)) AS mean_gap,
       avg(CASE WHEN power < 0.9 * theoretical_power_curve THEN 1.0 ELSE 0.0 END) AS under_share
FROM power_readings WHERE power IS NOT NULL AND wind_speed IS NOT NULL
GROUP BY 1, 2
"""

DUPLICATE_DELIVERIES_SQL = """
WITH per_file AS (SELECT source_file, reading_id, count(*) AS copies FROM sensor_readings GROUP BY 1, 2),
first_file AS (SELECT reading_id, min(source_file) AS first_file FROM per_file GROUP BY 1)
SELECT p.source_file, CAST(sum(p.copies) AS BIGINT) AS rows, CAST(sum(p.copies - 1) AS BIGINT) AS copies_in_file,
       CAST(sum(CASE WHEN f.first_file < p.source_file THEN p.copies ELSE 0 END) AS BIGINT) AS redelivered
FROM per_file p JOIN first_file f ON p.reading_id = f.reading_id GROUP BY p.source_file
"""


_CHANNELS = ["AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10"]

SENSOR_DRIFT_DAILY_SQL = (
    "WITH v AS ("
    + " UNION ALL ".join(
        f"SELECT ID, CAST(\"TIMESTAMP\" AT TIME ZONE 'UTC' AS DATE) AS date, '{c}' AS channel, {c} AS x "
        f"FROM sensor_readings WHERE ID IS NOT NULL AND {c} IS NOT NULL AND NOT isnan({c})"
        for c in _CHANNELS
    )
    + """), b AS (SELECT ID, channel, avg(x) AS baseline_mean, stddev_samp(x) AS baseline_std FROM v GROUP BY 1, 2)
SELECT v.ID, v.date, v.channel, CAST(count(*) AS BIGINT) AS readings, avg(v.x) AS daily_mean,
       b.baseline_mean, b.baseline_std, avg(v.x) - b.baseline_mean AS shift,
       CASE WHEN b.baseline_std > 0 THEN (avg(v.x) - b.baseline_mean) / b.baseline_std END AS z
FROM v JOIN b ON v.ID = b.ID AND v.channel = b.channel
GROUP BY v.ID, v.date, v.channel, b.baseline_mean, b.baseline_std
"""
)


def gold_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows in the labelled gold table."""
    return D.gold_row_count(inputs.silver(spark, folder), inputs.status(spark, folder))


def daily_avg_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rotor speed per UTC calendar day over gold."""
    return D.daily_avg_speed(inputs.silver(spark, folder), inputs.status(spark, folder))


def daily_avg_speed_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rotor speed and reading count per day and turbine status."""
    return D.daily_avg_speed(inputs.silver(spark, folder), inputs.status(spark, folder), by_status=True)


def fleet_status(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct turbines per status, with the dashboard's fixed energy figures."""
    return D.fleet_status(inputs.silver(spark, folder), inputs.status(spark, folder))


def approx_fleet_status(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct turbines per status, for very large fleets."""
    return D.approx_fleet_status(inputs.silver(spark, folder), inputs.status(spark, folder))


def power_output(spark: SparkSession, folder: str) -> DataFrame:
    """Total power per power timestamp, shown as its date."""
    return D.power_output(inputs.power(spark, folder))


def power_output_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Total power per UTC calendar day."""
    return D.power_output(inputs.power(spark, folder), daily=True)


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    """Power and wind speed per dashboard compass sector."""
    return D.wind_rose(inputs.power(spark, folder))


def wind_rose_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Power and wind speed per equal 22.5-degree compass sector."""
    return D.wind_rose(inputs.power(spark, folder), corrected=True)


def wind_rose_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Wind rose split by turbine health status."""
    return D.wind_rose_by_status(inputs.power(spark, folder), inputs.status(spark, folder))


def power_prediction_view(spark: SparkSession, folder: str) -> DataFrame:
    """The power table exposed to SQL as ``turbine_power_prediction``, read back whole.

    No job computes power predictions; the dashboards show the preloaded
    power table under that name, so this registers the view and returns it.
    """
    inputs.power(spark, folder).createOrReplaceTempView("turbine_power_prediction")
    return spark.sql("SELECT * FROM turbine_power_prediction")


POWER_FORECAST_ERROR_SQL = """
WITH measured AS (
    SELECT turbine_id, date, avg(CAST(power AS DOUBLE)) AS measured FROM (SELECT DISTINCT * FROM power_readings)
    WHERE power IS NOT NULL AND NOT isnan(power) GROUP BY ALL
), pairs AS (
    SELECT p.*, CASE WHEN NOT isnan(p.predicted_power) THEN p.predicted_power - m.measured END AS error
    FROM (SELECT DISTINCT * FROM power_predictions) p LEFT JOIN measured m ON p.turbine_id = m.turbine_id AND p.date = m.date
)
SELECT CAST(date AS DATE) AS day, CAST(floor((epoch_us(date) - epoch_us(issued_at)) / 3600000000) AS BIGINT) AS lead_hours,
    count(*) AS forecasts, count(error) AS matched, avg(abs(error)) AS mae, avg(error) AS bias
FROM pairs GROUP BY ALL
"""


def power_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """How far power forecasts were off, by day and lead time."""
    return D.power_forecast_error(read_table(prepare(spark), folder, "power_predictions"), inputs.power(spark, folder))


def power_curve_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Measured minus expected power per turbine and 1 m/s wind band, with the under-performing share."""
    return D.power_curve_gap(inputs.power(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: rows, exact copies and readings an earlier file already delivered."""
    return D.duplicate_deliveries(inputs.readings(spark, folder))


def sensor_drift_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean of each vibration channel per turbine against the turbine's own baseline."""
    return D.sensor_drift_daily(inputs.silver(spark, folder))


def late_readings_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: readings taken over an hour before the file's median time."""
    return D.late_readings_by_file(inputs.readings(spark, folder))
