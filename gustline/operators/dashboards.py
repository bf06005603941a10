"""Fleet, power and wind dashboards.

Every aggregate over gold is computed by aggregating readings per turbine (and
per group key) first, then joining the small per-turbine result to the status
counts.  Gold semantics are kept exactly (a turbine listed n times with a
status counts n times, an unlisted one once with a null status) while the
readings themselves are never joined or shuffled: the partial aggregates are
combined map-side, so one hot turbine cannot overload a task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions import turbine as T
from gustline.operators.labelling import BROADCAST_ROW_LIMIT, label_aggregates, label_readings


def gold_row_count(silver: DataFrame, status: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """One row: the number of gold rows."""
    per = silver.groupBy("ID").agg(F.count(F.lit(1)).alias("_rows"))
    labelled = label_aggregates(per, status, row_limit)
    return labelled.agg(
        F.coalesce(F.sum(F.col("_rows") * F.col("_copies")), F.lit(0)).cast("bigint").alias("rows")
    )


def daily_avg_speed(
    silver: DataFrame, status: DataFrame, by_status: bool = False, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Mean rotor speed per UTC day (and status) over gold rows.

    NaN speeds make the mean NaN; a group without any non-null speed gets null.
    """
    per = silver.groupBy(T.utc_date(F.col("TIMESTAMP")).alias("date"), F.col("ID")).agg(
        F.sum("SPEED").alias("_speed_sum"),
        F.count("SPEED").alias("_speed_n"),
        F.count(F.lit(1)).alias("_rows"),
    )
    labelled = label_aggregates(per, status, row_limit)
    keys = ["date", "status"] if by_status else ["date"]
    aggs = [
        F.try_divide(
            F.sum(F.col("_speed_sum") * F.col("_copies")),
            F.sum(F.col("_speed_n") * F.col("_copies")).cast("double"),
        ).alias("avg_speed")
    ]
    if by_status:
        aggs.append(F.sum(F.col("_rows") * F.col("_copies")).cast("bigint").alias("readings"))
    return labelled.groupBy(*keys).agg(*aggs)


def fleet_status(silver: DataFrame, status: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Distinct turbines per status in gold, beside the dashboard's fixed figures."""
    counts = distinct_turbines_per_status(silver, status, row_limit)
    return counts.select(
        F.col("c"),
        F.col("status"),
        F.lit(T.INSTANT_ENERGY).cast("int").alias("instant_energy"),
        F.round(F.lit(float(T.INSTANT_ENERGY)) / F.lit(float(T.FLEET_SIZE_FOR_AVERAGE)), 6)
        .cast("decimal(10,6)")
        .alias("instant_energy_per_turbine"),
        F.lit(Decimal(T.EFFICIENCY_IMPACT)).cast("decimal(2,1)").alias("efficiency_impact"),
        F.lit(T.FLEET_SIZE).cast("int").alias("total"),
    )


def distinct_turbines_per_status(
    silver: DataFrame, status: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Exact count ``c`` of distinct turbine ids per gold status (null is a group).

    Turbines are de-duplicated before the join, so the join sees one row per
    turbine and each (turbine, status) pair once.
    """
    turbines = silver.groupBy("ID").agg(F.count(F.lit(1)).alias("_rows"))
    labelled = label_aggregates(turbines, status, row_limit)
    return labelled.groupBy("status").agg(F.count("ID").cast("bigint").alias("c"))


def approx_fleet_status(
    silver: DataFrame, status: DataFrame, rsd: float = 0.01, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Estimated distinct turbines per status with HyperLogLog++ sketches.

    The sketches merge map-side, so no exact distinct set is ever shuffled.
    """
    gold = label_readings(silver.select("ID"), status, row_limit)
    return gold.groupBy("status").agg(F.approx_count_distinct("ID", rsd).cast("bigint").alias("c_approx"))


def power_output(power: DataFrame, daily: bool = False) -> DataFrame:
    """Total power per power timestamp (shown as its date), or per UTC day."""
    if daily:
        grouped = power.groupBy(T.utc_date(F.col("date")).alias("date")).agg(
            F.sum("power").cast("double").alias("power")
        )
        dated = grouped
    else:
        grouped = power.groupBy(F.col("date").alias("_slot")).agg(F.sum("power").cast("double").alias("power"))
        dated = grouped.select(T.utc_date(F.col("_slot")).alias("date"), "power")
    return dated.select(
        F.lit(T.MAX_POTENTIAL_KW).cast("int").alias("max_potential"), F.col("date"), F.col("power")
    )


def _wind_aggs(weight=None):
    w = (lambda c: c * F.col(weight)) if weight else (lambda c: c)
    return [
        F.sum(w(F.col("_power_sum"))).cast("double").alias("power_sum"),
        F.sum(w(F.col("_wind_sum"))).cast("double").alias("wind_speed_sum"),
        F.try_divide(F.sum(w(F.col("_wind_sum"))), F.sum(w(F.col("_wind_n"))).cast("double")).alias(
            "wind_speed_avg"
        ),
    ]


def _wind_partials(power: DataFrame, sector, keys=()):
    return power.groupBy(*keys, sector(F.col("wind_direction")).alias("direction")).agg(
        F.sum("power").cast("double").alias("_power_sum"),
        F.sum("wind_speed").cast("double").alias("_wind_sum"),
        F.count("wind_speed").alias("_wind_n"),
    )


def wind_rose(power: DataFrame, corrected: bool = False) -> DataFrame:
    """Power and wind per compass sector.

    By default the dashboard's own sector ranges are used (``S`` collects every
    direction outside the other ranges, null included); ``corrected`` uses
    sixteen equal sectors centred on the compass points and keeps null apart.
    """
    sector = T.compass_sector if corrected else T.dashboard_sector
    partial = _wind_partials(power, sector)
    return partial.groupBy("direction").agg(*_wind_aggs())


def wind_rose_by_status(
    power: DataFrame, status: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Wind rose per turbine health status (power left-joined to status)."""
    partial = _wind_partials(power, T.dashboard_sector, keys=[F.col("turbine_id").cast("double").alias("ID")])
    labelled = label_aggregates(partial, status, row_limit)
    return labelled.groupBy("status", "direction").agg(*_wind_aggs("_copies"))


def forecast_accuracy(predictions: DataFrame, by_turbine: bool = False) -> DataFrame:
    """Percentage of rows whose decoded forecast equals the status (null status is wrong)."""
    match = F.coalesce(F.col("status") == T.decode_forecast(F.col("status_forecast")), F.lit(False))
    accuracy = F.try_divide(F.count_if(match) * F.lit(100.0), F.count(F.lit(1)).cast("double")).alias(
        "accuracy"
    )
    if by_turbine:
        return predictions.groupBy("ID").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), accuracy)
    return predictions.agg(accuracy)


def power_curve_gap(power: DataFrame, band_width: float = 1.0, shortfall: float = 0.9) -> DataFrame:
    """Measured against expected power per turbine and wind-speed band.

    Slots with both power and wind speed known count.  ``under_share`` is the
    share of slots producing less than ``shortfall`` of the theoretical curve,
    a direct signal of an under-performing turbine.
    """
    known = power.filter(F.col("power").isNotNull() & F.col("wind_speed").isNotNull())
    band = F.floor(F.col("wind_speed") / F.lit(band_width)).cast("int")
    gap = F.col("power").cast("double") - F.col("theoretical_power_curve").cast("double")
    under = (F.col("power") < F.lit(shortfall) * F.col("theoretical_power_curve")).cast("double")
    return known.groupBy(F.col("turbine_id"), band.alias("wind_band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("slots"),
        F.avg(F.col("power").cast("double")).alias("mean_power"),
        F.avg(F.col("theoretical_power_curve").cast("double")).alias("mean_expected"),
        F.avg(gap).alias("mean_gap"),
        F.avg(under).alias("under_share"),
    )


def duplicate_deliveries(readings: DataFrame) -> DataFrame:
    """Per landing file: rows, exact copies inside the file, and readings already delivered by an earlier file.

    Copies are counted per (reading, file) first, which combines map-side, so
    even a reading delivered an enormous number of times shrinks to one row
    per file before anything is grouped by reading; the first delivering
    file is then a window over those per-file rows.
    """
    per_file = readings.groupBy("reading_id", "source_file").agg(F.count(F.lit(1)).alias("_copies"))
    marked = per_file.withColumn("_first_file", F.min("source_file").over(Window.partitionBy("reading_id")))
    return marked.groupBy("source_file").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("copies_in_file"),
        F.sum(F.when(F.col("_first_file") < F.col("source_file"), F.col("_copies")).otherwise(0))
        .cast("bigint")
        .alias("redelivered"),
    )


def sensor_drift_daily(silver: DataFrame, channels=tuple(T.SENSORS)) -> DataFrame:
    """Per turbine, UTC day and vibration channel: the day's mean against the turbine's baseline.

    ``shift`` is the day's mean minus the turbine's mean over all its
    readings, and ``z`` that shift in units of the turbine's sample standard
    deviation (null when it is 0 or undefined): a channel drifting away from
    its own normal shows damage developing before the label changes.  Null and
    NaN values are left out.  The readings are read once: per (turbine, day)
    sums and sums of squares combine map-side, and the baselines come from
    those small partial results.
    """
    aggs = []
    for c in channels:
        v = F.when(F.col(c).isNotNull() & ~F.isnan(F.col(c)), F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"{c}__n"), F.sum(v).alias(f"{c}__s"), F.sum(v * v).alias(f"{c}__q")]
    daily = silver.groupBy(F.col("ID"), T.utc_date(F.col("TIMESTAMP")).alias("date")).agg(*aggs)
    longs = [
        F.struct(
            F.lit(c).alias("channel"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__s").alias("s"),
            F.col(f"{c}__q").alias("q"),
        )
        for c in channels
    ]
    per_day = daily.select("ID", "date", F.inline(F.array(*longs))).filter(F.col("n") > 0)
    base = per_day.groupBy("ID", "channel").agg(
        F.sum("n").alias("bn"), F.sum("s").alias("bs"), F.sum("q").alias("bq")
    )
    mean = F.col("bs") / F.col("bn")
    var = F.try_divide(F.col("bq") - F.col("bn") * mean * mean, (F.col("bn") - 1).cast("double"))
    base = base.select(
        "ID", "channel", mean.alias("baseline_mean"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("baseline_std")
    )
    out = per_day.join(base, ["ID", "channel"])
    day_mean = F.col("s") / F.col("n")
    shift = day_mean - F.col("baseline_mean")
    return out.select(
        "ID",
        "date",
        "channel",
        F.col("n").cast("bigint").alias("readings"),
        day_mean.alias("daily_mean"),
        "baseline_mean",
        "baseline_std",
        shift.alias("shift"),
        F.when(F.col("baseline_std") > 0, shift / F.col("baseline_std")).alias("z"),
    )


def power_forecast_error(predictions: DataFrame, power: DataFrame) -> DataFrame:
    """Forecast error per UTC day and whole hours of lead: (day, lead_hours, forecasts, matched, mae, bias).

    Exact copies count once on both sides.  Measured power is a turbine's mean in a
    ten-minute slot; forecasts without a value or a measurement are counted, not matched.
    """
    measured = power.distinct().filter(F.col("power").isNotNull() & ~F.isnan("power"))
    measured = measured.groupBy("turbine_id", "date").agg(F.avg(F.col("power").cast("double")).alias("measured"))
    lead = F.floor((F.unix_micros("date") - F.unix_micros("issued_at")) / 3_600_000_000)
    predicted = F.col("predicted_power").cast("double")
    error = F.when(~F.isnan(predicted), predicted - F.col("measured"))
    return (
        predictions.distinct()
        .join(measured, ["turbine_id", "date"], "left")
        .groupBy(F.to_date("date").alias("day"), lead.alias("lead_hours"))
        .agg(
            F.count(F.lit(1)).alias("forecasts"),
            F.count(error).alias("matched"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
        )
    )


def late_readings_by_file(readings: DataFrame, hours: float = 1.0, accuracy: int = 10000) -> DataFrame:
    """Per landing file: readings taken more than ``hours`` before the file's median reading time.

    Late data decides how far back a windowed job must look.  The median
    comes from a mergeable quantile sketch (``percentile_approx``; exact for
    files of fewer than ``accuracy`` readings), so a very large file is still
    summarised map-side; adaptive execution broadcasts the medians if they are few.
    """
    stamped = readings.filter(F.col("TIMESTAMP").isNotNull()).select(
        "source_file", F.unix_micros(F.col("TIMESTAMP")).alias("_us")
    )
    medians = stamped.groupBy("source_file").agg(
        F.percentile_approx("_us", 0.5, accuracy).alias("_median_us"), F.count(F.lit(1)).alias("readings")
    )
    lateness = (F.col("_median_us") - F.col("_us")) / F.lit(3_600_000_000.0)
    joined = stamped.join(medians, "source_file")
    per_file = joined.groupBy("source_file").agg(
        F.first("readings").cast("bigint").alias("readings"),
        F.first("_median_us").alias("_median_us"),
        F.count_if(lateness > F.lit(hours)).cast("bigint").alias("late"),
        F.max(lateness).alias("max_hours_late"),
    )
    return per_file.select(
        "source_file",
        "readings",
        F.timestamp_micros(F.col("_median_us")).alias("median_time"),
        "late",
        (F.col("late") / F.col("readings")).alias("late_share"),
        F.greatest(F.col("max_hours_late"), F.lit(0.0)).alias("max_hours_late"),
    )
