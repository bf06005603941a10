"""Weekly watch over the Production model: how often it is right, and how far its inputs drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.turbine import SENSORS, decode_forecast, is_complete
from gustline.plans.scoring import predictions
from gustline.plans.training import store_for
from gustline.session import prepare

#: Bins of a sensor value: below -3, one for each whole number up to 3, and the rest.
BINS = 8
#: Shares of a bin below this count as this.
LEAST_SHARE = 0.0001


def weekly_figures(scored: DataFrame) -> DataFrame:
    """``week, scored, labelled, accuracy, drift`` for scored gold readings; rows without a time count only for the usual shares.

    ``drift`` is the largest distance, over the sensors, between the week's shares of the
    bins and those of all rows.
    """
    labelled = F.col("status").isNotNull() & is_complete(SENSORS)
    right = labelled & (decode_forecast(F.col("status_forecast")) == F.col("status"))

    def counts(sensor: str) -> F.Column:
        value = F.nanvl(F.col(sensor), F.lit(None).cast("double"))
        place = F.when(value.isNotNull(), F.floor(F.greatest(F.lit(-4.0), F.least(F.lit(3.0), value))) + 4)
        return F.array(*(F.count_if(place == i) for i in range(BINS))).alias(sensor)

    weeks = scored.groupBy(F.to_date(F.date_trunc("week", "TIMESTAMP")).alias("week")).agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(labelled).alias("labelled"), F.count_if(right).alias("right"), *map(counts, SENSORS)
    )
    # From here on there is one row for each week.
    each = F.explode(F.array(*(F.struct(F.lit(s).alias("sensor"), F.col(s).alias("n")) for s in SENSORS))).alias("x")
    bins = weeks.select("week", each).select("week", "x.sensor", F.posexplode("x.n").alias("bin", "n"))
    usual = bins.groupBy("sensor", "bin").agg(F.sum("n").alias("n"))
    totals = usual.groupBy("sensor").agg(F.sum("n").alias("total"))
    usual = usual.join(totals, "sensor").select("sensor", "bin", F.try_divide("n", "total").alias("q"))
    filled = bins.groupBy("week", "sensor").agg(F.sum("n").alias("total")).where("total > 0 AND week IS NOT NULL")
    p, q = (F.greatest(x, F.lit(LEAST_SHARE)) for x in (F.col("n") / F.col("total"), F.col("q")))
    apart = bins.join(filled, ["week", "sensor"]).join(usual, ["sensor", "bin"]).groupBy("week", "sensor")
    drift = apart.agg(F.sum((p - q) * F.log(p / q)).alias("apart")).groupBy("week").agg(F.max("apart").alias("drift"))
    return weeks.where("week IS NOT NULL").join(drift, "week", "left").select(
        "week", "scored", "labelled", F.try_divide("right", "labelled").alias("accuracy"), "drift"
    )


def monitor_model_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """The monitoring table after this run; a week's row replaces that of an earlier run."""
    prepare(spark)
    path = f"{store_for(spark, folder).root}/monitoring"
    figures = weekly_figures(predictions(spark, folder)).coalesce(1)
    figures.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week").parquet(path)
    schema = "scored bigint, labelled bigint, accuracy double, drift double, week date"
    return spark.read.schema(schema).parquet(path).select("week", "scored", "labelled", "accuracy", "drift")
