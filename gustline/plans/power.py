"""The power a turbine gives in a given wind, learned from its feed and stored as the power prediction table."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.labelling import fits_broadcast
from gustline.plans import inputs
from gustline.session import fresh_workspace, prepare
from gustline.sources.files import register_location

# Rows before this time teach the model, rows from it on are predicted.
POWER_CUTOFF = dt.datetime(2026, 4, 13, tzinfo=dt.timezone.utc)
POWER_PREDICTIONS_TABLE = "turbine_power_prediction"
#: Readings of an average turbine that a turbine's own output is averaged with.
PRIOR_READINGS = 20
FEATURES = ["curve", "usual", "wind", "direction", "damaged"]


def _known(column: str, otherwise: float) -> F.Column:
    return F.coalesce(F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double")), F.lit(otherwise))


def turbine_outputs(past: DataFrame) -> DataFrame:
    """``of, output`` per turbine: its power as a share of the theoretical curve, drawn towards that of all turbines."""
    sums = past.groupBy(F.col("turbine_id").alias("of")).agg(
        F.sum(F.col("power").cast("double")).alias("power"),
        F.sum(F.col("theoretical_power_curve").cast("double")).alias("curve"),
        F.count(F.lit(1)).alias("n"),
    )
    total = sums.agg(F.sum("power").alias("all_power"), F.sum("curve").alias("all_curve"), F.sum("n").alias("all_n"))
    share = F.lit(PRIOR_READINGS) / F.col("all_n")
    output = F.try_divide(F.col("power") + F.col("all_power") * share, F.col("curve") + F.col("all_curve") * share)
    return sums.crossJoin(F.broadcast(total)).select("of", output.alias("output"))  # one row of totals


def power_features(power: DataFrame, outputs: DataFrame, status: DataFrame) -> DataFrame:
    """``power`` with the model's inputs; none depends on the row's own power, and none is ever missing.

    A missing wind speed or direction is -1, an unknown turbine gives what the curve
    says, and a turbine counts as damaged if any of its status rows does.
    """
    damaged = status.groupBy(F.col("id").alias("_id")).agg(F.max((F.col("status") == "damaged").cast("double")).alias("_damaged"))
    turbines = outputs.join(damaged, F.col("of") == F.col("_id"), "full").select(F.coalesce("of", "_id").alias("_turbine"), "output", "_damaged")
    side = F.broadcast(turbines) if fits_broadcast(turbines) else turbines
    curve = F.col("theoretical_power_curve").cast("double")
    return power.join(side, F.col("turbine_id") == F.col("_turbine"), "left").select(
        *(power[c] for c in power.columns),
        curve.alias("curve"),
        (curve * F.coalesce("output", F.lit(1.0))).alias("usual"),
        _known("wind_speed", -1.0).alias("wind"),
        _known("wind_direction", -1.0).alias("direction"),
        F.coalesce("_damaged", F.lit(0.5)).alias("damaged"),
    )


def fit_power(rows: DataFrame) -> PipelineModel:
    """Boosted trees over ``FEATURES``, fitted to the absolute error that forecasts are judged by."""
    trees = GBTRegressor(
        labelCol="power", featuresCol="inputs", predictionCol="predicted_power", lossType="absolute",
        maxIter=15, maxDepth=6, maxBins=64, minInstancesPerNode=10, seed=5,
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="inputs")
    model = trees.fit(assembler.transform(rows))
    return PipelineModel([assembler, model])


def predict_power(spark: SparkSession, folder: str, cutoff: dt.datetime = POWER_CUTOFF) -> DataFrame:
    """Measured and predicted power for every row from ``cutoff`` on, by a model of all rows before it.

    The model is saved, and the predictions become the table ``turbine_power_prediction``.
    """
    prepare(spark)
    power, status = inputs.power(spark, folder), inputs.status(spark, folder)
    past = power.where((F.col("date") < F.lit(cutoff)) & F.col("power").isNotNull() & ~F.isnan("power"))
    outputs, workspace = turbine_outputs(past), fresh_workspace(spark, "power")
    model = fit_power(power_features(past, outputs, status))
    model.write().save(f"{workspace}/model")
    rows = power_features(power.where(F.col("date") >= F.lit(cutoff)), outputs, status)
    predicted = PipelineModel.load(f"{workspace}/model").transform(rows)
    predicted.select("turbine_id", "date", "power", "predicted_power").write.parquet(f"{workspace}/predictions")
    register_location(spark, POWER_PREDICTIONS_TABLE, f"{workspace}/predictions")
    return spark.table(POWER_PREDICTIONS_TABLE)
