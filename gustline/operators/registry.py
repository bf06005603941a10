"""Run tracking and model promotion kept as ordinary tables.

Runs: one row per training run (tag, status, held-out metrics, model path).
Promotions: one row per request to promote a run's model under a name; model
versions and stages are derived from the requests, never updated in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUNS_SCHEMA = (
    "run_id string, model_tag string, status string, precision double, accuracy double, "
    "f2_label0 double, weighted_f1 double, model_path string"
)
PROMOTIONS_SCHEMA = "name string, run_id string, requested_at timestamp"

GATE_METRIC = "f2_label0"
GATE_THRESHOLD = 0.8


def best_runs(runs: DataFrame, tag: str = "turbine_gbt", threshold: float = GATE_THRESHOLD, k: int = 3) -> DataFrame:
    """Finished runs of ``tag`` whose gate score passes, best first, at most ``k``."""
    passing = runs.filter(
        (F.col("status") == F.lit("FINISHED"))
        & (F.col("model_tag") == F.lit(tag))
        & F.coalesce(F.col(GATE_METRIC) > F.lit(threshold), F.lit(False))
    )
    top = passing.orderBy(F.col(GATE_METRIC).desc(), F.col("run_id").asc()).limit(k)
    order = Window.orderBy(F.col(GATE_METRIC).desc(), F.col("run_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        F.col("run_id"),
        F.col(GATE_METRIC).cast("double").alias(GATE_METRIC),
        F.col("model_path"),
    )


def model_versions(promotions: DataFrame) -> DataFrame:
    """Version 1, 2, ... per name in request order; the newest is Production, the rest Archived."""
    by_name = Window.partitionBy("name").orderBy(F.col("requested_at").asc(), F.col("run_id").asc())
    versioned = promotions.withColumn("version", F.row_number().over(by_name).cast("bigint"))
    latest = F.max("version").over(Window.partitionBy("name"))
    return versioned.select(
        "name",
        "version",
        "run_id",
        F.when(F.col("version") == latest, F.lit("Production")).otherwise(F.lit("Archived")).alias("stage"),
    )


def production_run(promotions: DataFrame, name: str) -> DataFrame:
    """The run currently in Production for ``name`` (zero or one row)."""
    return model_versions(promotions.filter(F.col("name") == F.lit(name))).filter(F.col("stage") == "Production")
