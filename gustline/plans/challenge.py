"""A newer status classifier against the one in use, on weeks that neither has seen."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.turbine import SENSORS, is_complete
from gustline.operators import classifier as C
from gustline.operators.model_store import ModelStore
from gustline.operators.registry import GATE_METRIC, GATE_THRESHOLD
from gustline.plans import inputs
from gustline.plans.training import store_for
from gustline.session import prepare

#: The name and tag under which the two models are kept, apart from those of the tuned classifier.
CHALLENGE_NAME = "turbine_gbt_by_time"

CHAMPION_UNTIL = dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)
CHALLENGER_UNTIL = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)

#: Training keeps several hundred bytes for each row and a task looks through all of its rows at once.
ROWS_PER_TASK = 1_000_000

RESULT = (
    "role string, run_id string, train_rows bigint, test_rows bigint, accuracy double, f2_label0 double, "
    "model_path string, stage string"
)


def timed_rows(gold: DataFrame) -> DataFrame:
    """``TIMESTAMP``, the sensors and ``label`` (1.0 damaged, 0.0 healthy) of complete gold rows that have a time."""
    complete = F.col("TIMESTAMP").isNotNull() & is_complete([*SENSORS, "SPEED"], ["status"])
    return gold.where(complete).select("TIMESTAMP", *SENSORS, C.damage_label().alias("label"))


def in_parts(rows: DataFrame, most: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` with about ``most`` or fewer in each task; left as they are if they come so."""
    parts = math.ceil(rows.count() / most)
    return rows.repartition(parts) if rows.rdd.getNumPartitions() < parts else rows


def promote_better(spark: SparkSession, store: ModelStore, champion: dict, challenger: dict, threshold: float = GATE_THRESHOLD) -> None:
    """Put the champion in Production, and then the challenger if its score is above both the champion's and ``threshold``."""
    store.promote(spark, CHALLENGE_NAME, champion["run_id"])
    if challenger[GATE_METRIC] > max(threshold, champion[GATE_METRIC]):
        store.promote(spark, CHALLENGE_NAME, challenger["run_id"])


def challenge_production_model(
    spark: SparkSession, folder: str, champion_until: dt.datetime = CHAMPION_UNTIL, challenger_until: dt.datetime = CHALLENGER_UNTIL
) -> DataFrame:
    """Both models with their scores and stages.

    The champion learns from the readings before ``champion_until``, the challenger from
    those before ``challenger_until``; both are loaded from where they were saved and tested
    on all later readings.  A model without readings to learn from raises ``ValueError``.
    """
    prepare(spark)
    store = store_for(spark, folder)
    rows = in_parts(timed_rows(inputs.gold(spark, folder)).where(F.col("TIMESTAMP") < F.lit(challenger_until))).persist()
    runs = []
    for role, until in (("champion", champion_until), ("challenger", challenger_until)):
        train = rows.where(F.col("TIMESTAMP") < F.lit(until))
        run = {"role": role, "run_id": store.new_run_id(), "train_rows": train.count()}
        if not run["train_rows"]:
            raise ValueError(f"no complete readings before {until} for the {role} to learn from")
        run["model_path"] = store.model_path(run["run_id"])
        C.fit_damage(train).write().save(run["model_path"])
        runs.append(run)
    rows.unpersist()

    other = spark.newSession()
    test = timed_rows(inputs.gold(other, folder)).where(F.col("TIMESTAMP") >= F.lit(challenger_until))
    for run in runs:
        model = PipelineModel.read().session(other).load(run["model_path"])
        m = C.classification_metrics(model.transform(test)).first()
        run |= {"test_rows": m["rows"], "accuracy": m["accuracy"], GATE_METRIC: m[GATE_METRIC]}
        metrics = (m["precision"], m["accuracy"], m[GATE_METRIC], m["weighted_f1"])
        store.log_run(spark, (run["run_id"], CHALLENGE_NAME, "FINISHED", *metrics, run["model_path"]))

    promote_better(spark, store, *runs)
    ids = [run["run_id"] for run in runs]
    stages = {r["run_id"]: r["stage"] for r in store.versions(spark).where(F.col("run_id").isin(ids)).collect()}
    columns = [field.split()[0] for field in RESULT.split(", ")]
    results = [run | {"stage": stages.get(run["run_id"], "None")} for run in runs]
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in results], RESULT)
