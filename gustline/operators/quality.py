"""Named data-quality expectations on DataFrames.

An expectation is a named SQL predicate with an action: ``warn`` keeps every
row and only counts failures, ``drop`` removes failing rows, ``fail`` stops the
job.  A predicate that evaluates to null counts as failed.  Counting is done
with ``DataFrame.observe`` so it rides along the write that consumes the rows
instead of costing a separate pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

METRICS_SCHEMA = (
    "table_name string, constraint_name string, action string, "
    "batch_id bigint, passed bigint, failed bigint"
)


@dataclass(frozen=True)
class Expectation:
    name: str
    predicate: str
    action: str = "warn"

    def holds(self):
        return F.coalesce(F.expr(self.predicate), F.lit(False))


class ExpectationFailed(RuntimeError):
    pass


def apply_expectations(df: DataFrame, expectations, label: str = "expectations"):
    """Attach pass/fail counters and apply the drop actions.

    Returns ``(rows, observation)``.  Counters are read from
    ``observation.get`` once an action has consumed ``rows``.  Counts are taken
    over the input, before any drop.
    """
    observation = Observation(label)
    metrics = [F.count(F.lit(1)).alias("__rows")]
    for i, e in enumerate(expectations):
        metrics.append(F.count_if(e.holds()).alias(f"passed_{i}"))
    observed = df.observe(observation, *metrics)
    kept = observed
    for e in expectations:
        if e.action == "drop":
            kept = kept.filter(e.holds())
    return kept, observation


def metric_rows(table: str, expectations, observation: Observation, batch_id: int):
    """Turn an observation into rows of ``METRICS_SCHEMA`` (one per expectation)."""
    values = observation.get
    total = int(values.get("__rows", 0) or 0)
    rows = []
    for i, e in enumerate(expectations):
        passed = int(values.get(f"passed_{i}", 0) or 0)
        rows.append((table, e.name, e.action, int(batch_id), passed, total - passed))
        if e.action == "fail" and passed < total:
            raise ExpectationFailed(f"{table}: expectation {e.name} failed on {total - passed} rows")
    return rows


def write_batch_metrics(spark: SparkSession, rows, metrics_path: str, batch_id: int) -> None:
    """Store one batch's metrics in its own folder, replacing a replayed batch."""
    df = spark.createDataFrame(rows, METRICS_SCHEMA).drop("batch_id")
    df.coalesce(1).write.mode("overwrite").parquet(f"{metrics_path}/batch_id={int(batch_id)}")


def read_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA).parquet(metrics_path)


def summarize_metrics(metrics: DataFrame) -> DataFrame:
    """Passed and failed counts per table and expectation, summed over batches."""
    return metrics.groupBy("table_name", "constraint_name", "action").agg(
        F.sum("passed").cast("bigint").alias("passed"), F.sum("failed").cast("bigint").alias("failed")
    )


def count_violations(df: DataFrame, expectation: Expectation) -> DataFrame:
    """One row: rows failing ``expectation`` in ``df``."""
    return df.agg(F.count_if(~expectation.holds()).cast("bigint").alias("violations"))
