"""A live count of distinct turbines per status while gold grows.

Each micro-batch is reduced to its distinct (status, turbine) pairs with an
ordinary aggregation, which combines map-side, so a turbine sending a third of
all readings costs one row per task, not one row per reading.  Pairs not seen
in earlier batches are appended to a pair table (the query's state: one row
per pair, bounded by the fleet size) under the batch's id, and the counts are
recomputed from that small table.  The stream's checkpoint and the pair table
together survive a restart; a replayed batch rewrites only its own pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.streaming.layers import BATCH_COLUMN, Layer, run_available


def distinct_pairs(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("ID").isNotNull()).select("status", "ID").distinct()


def counts_from_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("status").agg(F.count("ID").cast("bigint").alias("c"))


def run_fleet_status(spark: SparkSession, gold: Layer, schema, state: Layer, result_path: str) -> DataFrame:
    """Fold gold's new batches into the pair state; returns the latest counts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs = distinct_pairs(batch)
        if state.exists(spark):
            seen = state.read(spark, with_batch=True).filter(F.col(BATCH_COLUMN) < batch_id)
            match = pairs["status"].eqNullSafe(seen["status"]) & (pairs["ID"] == seen["ID"])
            pairs = pairs.join(seen, match, "left_anti")
        state.write_batch(pairs, batch_id)
        counts_from_pairs(state.read(spark)).coalesce(1).write.mode("overwrite").parquet(result_path)

    stream = gold.read_stream(spark, schema).drop(BATCH_COLUMN)
    run_available(stream, handle, state.checkpoint)
    return spark.read.parquet(result_path)
