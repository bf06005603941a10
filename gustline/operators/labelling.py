"""Cleaning readings (silver) and labelling them with turbine status (gold).

Gold is a left join of readings to the status table on the turbine id, compared
as numbers (readings carry the id as a double, the status table as an int).
The status table is not de-duplicated: a turbine listed twice multiplies its
readings, and a turbine with no row keeps its readings with a null status.

The status side is tiny next to the readings (one row per turbine), so it is
broadcast and the readings are never shuffled for the join.  The broadcast is
guarded by an explicit row count; past the limit the join falls back to a
shuffle join, where adaptive execution splits the partitions of hot turbines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest status table (rows) that is broadcast.  A status row is an int and a
# short string, so one million rows stays in the tens of megabytes per executor.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``row_limit`` rows (runs a count on ``df``)."""
    return df.limit(row_limit + 1).count() <= row_limit


def clean_readings(readings: DataFrame, drop_columns=("TORQUE",)) -> DataFrame:
    """Silver: readings with a turbine id, without the mostly-empty torque column."""
    kept = readings.filter(F.col("ID").isNotNull())
    present = [c for c in readings.columns if c.lower() in {d.lower() for d in drop_columns}]
    return kept.drop(*present)


def status_side(status: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Status rows keyed by the id as a double, broadcast when small enough."""
    side = status.select(
        F.col("id").cast("double").alias("_status_id"), F.col("status").alias("status")
    )
    return F.broadcast(side) if fits_broadcast(status, row_limit) else side


def label_readings(
    readings: DataFrame, status: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, key: str = "ID"
) -> DataFrame:
    """Gold: every reading with the status of each matching status row (left join)."""
    side = status_side(status, row_limit)
    joined = readings.join(side, readings[key].cast("double") == side["_status_id"], "left")
    return joined.drop("_status_id")


def status_counts(status: DataFrame) -> DataFrame:
    """How many status rows carry each (id, status) pair, keyed by the id as a double.

    Aggregate jobs join pre-aggregated readings to this instead of joining every
    reading: a reading of turbine t stands for ``n`` gold rows with status s
    when (t, s) appears ``n`` times here, and for one null-status row when t is
    absent.
    """
    return status.groupBy(F.col("id").cast("double").alias("_status_id"), F.col("status")).agg(
        F.count(F.lit(1)).alias("_copies")
    )


def label_aggregates(
    per_turbine: DataFrame, status: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, key: str = "ID"
) -> DataFrame:
    """Left-join pre-aggregated readings to status counts.

    Adds ``status`` and ``_copies`` (the gold multiplicity, 1 when unmatched).
    """
    counts = status_counts(status)
    side = F.broadcast(counts) if fits_broadcast(status, row_limit) else counts
    joined = per_turbine.join(side, per_turbine[key] == side["_status_id"], "left")
    return joined.drop("_status_id").withColumn("_copies", F.coalesce(F.col("_copies"), F.lit(1)))
