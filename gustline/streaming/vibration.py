"""Hourly vibration levels per turbine, kept up to date by a stream of readings that arrive late and twice.

Every batch adds sums and counts per turbine and hour, never a finished mean, so a late
reading counts in its own hour and the result does not depend on how files fall into
batches.  A reading counts as first delivered: its id is noted, and later batches leave
it out.  A replayed batch replaces its own sums and ids and looks only at the ids of
batches before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline.functions.turbine import SENSORS
from gustline.streaming.layers import BATCH_COLUMN, Layer, run_available

SUMS = "ID double, hour timestamp, readings bigint, speed double, speeds bigint, squares double, values bigint"


def first_delivery(readings: DataFrame) -> DataFrame:
    """Each ``reading_id`` once, whole as its smallest ``source_file`` has it."""
    first = F.min_by(F.struct(*readings.columns), F.col("source_file")).alias("first")
    return readings.groupBy(F.col("reading_id").alias("of")).agg(first).select("first.*")


def hourly_sums(readings: DataFrame) -> DataFrame:
    """Sums per turbine and UTC hour that can be added up; nulls and NaN are left out, as are readings without turbine or time."""
    known = {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in [*SENSORS, "SPEED"]}
    squares = sum((F.coalesce(known[c] * known[c], F.lit(0.0)) for c in SENSORS), F.lit(0.0))
    values = sum((known[c].isNotNull().cast("long") for c in SENSORS), F.lit(0))
    hour = F.date_trunc("hour", "TIMESTAMP").alias("hour")
    return readings.where("ID IS NOT NULL AND TIMESTAMP IS NOT NULL").groupBy("ID", hour).agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum(known["SPEED"]), F.lit(0.0)).alias("speed"),
        F.count(known["SPEED"]).alias("speeds"),
        F.sum(squares).alias("squares"),
        F.sum(values).alias("values"),
    )


@dataclass(frozen=True)
class HourlyVibration:
    """Reads Parquet files of readings that land in ``landing`` and keeps its tables under ``root``."""

    root: str
    landing: str
    max_files_per_trigger: int = 1000

    @property
    def sums(self) -> Layer:
        return Layer(self.root, "vibration_sums")

    @property
    def seen(self) -> Layer:
        return Layer(self.root, "vibration_readings")

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = first_delivery(batch).persist()
        try:
            fresh = readings
            if self.seen.exists(spark):
                # Ids are stored in order, so files and row groups outside the batch's range are not read.
                low, high = readings.agg(F.min("reading_id"), F.max("reading_id")).first()
                earlier = self.seen.read(spark, with_batch=True, schema=StructType.fromDDL("reading_id bigint"))
                earlier = earlier.where((F.col(BATCH_COLUMN) < batch_id) & F.col("reading_id").between(low, high))
                fresh = readings.join(earlier.select("reading_id"), "reading_id", "left_anti")
            self.sums.write_batch(hourly_sums(fresh), batch_id)
            self.seen.write_batch(fresh.select("reading_id").sort("reading_id"), batch_id)
        finally:
            readings.unpersist()

    def run(self, spark: SparkSession, schema: StructType | str) -> list:
        """Take all files that landed since the last run, then stop."""
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", self.max_files_per_trigger).parquet(self.landing)
        return run_available(stream, self._take, self.sums.checkpoint)

    def read(self, spark: SparkSession) -> DataFrame:
        """``ID, hour, readings, avg_speed, vibration_rms`` over all batches so far; a mean of no values is null."""
        sums = self.sums.read(spark, schema=StructType.fromDDL(SUMS))
        added = sums.groupBy("ID", "hour").agg(*(F.sum(c).alias(c) for c in ("readings", "speed", "speeds", "squares", "values")))
        return added.select(
            "ID",
            "hour",
            "readings",
            F.try_divide("speed", "speeds").alias("avg_speed"),
            F.sqrt(F.try_divide("squares", "values")).alias("vibration_rms"),
        )
