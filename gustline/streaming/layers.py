"""Tables written by streams, one micro-batch at a time and replay-safe.

A micro-batch's rows go to their own partition folder
``<table>/data/ingest_batch=<id>`` written with overwrite.  If a batch is
replayed after a failure (Structured Streaming re-runs the last uncommitted
batch with the same id and the same input), it replaces its own earlier
attempt instead of adding rows twice.  The same holds for the per-batch log of
what the batch took.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gustline.sources import fs
from gustline.sources.files import register_partitions

BATCH_COLUMN = "ingest_batch"
BATCH_LOG_SCHEMA = "batch_id bigint, files bigint, lines bigint, rows bigint"


@dataclass(frozen=True)
class Layer:
    """One stream-written table: ``<root>/<name>/{data,_checkpoint,_schema,_batches}``."""

    root: str
    name: str

    @property
    def home(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}"

    @property
    def data(self) -> str:
        return f"{self.home}/data"

    @property
    def checkpoint(self) -> str:
        return f"{self.home}/_checkpoint"

    @property
    def schema_dir(self) -> str:
        return f"{self.home}/_schema"

    @property
    def batch_log(self) -> str:
        return f"{self.home}/_batches"

    def exists(self, spark: SparkSession) -> bool:
        return fs.exists(spark, self.data)

    def read(self, spark: SparkSession, with_batch: bool = False, schema: StructType | None = None) -> DataFrame:
        """Current rows of all committed batches.

        With ``schema`` (the table's current columns) no file footer has to be
        opened to plan the read; files written before a column was added read
        it as null.  Without it, the schemas of all files are merged.
        """
        if schema is not None:
            full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])
            df = spark.read.schema(full).parquet(self.data)
        else:
            df = spark.read.option("mergeSchema", "true").parquet(self.data)
        return df if with_batch else df.drop(BATCH_COLUMN)

    def read_stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The table's new batches as a stream; ``schema`` excludes the batch column."""
        full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])
        return spark.readStream.schema(full).parquet(self.data)

    def register(self, spark: SparkSession, schema: StructType, comment: str = "") -> None:
        """Make the committed batches readable from SQL under the layer's name."""
        if self.exists(spark):
            register_partitions(spark, self.name, self.data, schema, BATCH_COLUMN, comment)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.data}/{BATCH_COLUMN}={int(batch_id)}")

    def log_batch(self, spark: SparkSession, batch_id: int, files: int, lines: int, rows: int) -> None:
        row = {"batch_id": batch_id, "files": files, "lines": lines, "rows": rows}
        spark.range(0, 1, 1, 1).select(*[F.lit(int(n)).cast("bigint").alias(c) for c, n in row.items()]).write.mode(
            "overwrite"
        ).parquet(f"{self.batch_log}/b={int(batch_id)}")

    def batches(self, spark: SparkSession) -> DataFrame:
        """One row per committed batch: batch_id, files, lines, rows."""
        if not fs.exists(spark, self.batch_log):
            return spark.createDataFrame([], BATCH_LOG_SCHEMA)
        return spark.read.schema(BATCH_LOG_SCHEMA).parquet(self.batch_log)


def run_available(stream: DataFrame, handler, checkpoint: str, name: str | None = None, stop_after_batches=None):
    """Run ``handler(batch_df, batch_id)`` over everything available, then stop.

    With ``stop_after_batches`` the query is stopped once that many batches
    have committed (the rest is taken by the next run on the same checkpoint).
    Returns the query's progress reports.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    if stop_after_batches is None:
        query.awaitTermination()
    else:
        while query.isActive:
            done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
            if len(done) >= stop_after_batches:
                query.stop()
                break
            time.sleep(0.05)
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query.recentProgress


def schema_of(df: DataFrame) -> StructType:
    return StructType([f for f in df.schema.fields if f.name != BATCH_COLUMN])


def null_columns(df: DataFrame, columns: dict) -> DataFrame:
    """Add absent ``columns`` ({name: type}) as nulls, e.g. evolved fields not yet seen."""
    present = {c.lower() for c in df.columns}
    for name, kind in columns.items():
        if name.lower() not in present:
            df = df.withColumn(name, F.lit(None).cast(kind))
    return df
