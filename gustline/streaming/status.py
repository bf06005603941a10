"""Turbine status drops: Parquet files with the declared schema ``id int, status string``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.sources import fs
from gustline.sources.files import STATUS_SCHEMA, data_files
from gustline.streaming.layers import Layer, run_available


def status_stream(spark: SparkSession, status_dir: str) -> DataFrame:
    """New status files as a stream; columns match the declared schema by name, ignoring case."""
    return spark.readStream.schema(STATUS_SCHEMA).parquet(status_dir)


def ingest_status(spark: SparkSession, status_dir: str, table: Layer) -> list:
    """Append newly landed status files to ``table`` (each file once)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)

    return run_available(status_stream(spark, status_dir), handle, table.checkpoint)


def load_new_files(spark: SparkSession, table: str, source_dir: str, schema: str = STATUS_SCHEMA, log_path: str | None = None) -> int:
    """Append the Parquet files of ``source_dir`` not loaded before into catalog table ``table``.

    A log next to the table names the files already loaded; loading the same folder
    again adds nothing, and files added later are picked up.  Rows are first written
    beside the table.  Logging them is what makes them count: only then do they move into the
    table, and the next load moves what a stop left behind.  Columns match by name ignoring
    case and are cast to the table's types.  Returns the number of files loaded.
    """
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter(F.col("col_name") == "Location").first()["data_type"]
    log_path = log_path or f"{location.rstrip('/')}_loaded_files"
    listing = data_files(spark, source_dir).select("path")
    if fs.exists(spark, log_path):
        log = spark.read.schema("path string, staged string").parquet(log_path)
        for load in log.select("staged").distinct().collect():
            fs.move_files(spark, load["staged"], location)
        listing = listing.join(log, "path", "left_anti")
    new_files = [r["path"] for r in listing.collect()]
    if new_files:
        target, staged = spark.table(table).schema, f"{location.rstrip('/')}_staged/{uuid.uuid4().hex}"
        rows = spark.read.schema(schema).parquet(*new_files)
        rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target]).write.parquet(staged)
        entries = spark.createDataFrame([(p, staged) for p in new_files], "path string, staged string")
        entries.coalesce(1).write.mode("append").parquet(log_path)
        fs.move_files(spark, staged, location)
    spark.catalog.refreshTable(table)
    return len(new_files)
