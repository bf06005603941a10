"""Account for every landing line across the bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.landing import RESCUED, is_blank
from gustline.streaming.ingest import SOURCE_FILE
from gustline.streaming.medallion import Medallion

COUNTS = ["landed", "blank", "bronze", "rescued", "no_id", "silver", "gold", "unlabelled"]

#: What holds for each file when ingest neither lost nor doubled a line.
LAWS = ("landed = blank + bronze", "bronze = rescued + no_id + silver", "gold >= silver")


def _by_file(rows: DataFrame, **tests: Column) -> DataFrame:
    return rows.groupBy(SOURCE_FILE).agg(*(F.count_if(test).alias(name) for name, test in tests.items()))


def account_for_lines(spark: SparkSession, pipeline: Medallion) -> DataFrame:
    """One row per landing file with the ``COUNTS`` of its lines, taken from the folder and the three tables.

    ``rescued`` rows hold something that did not fit, ``no_id`` are other rows without a
    turbine, ``unlabelled`` gold rows have no status.  Each table is counted by file
    before the counts are brought together, so only a row per file is moved.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(pipeline.landing)
    lines = files.select("value", F.col("_metadata.file_path").alias(SOURCE_FILE))
    every, fits = F.lit(True), F.col(RESCUED).isNull()
    parts = [
        _by_file(lines, landed=every, blank=is_blank(F.col("value"))),
        _by_file(pipeline.read(spark, "bronze"), bronze=every, rescued=~fits, no_id=fits & F.col("ID").isNull()),
        _by_file(pipeline.read(spark, "silver"), silver=every),
        _by_file(pipeline.read(spark, "gold"), gold=every, unlabelled=F.col("status").isNull()),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    return together.groupBy(SOURCE_FILE).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS))


def unbalanced(accounts: DataFrame) -> DataFrame:
    """Files whose counts break one of the ``LAWS``."""
    return accounts.where(" OR ".join(f"NOT ({law})" for law in LAWS))
