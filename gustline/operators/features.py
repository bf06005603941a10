"""Preparing gold readings for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.turbine import SENSORS, is_complete

FEATURE_COLUMNS = SENSORS + ["Speed", "status"]


def feature_rows(gold: DataFrame) -> DataFrame:
    """Complete-case rows of the eight sensors, speed (as ``Speed``) and status."""
    projected = gold.select(*[F.col(c) for c in SENSORS], F.col("SPEED").alias("Speed"), F.col("status"))
    return projected.filter(is_complete(SENSORS + ["Speed"], ["status"]))


def first_rows(features: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` feature rows in column order: a repeatable training cap.

    Spark plans this as a per-partition top-n merged once, so no full sort runs.
    """
    return features.orderBy(*[F.col(c).asc() for c in FEATURE_COLUMNS]).limit(n)


#: Copies of a row dealt out by one task at a time.
COPIES_AT_ONCE = 10_000


def _copies(df: DataFrame) -> DataFrame:
    """The rows of ``df``, with a column ``_copy`` that numbers equal ones.

    Equal rows are counted before they are dealt out again, so a row with very many
    copies is neither moved nor numbered in one task.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(COPIES_AT_ONCE).cast("long"))).alias("_start")
    last = F.least(F.col("_start") + COPIES_AT_ONCE, F.col("_n")) - 1
    return counted.select("*", starts).select(*df.columns, F.explode(F.sequence("_start", last)).alias("_copy"))


def hash_split(df: DataFrame, weights=(0.9, 0.1), seed: int = 5, names=("train", "test")) -> DataFrame:
    """Label each row with a split name, repeatably for a seed.

    Unlike ``randomSplit``, the assignment does not depend on how the input is
    partitioned or ordered: it is a hash of the seed, the row's values and its number
    among equal rows, so copies of a row are split by the weights as well.
    """
    hashed = F.pmod(F.xxhash64(F.lit(seed), *df.columns, "_copy"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    split, reached = F.lit(names[-1]), 1.0
    for name, weight, after in reversed(list(zip(names[:-1], weights[:-1], weights[1:], strict=True))):
        reached -= after / sum(weights)
        split = F.when(hashed < reached, name).otherwise(split)
    return _copies(df).withColumn("split", split).drop("_copy")


def label_index(features: DataFrame, column: str = "status") -> DataFrame:
    """Number the values by falling frequency (ties alphabetical): 0.0, 1.0, ...

    The window runs over the per-value counts, a handful of rows.
    """
    counts = features.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    order = Window.orderBy(F.col("rows").desc(), F.col(column).asc())
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


def sample_deviations(features: DataFrame, columns=SENSORS) -> dict:
    """Sample standard deviation of each column (one aggregate; a few numbers to the driver)."""
    row = features.agg(*[F.stddev_samp(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def scale_by_deviation(features: DataFrame, deviations: dict) -> DataFrame:
    """Divide each column by its deviation without centring; 0 when it is 0 or undefined."""
    out = []
    for c in features.columns:
        if c in deviations:
            d = deviations[c]
            out.append((F.col(c) / F.lit(d) if d else F.lit(0.0)).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return features.select(*out)
