"""File formats and catalog registration.

Thin, explicit wrappers so every job reads and writes the same way:
headed CSV with type inference, JSON lines (inferred or declared schema),
Parquet, catalog tables over existing files, and a manifest of landing files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schema of the power feed.
POWER_SCHEMA = (
    "turbine_id bigint, date timestamp, power float, wind_speed float, "
    "theoretical_power_curve float, wind_direction float"
)

# Timestamps in JSON keep microseconds and the zone offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Declared schema of turbine status drops.
STATUS_SCHEMA = "id int, status string"


def read_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """Headed CSV; with ``infer`` the column types are inferred from the text."""
    return spark.read.option("header", True).option("inferSchema", infer).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", True).csv(path)


def read_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """JSON lines with an inferred schema, or with ``schema`` (DDL string or StructType)."""
    reader = spark.read.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str, files: int | None = None) -> None:
    """Overwrite a JSON-lines folder, spread over ``files`` files when given.

    ``repartition(files)`` round-robins rows, so each of the ``files`` tasks
    writes one file; nulls are written as JSON nulls so they read back as nulls.
    """
    if files is not None:
        df = df.repartition(files)
    df.write.mode("overwrite").option("ignoreNullFields", False).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def register_location(spark: SparkSession, name: str, path: str, comment: str | None = None, fmt: str = "parquet") -> None:
    """Name existing files as a catalog table, taking the schema from the files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt, description=comment)


def register_partitions(spark: SparkSession, name: str, path: str, schema: StructType, partition: str, comment: str = "") -> None:
    """Name a folder of ``partition=<number>`` folders as a catalog table with the given columns.

    The partitions present now are recorded; register again after adding some.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    at, about = (x.replace("\\", "\\\\").replace("'", "\\'") for x in (path, comment))
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}, `{partition}` bigint) USING parquet "
        f"PARTITIONED BY (`{partition}`) LOCATION '{at}' COMMENT '{about}'"
    )
    spark.catalog.recoverPartitions(name)


def create_typed_table(spark: SparkSession, name: str, ddl: str, path: str) -> None:
    """Create (or replace) an empty typed Parquet table stored at ``path``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{path}'")


def plain_path(path: Column) -> Column:
    """A path as file systems take it; ``_metadata.file_path`` has spaces and other characters encoded."""
    return F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), r"^file:/+", "file:///")


def data_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Data files under one or more paths (recursively): path, length and modification time.

    Only file metadata is read; the binary content column is pruned away.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select(F.col("path"), F.col("length").cast("bigint").alias("length"), F.col("modificationTime").alias("modification_time"))
        .filter(~F.regexp_extract(F.col("path"), r"[^/]*$", 0).rlike(r"^[._]"))
    )


def file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Landing files with size, line count and modification time, one row per file.

    Lines are counted by a text scan grouped by the file each line came from,
    so the work is spread over the files rather than done on the driver.
    """
    files = data_files(spark, path).withColumn("path", F.regexp_replace("path", r"^file:/+", "file:///"))
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .text(path)
        .select(plain_path(F.col("_metadata.file_path")).alias("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )
    joined = files.join(lines, "path", "left")
    return joined.select(
        "path", "length", F.coalesce(F.col("lines"), F.lit(0).cast("bigint")).alias("lines"), "modification_time"
    )
