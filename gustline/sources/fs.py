"""Small file-system helpers over the cluster's Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def count_files(spark: SparkSession, path: str) -> int:
    """How many data files lie directly in a folder."""
    fs, files = _fs_and_path(spark, f"{path}/[^._]*")
    return len(fs.globStatus(files) or [])


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder and all in it.  Only for folders that the caller made itself in this run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files of one folder into another; moving the rest after a stop is safe."""
    fs, folder = _fs_and_path(spark, source)
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        name = status.getPath().getName()
        if name[0] not in "._":
            fs.rename(status.getPath(), _fs_and_path(spark, f"{target}/{name}")[1])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text document (a stored schema, a marker) atomically enough for one writer."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str):
    """Contents of a small text document, or None when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
