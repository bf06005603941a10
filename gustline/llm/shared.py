"""Files and tables that several tasks share, kept under ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gustline.session import fresh_workspace


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once as Parquet in a new shared folder, and read from there.

    Work done so far is not repeated when an executor is lost, and later steps
    that use the frame several times do not compute it again.
    """
    spark = frame.sparkSession
    path = fresh_workspace(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(StructType(frame.schema.fields)).parquet(path)


def open_new_file(folder: str, stem: str, suffix: str):
    """A new binary file in ``folder`` and its URI; callable from any task.

    The name is unique, so a repeated attempt of a task never touches the file
    of another attempt.  Readers must follow the URIs that a completed job
    returned instead of listing the folder.
    """
    from pyarrow import fs

    uri = f"{folder.rstrip('/')}/{stem}-{uuid.uuid4().hex[:12]}{suffix}"
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)  # not by the suffix


def open_file(uri: str):
    """Random-access reader of a file written by ``open_new_file``."""
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def read_indexed(
    batches: Iterator[pa.RecordBatch], most: int = 8 << 20
) -> Iterator[tuple[pa.RecordBatch, object, list[memoryview]]]:
    """Read what index rows with ``file``, ``offset`` and ``size`` point to.

    Yields some rows, their open file and the bytes of each.  Rows that follow
    each other in a file are read together, about ``most`` bytes at a time.
    """
    name, file = None, None
    for batch in batches:
        uris, offsets, sizes = (batch[c].to_pylist() for c in ("file", "offset", "size"))
        i = 0
        while i < len(uris):
            j, start, end = i, offsets[i], offsets[i]
            while j < len(uris) and uris[j] == uris[i] and offsets[j] == end and (j == i or end - start < most):
                end += sizes[j]
                j += 1
            if uris[i] != name:
                name, file = uris[i], open_file(uris[i])
            data = memoryview(file.read_at(end - start, start))
            yield batch.slice(i, j - i), file, [
                data[o - start : o - start + n] for o, n in zip(offsets[i:j], sizes[i:j], strict=True)
            ]
            i = j
