"""Write token ids as framed binary records with an offset index, and read them back.

A record holds the ids of one document::

    length of the data    8 bytes, unsigned, little-endian
    masked CRC of those   4 bytes
    data                  1 byte with the width of an id (2 or 4), then the ids
    masked CRC of the data  4 bytes

CRCs are CRC-32, rotated right by 15 bits with a constant added, so that a CRC
over data that holds CRCs stays meaningful.  The index is a separate Parquet
table with the file, offset and size of each record: readers can take records in
any order without reading the files from the start.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.shared import open_new_file, read_indexed
from gustline.llm.token_counts import read_spec
from gustline.llm.wordwise import tokenizer
from gustline.session import fresh_workspace
from gustline.sources.tables import read_table

INDEX = "doc_id bigint, shard int, file string, offset bigint, size bigint, before bigint, n_tokens bigint"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: np.ndarray, width: int) -> bytes:
    """One record with the given ids."""
    data = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(data))
    return b"".join([length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))])


def unframe(record: memoryview) -> np.ndarray:
    """The ids of one record; raises ValueError if it is damaged."""
    length, crc = struct.unpack_from("<QI", record)
    data = record[12 : 12 + length]
    if crc != masked_crc(record[:8]) or len(record) != length + 16:
        raise ValueError("damaged record length")
    if struct.unpack_from("<I", record, 12 + length)[0] != masked_crc(data):
        raise ValueError("damaged record data")
    return np.frombuffer(data, f"<u{data[0]}", offset=1)


def write_token_records(docs: DataFrame, spec: str, folder: str, end_id: int) -> DataFrame:
    """Encode whole texts, write them to record files below ``folder``, and return the index.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Documents
    are written in ascending ``doc_id`` (null first; equal ids in any order), one
    file per task, each followed by ``end_id``; a null or empty text is just that.
    Every attempt of a task writes a file of its own, and the index names only
    those of tasks that completed.  Index columns: ``doc_id``, ``shard`` (files in
    order), ``file``, ``offset``, ``size`` (bytes of the record), ``before`` (ids
    earlier in the file), ``n_tokens`` (with the end id).
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, offset, before = tokenizer(spec), None, 0, 0
        width = 2 if max(encoder.vocabulary, end_id) < 1 << 16 else 4
        shard = TaskContext.get().partitionId()
        try:
            for batch in batches:
                if out is None:
                    uri, out = open_new_file(f"{folder}/records", f"part-{shard:06d}", ".rec")
                rows = []
                for ids in encoder.ids(batch["text"]):
                    record = frame(np.append(ids, np.uint32(end_id)), width)
                    out.write(record)
                    rows.append((offset, len(record), before, len(ids) + 1))
                    offset, before = offset + len(record), before + len(ids) + 1
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"],
                        pa.array([shard] * len(rows), pa.int32()),
                        pa.array([uri] * len(rows), pa.string()),
                        *(pa.array(c, pa.int64()) for c in columns),
                    ],
                    ["doc_id", "shard", "file", "offset", "size", "before", "n_tokens"],
                )
        finally:
            if out is not None:
                out.close()

    index = f"{folder}/index"
    docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(
        "doc_id"
    ).sortWithinPartitions("doc_id").mapInArrow(write, INDEX).write.parquet(index)
    return spark.read.schema(INDEX).parquet(index)


def read_token_records(index: DataFrame) -> DataFrame:
    """The records that the index names: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` is the number of ids in all records before, over all files, and
    ``ids_crc32`` the CRC-32 of the ids as little-endian 32-bit integers.  Records
    that follow each other in a file are read together.  A damaged record fails
    the read.
    """
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(earlier, F.lit(0)).alias("shard_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, records in read_indexed(batches):
            ids = [unframe(r).astype("<u4") for r in records]
            bounds = np.cumsum([0, *map(len, ids)])
            yield pa.RecordBatch.from_arrays(
                [
                    *(rows[c] for c in ("doc_id", "shard", "before")),
                    pa.array(np.diff(bounds)),
                    pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(ids).view("<i4"))),
                ],
                ["doc_id", "shard", "before", "n_tokens", "ids_crc32", "ids"],
            )

    schema = "doc_id bigint, shard int, before bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>"
    return (
        index.mapInArrow(read, schema)
        .join(shards, "shard")
        .select("doc_id", (F.col("shard_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids")
    )


def write_document_records(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the folder's documents as token records and return what reading them back gives.

    ``tokenizers`` is the folder of tokenizer files, by default ``$TOKENIZER_DIR``.
    """
    spec = read_spec(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = read_table(spark, folder, "documents")
    index = write_token_records(docs, spec, fresh_workspace(spark, "token-records"), end_id=2)
    return read_token_records(index).drop("ids")
