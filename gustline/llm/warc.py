"""Archive web pages as dictionary-compressed WARC files, storing equal payloads once.

Each file begins with a skippable Zstandard frame that holds a dictionary trained
on records of that file; then every record is a frame of its own, compressed with
the dictionary.  So small pages compress well and any record can be read alone.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.shared import open_new_file, read_indexed
from gustline.session import fresh_workspace
from gustline.sources.tables import read_table

#: Marks the skippable frame that holds a WARC file's dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The dictionary is trained on evenly spaced records of a file's first batch, up to so many bytes.
SAMPLE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
INDEX = "page_id bigint, file string, offset bigint, size bigint"


def train_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary for the records; empty where they are too few to train one."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records[::step], k=256, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def warc_record(page_id: int | None, url: str | None, date: str, digest: str, payload: bytes, refers_to: int | None) -> bytes:
    """One record: the page as an HTTP response, or a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = "" if page_id is None else page_id
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:x-page:{name}")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:x-page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:x-page:{refers_to}>"}
    block = http + payload if refers_to is None else http
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"])


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def find_revisits(pages: DataFrame, least: int = 100) -> DataFrame:
    """Pages whose payload of at least ``least`` bytes a page with a smaller id has too: ``page_id, digest, refers_to``."""
    keys = pages.select("page_id", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"), F.octet_length("html").alias("n"))
    keys = keys.where(F.col("n") >= least).drop("n")
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.join(firsts.drop("n"), "digest").where("page_id > refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page to ``.warc.zst`` files below ``folder`` and return their index.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    The payload is the page in UTF-8 (null: empty).  Of equal payloads of 100
    bytes or more only that of the smallest ``page_id`` is stored; others become
    revisit records.  Rows that repeat an id and its payload are all of the same
    type; a page without an id is always stored.  Every attempt of a task writes a
    file of its own, and the index names only those of completed tasks.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisits = find_revisits(pages).select(F.col("page_id").alias("id"), F.col("digest").alias("of"), "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, compressor, offset = None, None, 0
        try:
            for batch in batches:
                records = []
                for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    records.append(warc_record(page_id, url, date, digest, html.encode(), refers_to))
                if out is None:
                    uri, out = open_new_file(f"{folder}/archives", f"part-{TaskContext.get().partitionId():06d}", ".warc.zst")
                    words = train_dictionary(records)
                    if words:
                        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(words)) + words)
                        offset = 8 + len(words)
                    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
                frames = [compressor.compress(r) for r in records]
                sizes = [len(f) for f in frames]
                starts = [offset := offset + n for n in [0, *sizes]][:-1]
                offset = starts[-1] + sizes[-1] if sizes else offset
                out.write(b"".join(frames))
                yield pa.RecordBatch.from_arrays(
                    [batch["page_id"], pa.array([uri] * len(sizes), pa.string()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                    ["page_id", "file", "offset", "size"],
                )
        finally:
            if out is not None:
                out.close()

    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    same = (F.col("page_id") == F.col("id")) & (F.col("digest") == F.col("of"))
    index = f"{folder}/index"
    rows.join(revisits.hint("shuffle_hash"), same, "left").drop("id", "of").mapInArrow(write, INDEX).write.parquet(index)
    return spark.read.schema(INDEX).parquet(index)


def read_archives(index: DataFrame) -> DataFrame:
    """The records that the index names: ``page_id, payload_bytes, payload_digest, record_type, refers_to, url, html``.

    Length and digest of a revisit are those of the payload it refers to; its
    ``html`` is null.  A stored payload that does not match its digest fails the read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, decompressor = None, None
        for _, file, frames in read_indexed(batches):
            if file is not of:
                of, (magic, size) = file, struct.unpack("<II", file.read_at(8, 0))
                words = zstandard.ZstdCompressionDict(file.read_at(size, 8)) if magic == DICTIONARY_MAGIC else None
                decompressor = zstandard.ZstdDecompressor(dict_data=words)
            rows = []
            for frame in frames:
                fields, http, payload = parse_record(decompressor.decompress(frame))
                name, digest = fields["WARC-Record-ID"][12:-1], fields["WARC-Payload-Digest"][7:]
                stored = fields["WARC-Type"] == "response"
                if stored and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged payload of page {name}")
                refers_to = None if stored else int(fields["WARC-Refers-To"][12:-1])
                rows.append(
                    {
                        "page_id": int(name) if name else None,
                        "payload_bytes": len(payload) if stored else int(http["Content-Length"]),
                        "payload_digest": digest,
                        "record_type": fields["WARC-Type"],
                        "refers_to": refers_to,
                        "url": fields["WARC-Target-URI"],
                        "html": payload.decode() if stored else None,
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
        + [("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("html", pa.string())]
    )
    return index.mapInArrow(
        read,
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, html string",
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the folder's pages and return what the archives hold for each, without the page itself."""
    index = write_archives(read_table(spark, folder, "pages"), fresh_workspace(spark, "archives"))
    return read_archives(index).drop("url", "html")
