"""Count tokens of whole texts, encoding each distinct text once for all runs.

Counts are kept in a cache table under the digest of the text and that of the
tokenizer.  A run looks its documents up there, encodes one copy of each text
that is missing, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.wordwise import tokenizer
from gustline.session import shared_root
from gustline.sources.fs import exists
from gustline.sources.tables import read_table

_CACHE_SCHEMA = "digest binary, n_bytes bigint, n_tokens bigint, tokenizer string"


def read_spec(path: str) -> str:
    """Contents of a tokenizer file on the driver, a few MB at most."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_digest(spec: str) -> str:
    """Names a tokenizer by its file and by the library version that applies it."""
    import tokenizers

    return hashlib.sha256(f"{tokenizers.__version__}\n{spec}".encode()).hexdigest()[:32]


def _content() -> Column:
    """The text as it is encoded: null counts as empty, all else is left as it is."""
    return F.coalesce("text", F.lit(""))


def count_tokens(docs: DataFrame, spec: str, cache: str, limit: int = 512) -> DataFrame:
    """Tokens of each document's whole text, through the cache table at ``cache``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, n_bytes, n_tokens, over_limit``, one row per row of ``docs``: UTF-8
    bytes, tokens without special ones added, and whether these are more than
    ``limit``.  A null or empty text has 0 of both.

    Equal texts meet by their digests alone; only one copy of a missing text is
    moved, under a key of its own, so a text with many copies is no hot spot.  A
    run that dies before the append leaves the cache as it was; two runs that
    append the same text do no harm.
    """
    spark = docs.sparkSession
    name = tokenizer_digest(spec)
    keys = docs.select("doc_id", F.unhex(F.sha2(_content(), 256)).alias("digest"))

    def cached() -> DataFrame:
        return spark.read.schema(_CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == name)

    missing = keys.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    if exists(spark, cache):
        missing = missing.join(cached(), "digest", "left_anti")
    texts = docs.select("doc_id", _content().alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    same = (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    texts = texts.join(missing.withColumnRenamed("digest", "of").hint("shuffle_hash"), same, "left_semi")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = tokenizer(spec).count(batch["text"])
            yield pa.record_batch({"digest": batch["digest"], "n_bytes": batch["n_bytes"], "n_tokens": counts})

    texts.select("digest", F.octet_length("text").cast("long").alias("n_bytes"), "text").mapInArrow(
        encode, "digest binary, n_bytes bigint, n_tokens bigint"
    ).dropDuplicates(["digest"]).withColumn("tokenizer", F.lit(name)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    counts = cached().groupBy("digest").agg(F.max("n_bytes").alias("n_bytes"), F.max("n_tokens").alias("n_tokens"))
    return keys.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def count_document_tokens(
    spark: SparkSession, folder: str, tokenizers: str | None = None, cache: str | None = None
) -> DataFrame:
    """Byte-level token counts of the folder's documents.

    ``tokenizers`` is the folder of tokenizer files, by default ``$TOKENIZER_DIR``.  All runs
    share one cache under ``spark.checkpoint.dir`` unless ``cache`` names another; a text that
    any of them has counted is not encoded again.
    """
    spec = read_spec(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return count_tokens(read_table(spark, folder, "documents"), spec, cache or f"{shared_root(spark)}/gustline/token-counts")
