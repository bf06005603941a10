"""From raw documents to training records, one stored table per stage.

Poor documents go first, then all but one of each class of similar ones, then those
with benchmark items.  What is left is mixed to the sources' weights and written as
token records.  Each stage works on all that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.decontamination import without_leaks
from gustline.llm.mixing import mix_sources
from gustline.llm.quality import fit_quality, score_quality
from gustline.llm.shared import stored
from gustline.llm.similar_texts import similar_texts
from gustline.llm.token_counts import read_spec
from gustline.llm.token_records import read_token_records, write_token_records
from gustline.session import fresh_workspace
from gustline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that look more like those labelled good than like those labelled poor.

    Null and empty texts score the share of good labels.  Equal texts go or stay together.
    """
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    score = max(docs.columns, key=len) + "_quality"  # longer than any column, so none has this name
    return score_quality(docs, model, score).where(F.col(score) >= 0.5).drop(score)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar texts, that with the smallest id; rows without an id go."""
    classes = stored(similar_texts(docs).where("doc_id = class_id").groupBy("doc_id").count(), "kept-texts")
    kept = docs.join(classes.hint("shuffle_hash"), docs["doc_id"] == classes["doc_id"], "left_semi")
    # Rows that repeat an id are copies of one document.  They are rare, so texts are only sorted out if there are any.
    return kept if classes.where("count > 1").isEmpty() else kept.dropDuplicates(["doc_id"])


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items; null and empty texts stay, repeated rows go or stay together."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; of a last, partial turn the nearest whole number counts.

    Documents without words are never taken.
    """
    times = F.round(F.try_divide("taken", "size")).cast("int")
    turns = mix_sources(docs).where(times > 0).select("doc_id", F.explode(F.sequence(F.lit(1), times)).alias("turn"))
    return docs.join(turns, docs["doc_id"] == turns["doc_id"]).select(*(docs[c] for c in docs.columns))


def write_records(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all documents as token records and return what reading them back gives."""
    spec = read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    index = write_token_records(docs, spec, fresh_workspace(spark, "token-records"), end_id=2)
    return read_token_records(index).drop("ids")


STAGES = [
    ("quality", keep_good),
    ("similar texts", keep_one_of_similar),
    ("benchmark", drop_benchmark),
    ("mix", mix),
    ("token records", write_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
