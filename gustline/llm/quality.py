"""Score document quality by the labels of the most similar labelled documents.

A text is described by its terms: pairs of neighbouring kinds of characters,
hashed words, and words that repeat the word before.  A latent-semantic model
(truncated singular vectors of the weighted terms) shrinks that to a short
vector.  The vectors of the labelled documents go to all tasks; each document is
compared with every one of them, in blocks, and the nearest vote with their
similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gustline.llm.words import find_words, slices
from gustline.sources.tables import read_table

#: Labelled documents that the model keeps.  They are sent to every task, so their number is bounded.
MOST_EXAMPLES = 4096
#: Length of the latent vectors.
LATENT = 48
#: Labelled documents that vote on a text.
VOTERS = 15
#: Texts compared at once.
BLOCK = 512

#: Kinds of bytes: letters by case, digits, bytes outside ASCII, white space, and each mark on its own.
_KINDS = np.zeros(256, np.int64)
for _kind, _chars in enumerate(
    [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", bytes(range(128, 256)), b" ", b"\n\r\t"]
    + [bytes([c]) for c in range(33, 127) if not chr(c).isalnum()],
    start=1,
):
    _KINDS[list(_chars)] = _kind
_N_KINDS = int(_KINDS.max()) + 1
_N_WORDS = 512
_N_REPEATS = 4
TERMS = _N_KINDS**2 + _N_WORDS + _N_REPEATS


def term_weights(column: pa.Array) -> Iterator[np.ndarray]:
    """Rows of term weights for the texts of a column, some texts at a time.

    The weight is the square root of a term's share of all terms of its sort, so
    long and short texts compare.  A null or empty text has no terms.
    """
    for texts in (t for start in range(0, len(column), BLOCK) for t in slices(column.slice(start, BLOCK))):
        n, size = len(texts), np.diff(texts.bounds)
        kinds = _KINDS[texts.data]
        of_byte = np.repeat(np.arange(n), size)
        same = of_byte[1:] == of_byte[:-1]
        pairs = np.bincount(
            (of_byte[1:] * _N_KINDS**2 + kinds[:-1] * _N_KINDS + kinds[1:])[same], minlength=n * _N_KINDS**2
        ).reshape(n, -1)
        words = find_words(texts)
        count = np.diff(words.of_text)
        of_word = np.repeat(np.arange(n), count)
        hashed = np.bincount(
            of_word * _N_WORDS + (words.hashes % np.uint64(_N_WORDS)).astype(np.int64), minlength=n * _N_WORDS
        ).reshape(n, -1)
        repeats = np.zeros((n, _N_REPEATS))
        for lag in range(1, _N_REPEATS + 1):
            again = (words.hashes[lag:] == words.hashes[:-lag]) & (of_word[lag:] == of_word[:-lag])
            repeats[:, lag - 1] = np.bincount(of_word[lag:][again], minlength=n)
        share = [pairs / np.maximum(size, 1)[:, None], *(x / np.maximum(count, 1)[:, None] for x in (hashed, repeats))]
        yield np.sqrt(np.hstack(share)).astype(np.float32)


@dataclass
class QualityModel:
    """Term weights to latent vectors, and the vectors and labels of the examples."""

    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vectors(self, weights: np.ndarray) -> np.ndarray:
        latent = weights @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Weighted share of label 1 among the nearest examples; texts like none of them get the overall share."""
        out = []
        for weights in term_weights(column):
            alike = self.vectors(weights) @ self.examples.T
            voters = min(VOTERS, alike.shape[1])
            nearest = np.argpartition(alike, -voters, axis=1)[:, -voters:]
            weight = np.maximum(np.take_along_axis(alike, nearest, axis=1), 0).astype(np.float64) ** 8
            total = weight.sum(axis=1)
            vote = (weight * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-300)
            out.append(np.where(total > 0, vote, self.labels.mean()))
        return np.concatenate(out) if out else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> QualityModel:
    """Learn from the documents that ``labels`` (``doc_id, quality``) marks with 0 or 1.

    At most ``most`` labelled documents are used, chosen by a hash of ``doc_id``;
    rows without a label are ignored.  Without any example every text scores 0.5.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("of"), F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("of"), "of", "label")
        .limit(most)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float16).tobytes() for weights in term_weights(batch["text"]) for row in weights]
            yield pa.record_batch({"label": batch["label"], "weights": pa.array(rows, pa.binary())})

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("of"))
    rows = texts.select("label", "text").mapInArrow(describe, "label double, weights binary").toArrow()
    if not len(rows):
        return QualityModel(np.zeros((TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.array([0.5]))
    labels = rows["label"].to_numpy()
    weights = np.concatenate([np.frombuffer(w.as_buffer(), np.float16) for w in rows["weights"]]).reshape(-1, TERMS)
    weights = weights.astype(np.float32)
    del rows
    # Common terms say little: each is scaled by its spread, with a floor against noise from rare ones.
    spread = np.einsum("ij,ij->j", weights, weights) / len(weights) - weights.mean(axis=0) ** 2
    scale = 1 / (np.sqrt(np.maximum(spread, 0)) + 0.01)
    weights *= scale
    axes = np.linalg.eigh(weights.T @ weights)[1][:, -LATENT:]
    examples = weights @ axes
    examples /= np.maximum(np.linalg.norm(examples, axis=1, keepdims=True), 1e-12)
    return QualityModel((scale[:, None] * axes).astype(np.float32), examples.astype(np.float32), labels)


def score_quality(docs: DataFrame, model: QualityModel, into: str = "quality_score") -> DataFrame:
    """All columns of ``docs`` with a score from 0 to 1, higher for better texts.

    ``docs`` needs ``text``; a null or empty text gets the share of good examples.
    A column that is already named ``into`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(into)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(into, pa.array(sent.value.scores(batch["text"]), pa.float64()))

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(into, DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents whose labels are not learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each of the folder's documents, learned from the labels outside the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, model, "score").select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
