"""Align the tokens that two tokenizers make of the same texts, and count which of them go together.

Both sides are laid out by their byte offsets.  An as-of join finds the token of the
other side in which each token starts; both directions together give all overlaps.
Where two overlapping tokens end at one byte, both sides can be cut: the tokens
between two cuts are a group, and every token of a group is linked to all of the
other side there.  For each pair of ids the corpus then tells how many documents link
them, which shows the usual counterparts of a token.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.shared import stored
from gustline.llm.token_counts import read_spec
from gustline.llm.wordwise import _BYTE_SIGNS, WordwiseTokenizer
from gustline.sources.tables import read_table

#: Frequent pairs of ids sent to all tasks at most (16 MB); counts of all others are joined.
FREQUENT = 1_000_000
#: Bytes of text aligned at once, or one longer text.
AT_ONCE = 1 << 20
#: Ids of the second side are below this in the number of a pair.
SPAN = 1 << 20


class ByteTokens(WordwiseTokenizer):
    """Byte-level tokens of a space and the text; strings of special tokens are plain text."""

    def __init__(self, spec: str):
        super().__init__(json.dumps(json.loads(spec) | {"added_tokens": []}), lead=" ")
        signs = {sign: value for value, sign in _BYTE_SIGNS.items()}
        names = [self._tokenizer.id_to_token(i) or "" for i in range(max(self._tokenizer.get_vocab().values()) + 1)]
        self.token_bytes = [bytes(signs[s] for s in name) if all(s in signs for s in name) else b"" for name in names]


class PieceTokens(WordwiseTokenizer):
    """Tokens of a sentence-piece model, which puts a space before the text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.token_bytes = [
            bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces
        ]
        # Words can be encoded by themselves if no piece goes on beyond a space or line end.
        self.by_word = not any(re.search("[^ \n][ \n]|\n.", t.decode(errors="replace")) for t in self.token_bytes)
        self._lead = ""
        self._forget()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1) if texts else []

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        ids = self.encode([w[1:] if w[:1] == " " else w for w in words])
        return [i[1:] if w[:1] == "\n" else i for i, w in zip(ids, words, strict=True)]  # no space before a line end


@lru_cache(maxsize=2)
def _tokenizers(spec: str, model: bytes) -> tuple[ByteTokens, PieceTokens]:
    """Both tokenizers; a worker keeps them, and their words, for later tasks."""
    return ByteTokens(spec), PieceTokens(model)


class Side:
    """What one tokenizer made of several texts: ids and byte ranges of its tokens, which run on from text to text."""

    def __init__(self, ids: list[np.ndarray], token_bytes: list[bytes]):
        self.texts = np.append(0, np.cumsum([len(i) for i in ids], dtype=np.int64))
        self.ids = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int64)
        self._size, self._flat = np.array([len(b) for b in token_bytes]), np.frombuffer(b"".join(token_bytes), np.uint8)
        length = self._size[self.ids]
        self.end = np.cumsum(length)
        self.start = self.end - length

    def spelled(self) -> list[bytes]:
        """The joined bytes of the tokens of each text."""
        place = np.cumsum(self._size) - self._size
        at = np.repeat(place[self.ids] - self.start, self.end - self.start) + np.arange(self.end[-1] if len(self.end) else 0)
        data, bounds = self._flat[at].tobytes(), np.append(0, self.end)[self.texts]
        return [data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, those with equal starts twice.

    Each token's start finds the token that covers it on the other side.  As the byte
    ranges run on from text to text, a start stands for its text and the place in it.
    """
    left, right = (pd.DataFrame({"start": s.start, "token": np.arange(len(s.ids))}) for s in (a, b))
    forth = pd.merge_asof(left, right, on="start", suffixes=("_a", "_b"))
    back = pd.merge_asof(right, left, on="start", suffixes=("_b", "_a"))
    return tuple(np.concatenate([forth[c].to_numpy(), back[c].to_numpy()]) for c in ("token_a", "token_b"))


def groups(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of both sides, numbered through all texts."""
    i, j = overlaps(a, b)
    level = a.end[i] == b.end[j]
    out = []
    for side, at in ((a, i[level]), (b, j[level])):
        last = np.zeros(len(side.ids) + 1, np.int64)
        last[at + 1] = 1
        out.append(np.cumsum(last)[:-1])
    return out[0], out[1]


def links(of_a: np.ndarray, of_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token of one side with each of the other in its group."""
    many = np.bincount(of_b, minlength=int(of_a.max(initial=-1)) + 1)
    times = many[of_a]
    a = np.repeat(np.arange(len(of_a)), times)
    return a, np.repeat((np.cumsum(many) - many)[of_a], times) + np.arange(len(a)) - np.repeat(np.cumsum(times) - times, times)


def written(a: Side, b: Side, of_a: np.ndarray, of_b: np.ndarray, signs: list[str]) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``; ``signs`` holds each id with a comma, a bar and a semicolon."""
    ends = [np.append(g[1:] != g[:-1], True) if len(g) else np.zeros(0, bool) for g in (of_a, of_b)]
    n = int(of_a.max(initial=-1)) + 1
    before_b, until_a = (np.append(0, np.cumsum(np.bincount(g, minlength=n))) for g in (of_b, of_a))
    codes = np.empty(len(of_a) + len(of_b), np.int64)
    codes[np.arange(len(of_a)) + before_b[of_a]] = a.ids * 3 + ends[0]
    codes[np.arange(len(of_b)) + until_a[of_b + 1]] = b.ids * 3 + 2 * ends[1]
    parts, bounds = list(map(signs.__getitem__, codes.tolist())), a.texts + b.texts
    return ["".join(parts[i:j])[:-1] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]


def _chunks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > AT_ONCE:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def align_tokens(docs: DataFrame, spec: str, model: bytes) -> DataFrame:
    """Aligned tokens of each document, one row per row of ``docs``, stored.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Side A is the
    byte-level tokenizer in ``spec``, side B the sentence-piece ``model``; both encode a
    space and the text, without special tokens.  Columns: ``row``, ``doc_id``, ``n_a``,
    ``n_b``, ``n_groups``, ``n_links``; ``groups_sha256``, the digest of the groups as
    ``written`` gives them; ``pairs`` and ``times``, the distinct linked ids as
    ``a * 2**20 + b`` and how often they are linked here (64 and 32 bits each).  Texts that
    are null, empty, or not spelled by the tokens of both sides have no tokens, and the
    digest ''.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _tokenizers(spec, model)
        signs = [f"{i}{s}" for i in range(max(len(first.token_bytes), len(second.token_bytes))) for s in ",|;"]
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch["text"].fill_null("").cast(pa.large_string())
            sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]) if len(texts) else np.zeros(0, int)
            for start, stop in _chunks(sizes):
                part = texts.slice(start, stop - start)
                ids = [list(t.ids(part)) for t in (first, second)]
                want = [b" " + t.encode() if t else b"" for t in part.to_pylist()]
                spelled = [Side(i, t.token_bytes).spelled() for i, t in zip(ids, (first, second), strict=True)]
                fits = [x == y == w for x, y, w in zip(*spelled, want, strict=True)]
                none = np.zeros(0, np.uint32)
                a, b = (
                    Side([x if fit else none for x, fit in zip(i, fits, strict=True)], t.token_bytes)
                    for i, t in zip(ids, (first, second), strict=True)
                )
                of_a, of_b = groups(a, b)
                text_of = np.repeat(np.arange(len(part)), np.diff(a.texts))
                i, j = links(of_a, of_b)
                # One number for text and pair; distinct ones come out in order.
                pair, times = np.unique(text_of[i] << 40 | a.ids[i] * SPAN + b.ids[j], return_counts=True)
                bounds = np.searchsorted(pair, np.arange(len(part) + 1) << 40)
                pair, times = pair & ((1 << 40) - 1), times.astype(np.int32)
                last = np.append(of_a, -1)[a.texts[1:] - 1] + 1  # groups up to the end of each text
                last = np.maximum.accumulate(np.where(np.diff(a.texts) > 0, last, 0))
                yield pa.record_batch(
                    {
                        "row": np.arange(row, row + len(part)),
                        "doc_id": batch["doc_id"].slice(start, len(part)),
                        "n_a": np.diff(a.texts),
                        "n_b": np.diff(b.texts),
                        "n_groups": np.diff(last, prepend=0),
                        "n_links": np.bincount(text_of[i], minlength=len(part)),
                        "groups": pa.array(written(a, b, of_a, of_b, signs), pa.large_string()).cast(pa.string()),
                        "pairs": pa.array([pair[x:y].tobytes() for x, y in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                        "times": pa.array([times[x:y].tobytes() for x, y in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    }
                )
                row += len(part)

    schema = (
        "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs binary, times binary"
    )
    aligned = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return stored(aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"), "aligned-tokens")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, n``: how many documents link two ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            more = np.frombuffer(b"".join(batch["pairs"].to_pylist()), np.int64)
            more, count = np.unique(more, return_counts=True)
            pair, which = np.unique(np.concatenate([pair, more]), return_inverse=True)
            n = np.bincount(which, np.concatenate([n, count]), minlength=len(pair)).astype(np.int64)
            if len(pair) > 4_000_000:
                yield pa.record_batch({"pair": pair, "n": n})
                pair, n = pair[:0], n[:0]
        yield pa.record_batch({"pair": pair, "n": n})

    return aligned.select("pairs").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def usual_counterparts(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``row, n_best, count_sum`` for every row of ``align_tokens``.

    A pair of ids counts as many documents of ``aligned`` as link it.  ``count_sum`` adds
    that up over all links of a document; ``n_best`` is how many of these have the highest
    count of their id on side A.  The ``frequent`` commonest pairs are sent to all tasks, all
    others joined; so is the highest count of each id of the vocabulary.
    """
    spark = aligned.sparkSession
    counts = stored(count_pairs(aligned), "token-pairs")
    tops = counts.groupBy(F.shiftright("pair", 20).alias("a")).agg(F.max("n").alias("top"))
    best = tops.toArrow()
    highest = np.zeros(max(best["a"].to_pylist(), default=0) + 1, np.int64)
    highest[best["a"].to_numpy()] = best["top"].to_numpy()
    sizes = counts.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    room = np.cumsum([r["count"] for r in sizes]) <= frequent
    least = min((r["n"] for r, fits in zip(sizes, room, strict=True) if fits), default=10_001)
    common = counts.where(F.col("n") >= least).sort("pair").toArrow()
    sent = spark.sparkContext.broadcast((common["pair"].to_numpy(), common["n"].to_numpy(), highest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, highest = sent.value
        for batch in batches:
            pairs = batch["pairs"].to_pylist()
            text_of = np.repeat(np.arange(len(pairs)), [len(p) // 8 for p in pairs])
            pair = np.frombuffer(b"".join(pairs), np.int64)
            times = np.frombuffer(b"".join(batch["times"].to_pylist()), np.int32)
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            found = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            count = np.where(found, n[at], 0) if len(known) else np.zeros(len(pair), np.int64)
            is_best = found & (count == highest[pair >> 20])
            rest = np.flatnonzero(~found)
            bounds = np.searchsorted(text_of[rest], np.arange(len(pairs) + 1)).astype(np.int32)
            others = pa.StructArray.from_arrays([pa.array(pair[rest]), pa.array(times[rest])], ["pair", "times"])
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "n_best": np.bincount(text_of, times * is_best, minlength=len(pairs)).astype(np.int64),
                    "count_sum": np.bincount(text_of, times * count, minlength=len(pairs)).astype(np.int64),
                    "rest": pa.ListArray.from_arrays(pa.array(bounds), others),
                }
            )

    schema = "row bigint, n_best bigint, count_sum bigint, rest array<struct<pair bigint, times int>>"
    looked_up = stored(aligned.select("row", "pairs", "times").mapInArrow(run, schema), "token-links")
    rest = (
        looked_up.select("row", F.inline("rest"))
        .join(counts.where(F.col("n") < least), "pair")
        .join(F.broadcast(tops), F.shiftright("pair", 20) == F.col("a"))
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("more_best"),
            F.sum(F.col("times") * F.col("n")).alias("more_count"),
        )
        .withColumnRenamed("row", "of")
    )
    zero = F.lit(0).cast("long")
    return looked_up.join(rest, F.col("row") == F.col("of"), "left").select(
        "row",
        (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", zero)).alias("count_sum"),
    )


def align_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level and sentence-piece tokens of the folder's documents: their groups, links and usual counterparts.

    ``tokenizers`` is the folder of tokenizer files, by default ``$TOKENIZER_DIR``.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    spec = read_spec(os.path.join(tokenizers, "byte_bpe_50k.json"))
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = align_tokens(read_table(spark, folder, "documents"), spec, model)
    return aligned.join(usual_counterparts(aligned), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
