"""Join texts whose sets of five-word shingles overlap by 80% or more.

Each text gets several short MinHash signatures.  Sorted, every one of them is a
tree of prefixes, and the texts below a branch are likely to be alike: the longer
the shared prefix, the likelier.  The join takes the longest prefixes at which even
the least similar of the texts to link meet with the wanted chance.  Whatever shares
a branch is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.components import components
from gustline.llm.shared import stored
from gustline.llm.words import Texts, find_words, mixed, slices
from gustline.sources.tables import read_table

#: Signatures of a text, and values in each: the trees of the forest and their depth.
TREES, DEPTH = 16, 6
#: Words in a shingle; a shorter text is one shingle.
SHINGLE = 5
#: Up to so many texts, with so many shingles, are compared in one piece; larger groups are cut into pairs of blocks.
BLOCK_TEXTS, BLOCK_SHINGLES = 1500, 750_000
#: So many document ids are sent to all tasks at most (8 MB); beyond it they are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_FACTORS = np.random.default_rng(8).integers(0, 2**31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TEXTS_AT_ONCE = 4096


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text as 52-bit hashes, and where those of each text begin."""
    words = find_words(texts)
    count = np.diff(words.of_text)
    hashes = np.append(words.hashes, np.zeros(SHINGLE, np.uint64))
    left = np.repeat(words.of_text[1:], count) - np.arange(len(words.hashes))  # words from here to the end of the text
    value = np.zeros(len(words.hashes), np.uint64)
    for i in range(SHINGLE):
        value = mixed(value + np.where(left > i, hashes[i : i + len(value)], 0).astype(np.uint64))
    of_text = np.repeat(np.arange(len(texts)), count)
    first = np.arange(len(value)) == words.of_text[of_text]
    keep = (left >= SHINGLE) | first
    key = np.sort((of_text[keep].astype(np.uint64) << np.uint64(52)) | (value[keep] >> np.uint64(12)))
    key = key[np.append(True, key[1:] != key[:-1])] if len(key) else key
    bounds = np.searchsorted(key, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(52))
    return key & np.uint64(2**52 - 1), bounds


def digests(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """A 128-bit digest of each set of shingles."""
    out = np.zeros((len(bounds) - 1, 2), np.uint64)
    some = np.diff(bounds) > 0
    if some.any():
        for i, salt in enumerate((1 << 60, 2 << 60)):
            out[some, i] = np.add.reduceat(mixed(values + np.uint64(salt)), bounds[:-1][some])
    return [row.tobytes() for row in out]


def _parts(column: pa.Array) -> Iterator[Texts]:
    for start in range(0, len(column), _TEXTS_AT_ONCE - 1):
        yield from slices(column.slice(start, _TEXTS_AT_ONCE - 1))


def sign(docs: DataFrame) -> DataFrame:
    """``doc_id, n`` (shingles), ``content`` (digest of the set) and ``signature`` (empty without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, content, signature = [], [], []
            for texts in _parts(batch["text"]):
                values, bounds = shingles(texts)
                size = np.diff(bounds)
                some = size > 0
                starts = bounds[:-1][some]
                lowest = np.zeros((len(texts), TREES * DEPTH), np.uint32)
                if len(starts):
                    short = (values >> np.uint64(20)).astype(np.uint32)
                    for i, factor in enumerate(_FACTORS):
                        lowest[some, i] = np.minimum.reduceat(short * factor, starts)
                n.append(size)
                content += digests(values, bounds)
                signature += [s.tobytes() if has else b"" for s, has in zip(lowest, some, strict=True)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n": pa.array(np.concatenate(n) if n else [], pa.int64()),
                    "content": pa.array(content, pa.binary()),
                    "signature": pa.array(signature, pa.binary()),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n bigint, content binary, signature binary")


def detection(similarity: float, depth: int) -> float:
    """Chance that two sets of a given similarity share a prefix of ``depth`` in some tree."""
    return 1 - (1 - similarity**depth) ** TREES


def _prefixes(signatures: np.ndarray, depth: int) -> np.ndarray:
    """One number for each text and tree: equal where the first ``depth`` values are."""
    value = np.zeros(signatures.shape[:2], np.uint64)
    for i in range(depth):
        value = mixed(value + signatures[:, :, i].astype(np.uint64) + np.uint64(1))
    return value


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections; shingles that only one text has are left out first."""
    size = [len(s) for s in sets]
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    row, column = np.repeat(np.arange(len(sets)), size)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has @ has.T
    return common


def compare_group(
    nodes: np.ndarray, copies: np.ndarray, side: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray,
    tree: int, depth: int, least: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links in a group: the linked texts, the smallest text each is tied to here, and their links.

    A pair counts where it meets first, in no earlier tree.  With two sides only pairs across count.
    """
    size = np.array([len(s) for s in sets], np.float32)
    common = _overlaps(sets)
    alike = common / (size[:, None] + size - common)
    linked = alike >= least - 1e-6
    np.fill_diagonal(linked, False)
    if side.any() and not side.all():
        linked &= side[:, None] != side
    now = _prefixes(signatures, depth)
    for t in range(tree):
        linked &= now[:, t, None] != now[:, t]
    some = linked.any(axis=1)
    linked, names = linked[some][:, some], nodes[some]
    root = names.copy()
    while len(root):
        lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    return names, root, linked @ copies[some]


def _verify(groups: DataFrame, depth: int, least: float) -> DataFrame:
    """Compare the members of each group: ``a`` is tied to ``b`` and has so many ``links`` there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for tree, members in zip(batch["tree"].to_pylist(), batch["members"], strict=True):
                members = members.values
                rows = {(r["node"], r["signature"]): r for r in members.to_pylist()}.values()  # repeated rows are one
                node, copies, side = (np.array([r[c] for r in rows]) for c in ("node", "copies", "side"))
                signatures = np.frombuffer(b"".join(r["signature"] for r in rows), np.uint32).reshape(-1, TREES, DEPTH)
                sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
                out.append(compare_group(node, copies, side, sets, signatures, tree, depth, least))
            a, b, links = (np.concatenate(x).astype(np.int64) for x in zip(*out, strict=True)) if out else [np.zeros(0, np.int64)] * 3
            yield pa.record_batch({"a": a, "b": b, "links": links})

    return groups.mapInArrow(run, "a bigint, b bigint, links bigint")


def _shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``content, shingles`` of the documents in ``nodes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, sets = [], []
            for texts in _parts(batch["text"]):
                values, bounds = shingles(texts)
                content += digests(values, bounds)
                sets += [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch({"content": pa.array(content, pa.binary()), "shingles": pa.array(sets, pa.binary())})

    few = nodes.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    chosen = F.broadcast(nodes) if few else nodes.hint("shuffle_hash")
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("node"), "left_semi")
    return texts.select("text").mapInArrow(run, "content binary, shingles binary")


def similar_texts(docs: DataFrame, least: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """``doc_id, class_id, n_links`` for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two
    documents are linked if their sets of shingles (five words in a row, A-Z as a-z)
    have a Jaccard similarity of ``least`` or more.  ``n_links`` counts the
    documents linked to a document, and ``class_id`` is the smallest id among those
    it is linked to over any number of links, or its own.  Texts without words are
    alike.  Rows without an id are left out; rows that share one are one document in
    the classes.

    ``recall`` is the chance to find a link of similarity ``least``; closer ones are
    likelier found.  Equal sets are compared once, whatever their number.  Groups of
    different but similar texts are compared in blocks, and only counts leave a task.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).withColumn("doc_id", F.col("doc_id").cast("long"))
    signed = stored(sign(docs), "text-signatures")
    classes = signed.groupBy("content").agg(
        F.min(F.struct("doc_id", "n", "signature")).alias("one"), F.count(F.lit(1)).alias("copies")
    )
    classes = stored(
        classes.select("content", F.col("one.doc_id").alias("node"), "one.n", "one.signature", "copies"), "text-classes"
    )

    depth = next((d for d in range(DEPTH, 1, -1) if detection(least, d) >= recall), 1)
    prefix = [
        F.struct(F.lit(t).alias("tree"), F.xxhash64(F.expr(f"substring(signature, {4 * DEPTH * t + 1}, {4 * depth})")).alias("prefix"))
        for t in range(TREES)
    ]
    branches = classes.where("n > 0").select("content", "node", "n", F.inline(F.array(*prefix)))
    groups = (
        branches.groupBy("tree", "prefix")
        .agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("total"), F.bit_xor(F.xxhash64("content")).alias("who"))
        .where("size > 1")
        .groupBy("size", "who")  # the same texts often meet in several trees
        .agg(F.min(F.struct("tree", "prefix", "total")).alias("at"))
    )
    groups = stored(groups, "text-groups")
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_TEXTS, F.col("at.total") / BLOCK_SHINGLES))
    members = branches.join(groups.select("at.tree", "at.prefix", blocks.alias("blocks")), ["tree", "prefix"])
    members = stored(members.select("content", "node", "tree", "prefix", "blocks"), "text-members")
    sets = _shingle_sets(docs, members.select("node").distinct())
    block = F.pmod(F.xxhash64("content"), F.col("blocks"))
    pieces = (
        members.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .join(sets, "content")
        .join(classes.select("content", "copies", "signature"), "content")
        .groupBy("tree", "prefix", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(
            F.collect_list(
                F.struct("node", "copies", (F.col("block") > F.col("other")).alias("side"), "signature", "shingles")
            ).alias("members")
        )
    )
    links = stored(_verify(pieces.select("tree", "members"), depth, least), "text-links")
    classes_of = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked = classes.select("content", "node", "copies").join(counts, "node", "left").join(classes_of, "node", "left")
    return signed.select("doc_id", "content").join(linked, "content").select(
        "doc_id",
        F.coalesce("component", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes and links of similar texts among the folder's documents."""
    return similar_texts(read_table(spark, folder, "documents"))
