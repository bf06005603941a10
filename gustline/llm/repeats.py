"""Find and remove passages that earlier documents hold, by suffix arrays with common-prefix intervals.

Every window of ``least`` bytes is named by the smallest hash of the 16-byte pieces in
it, so equal windows have equal names wherever they stand.  Neighbouring windows mostly
share a name and form a stretch.  Only stretches whose name occurs in several documents
can hold a repeat, and only their bytes are dealt to tasks, all of one name together.

There the suffixes of the stretches are sorted.  A scan with a stack closes each interval
of suffixes with a common prefix: its members are all occurrences of one repeat.  A repeat
is maximal if different bytes stand to the left of its occurrences; any other is part of
a longer one with the same occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.shared import stored
from gustline.llm.words import Texts, mixed, slices
from gustline.sources.tables import read_table

#: Bytes in a repeat, and in the pieces that name its windows.
LEAST, PIECE = 50, 16
#: Windows in a stretch at most.
LONGEST = 64
#: A name with more stretches than this is dealt out window by window, so that no task gets a very common one whole.
COMMON = 100_000
#: At most so many names are treated that way (8 MB sent to all tasks); with more data, ``COMMON`` rises.
COMMON_NAMES = 1_000_000
#: Suffixes sorted at once.
SUFFIXES = 250_000
#: Stands for a missing document id: after all others.
LAST = 2**63 - 1

_BYTES = np.random.default_rng(11).integers(0, 2**63, 256).astype(np.uint64)
_STEPS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each byte on."""
    value = _BYTES[data]
    for i, step in enumerate(_STEPS):  # of 2, 4, 8 and 16 bytes
        value[: -(1 << i)] = value[: -(1 << i)] * step + value[1 << i :]
    return mixed(value)


def window_names(data: np.ndarray, least: int) -> np.ndarray:
    """The name of the window that begins at each byte; the last ``least - 1`` have none of their own."""
    value, width, wide = _piece_hashes(data), 1, least - PIECE + 1
    while width < wide:
        shift = min(width, wide - width)
        value[:-shift] = np.minimum(value[:-shift], value[shift:])
        width += shift
    return value


def stretches(texts: Texts, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text, first byte (in the slice), number of windows and name of each stretch."""
    size = np.maximum(np.diff(texts.bounds) - least + 1, 0)
    if not size.any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    names = window_names(texts.data, least)
    change = np.append(True, names[1:] != names[:-1])
    change[texts.bounds[:-1][size > 0]] = True
    end = np.repeat(texts.bounds[:-1] + size, np.diff(texts.bounds))
    start = np.flatnonzero(change & (np.arange(len(names)) < end))
    until = np.minimum(np.append(start[1:], len(names)), end[start])
    long = np.flatnonzero(until - start > LONGEST)
    if len(long):
        more = np.concatenate([np.arange(start[i] + LONGEST, until[i], LONGEST) for i in long])
        start = np.sort(np.concatenate([start, more]))
        until = np.minimum(np.append(start[1:], len(names)), end[start])
    return np.searchsorted(texts.bounds, start, "right") - 1, start, until - start, names[start]


def _packed(values: np.ndarray) -> bytes:
    """Integers with equal bytes side by side, which makes them compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(data: bytes | memoryview, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of equal values."""
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return first, np.append(first[1:], len(values)) - 1 if len(values) else first


def _shared_names(docs: DataFrame, least: int, buckets: int, common: int) -> DataFrame:
    """``doc, name``: names of a document that others have too; without ``doc``, names that very many stretches have.

    A name that several documents of one batch have is known to be shared.  Only one
    document then stands for it, so the most common names send a row for each batch.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, name = [], []
            for texts in slices(batch["text"], 1 << 18):
                text, _, _, names = stretches(texts, least)
                doc.append(batch["doc"].to_numpy()[texts.first + text])
                name.append(names)
            doc, name = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (doc, name))
            order = np.lexsort((doc, name))
            doc, name = doc[order], name[order]
            first, last = _groups(name)
            known = np.repeat(doc[first] != doc[last], last - first + 1)
            rows = [(known, np.ones(len(doc), np.int64)), (first, last - first + 1)]
            out = []
            for is_known, (rows_of, count) in zip((True, False), rows, strict=True):
                d, n = doc[rows_of], name[rows_of]
                count = count[rows_of] if is_known else count
                place = (d if is_known else n).astype(np.uint64) % np.uint64(buckets)
                order = np.lexsort((d, place))
                d, n, count, place = d[order], n[order], count[order], place[order]
                for a, b in zip(*_groups(place), strict=True):
                    s = slice(a, b + 1)
                    gaps = np.diff(d[s], prepend=0)
                    out.append((int(place[a]), is_known, _packed(gaps), n[s].tobytes(), _packed(count[s].astype(np.uint32))))
            kinds = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "known", "docs", "names", "counts"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(doc: np.ndarray, name: np.ndarray) -> pa.RecordBatch:
            order = np.argsort(doc, kind="stable")
            return pa.record_batch({"doc": doc[order], "name": name[order].view(np.int64)})

        doc, name, count = [], [], []
        for batch in batches:
            for known, d, n, c in zip(*(batch[x].to_pylist() for x in ("known", "docs", "names", "counts")), strict=True):
                d, n = np.cumsum(_unpacked(d, np.int64)), np.frombuffer(n, np.uint64)
                if known:
                    yield rows(d, n)
                else:
                    doc.append(d), name.append(n), count.append(_unpacked(c, np.uint32).astype(np.int64))
        if doc:
            doc, name, count = (np.concatenate(x) for x in (doc, name, count))
            order = np.lexsort((doc, name))
            doc, name, count = doc[order], name[order], count[order]
            first, last = _groups(name)
            yield rows(*(x[np.repeat(doc[first] != doc[last], last - first + 1)] for x in (doc, name)))
            total = np.add.reduceat(count, first)
            many = name[first][total > max(common, total.sum() * buckets // COMMON_NAMES)]
            if len(many):
                yield pa.record_batch({"doc": pa.nulls(len(many), pa.int64()), "name": many.view(np.int64)})

    dealt = docs.select("doc", "text").mapInArrow(deal, "bucket int, known boolean, docs binary, names binary, counts binary")
    return dealt.repartition(buckets, "bucket").mapInArrow(meet, "doc bigint, name bigint")


def _cut_out(texts: DataFrame, least: int, buckets: int, common: np.ndarray) -> DataFrame:
    """The stretches with shared names in packed rows; ``known`` ones are equal to one of an earlier document in their batch.

    Of these only the places are sent, with the earlier documents in place of the bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch["shared"]
            of_text = np.repeat(np.arange(len(batch)), shared.value_lengths().to_numpy())
            listed = shared.flatten().to_numpy().view(np.uint64)
            pairs = np.sort(mixed(listed + of_text.astype(np.uint64)))
            doc, mark = (batch[c].to_numpy() for c in ("doc", "mark"))
            found: dict[bytes, int] = {}  # the smallest document with some bytes stands for them
            parts = []
            for texts in slices(batch["text"], 1 << 18):
                text, start, size, name = stretches(texts, least)
                row = text + texts.first
                pair = mixed(name + row.astype(np.uint64))
                at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
                keep = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
                text, start, size, name, row = (x[keep] for x in (text, start, size, name, row))
                if len(common):
                    times = np.where(np.isin(name, common), size, 1)
                    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    text, name, row = (np.repeat(x, times) for x in (text, name, row))
                    start, size = np.repeat(start, times) + nth, np.where(np.repeat(times, times) > 1, 1, np.repeat(size, times))
                raw, ends = texts.data.tobytes(), start + size + least - 1
                bodies = [raw[a:b] for a, b in zip(start.tolist(), ends.tolist(), strict=True)]
                parts.append((row, start - texts.bounds[text], name, bodies))
            if not parts:
                continue
            row, start, name = (np.concatenate([p[i] for p in parts]) for i in range(3))
            bodies = [b for p in parts for b in p[3]]
            order = np.argsort(doc[row], kind="stable").tolist()
            source = np.empty(len(row), np.int64)
            source[order] = [found.setdefault(bodies[i], i) for i in order]
            earliest = doc[row[source]]
            alone = earliest == doc[row]
            size = np.fromiter(map(len, bodies), np.int32, len(bodies))
            if len(common):  # single windows of common names are spread by their content
                single = np.isin(name, common)
                name[single] = np.array([_digest(bodies[i]) for i in np.flatnonzero(single)], np.uint64)
            place = np.where(alone, name, doc[row].astype(np.uint64)) % np.uint64(buckets)
            order = np.lexsort((start, doc[row], alone, place))
            group = place.astype(np.int64) * 2 + alone
            out = []
            for a, b in zip(*_groups(group[order]), strict=True):
                s = order[a : b + 1]
                if alone[s[0]]:
                    body = pa.compress(b"".join([bodies[i] for i in s.tolist()]), "zstd", asbytes=True)
                else:
                    body = _packed(np.diff(earliest[s], prepend=0))
                out.append(
                    (int(place[s[0]]), not alone[s[0]], _packed(np.diff(doc[row[s]], prepend=0)), mark[row[s]].tobytes(),
                     _packed(start[s].astype(np.int32)), _packed(size[s]), body)
                )
            kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 5]
            columns = zip(*out, strict=True) if out else [[]] * 7
            names = ["bucket", "known", "docs", "marks", "starts", "sizes", "bodies"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    schema = "bucket int, known boolean, docs binary, marks binary, starts binary, sizes binary, bodies binary"
    return texts.mapInArrow(run, schema)


def _digest(body: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(body, digest_size=8).digest(), "little")


def suffix_array(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes ``data[start:end]`` and how many first bytes each shares with the next in that order."""
    width = -(-int((end - start).max(initial=1)) // 8)
    padded = np.append(data, np.zeros(8 * width + 8, np.uint8))
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    columns = []
    for i in range(width):
        inside = np.clip(end - start - 8 * i, 0, 8).astype(np.uint64)
        value = words[start + 8 * i].astype(np.uint64)
        shift = np.uint64(8) * (np.uint64(8) - inside)
        columns.append(np.where(inside > 0, value >> (shift & np.uint64(63)) << (shift & np.uint64(63)), 0).astype(np.uint64))
    order = np.lexsort([end - start, *reversed(columns)])
    common = np.zeros(max(len(order) - 1, 0), np.int64)
    same = np.ones(len(common), bool)
    for column in columns:
        differ = column[order[1:]] ^ column[order[:-1]]
        equal = 8 - sum((differ >= np.uint64(1) << np.uint64(8 * k)).astype(np.int64) for k in range(8))
        common += np.where(same, equal, 0)
        same &= differ == 0
    size = (end - start)[order]
    return order, np.append(np.minimum(common, np.minimum(size[1:], size[:-1])), 0)


class _Interval:
    """Suffixes that share a prefix: the smallest document among them, their common left byte, the suffixes of that document, and all others."""

    __slots__ = ("doc", "first", "later", "left", "length")

    def __init__(self, length: int, doc: int, left: int, first: list[int]):
        self.length, self.doc, self.left, self.first, self.later = length, doc, left, first, []


def scan_intervals(common: list[int], docs: list[int], left: list[int], least: int) -> list[tuple[int, int, int]]:
    """Repeats among sorted suffixes: ``(suffix, length, earliest)`` for each suffix that a smaller document has too.

    ``common`` is the length of the prefix shared with the next suffix, ``left`` the byte
    before a suffix, or -1 where it is not known.  A suffix is settled in the smallest
    interval with a smaller document, so the scan takes one step for each suffix however
    deep intervals nest.  Intervals whose suffixes all follow one byte are left out: the
    suffixes that begin there have the same repeat and more.
    """
    out, stack = [], []
    for i, length in enumerate(common):
        doc, before, first = docs[i], left[i], [i]
        while stack and stack[-1].length >= length:
            top = stack[-1]
            if top.left != before:
                top.left = -1
            if doc > top.doc:
                top.later += first
            elif doc < top.doc:
                top.later += top.first
                top.doc, top.first = doc, first
            else:
                top.first += first
            if top.length == length:
                break
            stack.pop()
            if top.left < 0:
                out += [(x, top.length, top.first[0]) for x in top.later]
            doc, before, first = top.doc, top.left, top.first
        else:
            if length >= least:
                stack.append(_Interval(length, doc, before, first))
    return out


def _repeats_in(
    data: np.ndarray, size: np.ndarray, names: np.ndarray, doc: np.ndarray, least: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Repeats among stretches of some sizes that follow each other in ``data``: stretch, offset, length, earliest stretch.

    Stretches of one name are compared together, and those of several names at a time.
    """
    ends, order = np.cumsum(size), np.argsort(names, kind="stable")
    windows = np.cumsum(size[order] - least + 1)
    first, last = _groups(names[order])
    for a, b in zip(*_groups(windows[last] // SUFFIXES), strict=True):
        chosen = order[first[a] : last[b] + 1]
        length = size[chosen]
        until = np.cumsum(length)
        text = data[np.repeat((ends - size)[chosen] - (until - length), length) + np.arange(until[-1])]
        times = length - least + 1
        which = np.repeat(np.arange(len(chosen)), times)
        offset = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        start = (until - length)[which] + offset
        left = np.where(offset > 0, text[start - 1].astype(np.int64), -1)
        begins = _begin_repeats(text, start, left, least)
        which, offset, start, left = (x[begins] for x in (which, offset, start, left))
        if not len(start):
            continue
        suffixes, common = suffix_array(text, start, until[which])
        which, offset, left = (x[suffixes] for x in (which, offset, left))
        found = scan_intervals(common.tolist(), doc[chosen[which]].tolist(), left.tolist(), least)
        if found:
            suffix, length, earliest = np.array(found).T
            # A repeat inside another of the same stretch adds nothing.
            by_place = np.lexsort((-length, offset[suffix], which[suffix]))
            suffix, length, earliest = (x[by_place] for x in (suffix, length, earliest))
            end = which[suffix] << 32 | (offset[suffix] + length)
            adds = np.append(True, end[1:] > np.maximum.accumulate(end)[:-1])
            yield tuple(x[adds] for x in (chosen[which[suffix]], offset[suffix], length, chosen[which[earliest]]))


def _begin_repeats(data: np.ndarray, start: np.ndarray, left: np.ndarray, least: int) -> np.ndarray:
    """The windows that can begin a maximal repeat: they occur again, and not always after the same byte."""
    pieces = _piece_hashes(data)
    places = [*range(0, least - PIECE, PIECE), least - PIECE]
    hashes = sum(pieces[start + x] * np.uint64(2 * i + 1) for i, x in enumerate(places))
    order = np.argsort(hashes)
    first, last = _groups(hashes[order])
    left = left[order]
    lowest, highest = np.minimum.reduceat(left, first), np.maximum.reduceat(left, first)
    fits = (last > first) & ((lowest < highest) | (lowest < 0))
    return np.sort(order[np.repeat(fits, last - first + 1)])


def _compare(dealt: DataFrame, least: int) -> DataFrame:
    """The repeats among the dealt stretches: ``doc, mark, start, length, earliest``."""

    def rows(doc: np.ndarray, mark: np.ndarray, start: np.ndarray, length: np.ndarray, earliest: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc": doc, "mark": mark, "start": start.astype(np.int32), "length": length.astype(np.int32), "earliest": earliest}
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for row in batch.to_pylist():
                doc = np.cumsum(_unpacked(row["docs"], np.int64))
                mark = np.frombuffer(row["marks"], np.int32)
                start, size = _unpacked(row["starts"], np.int32), _unpacked(row["sizes"], np.int32)
                if row["known"]:
                    yield rows(doc, mark, start, size, np.cumsum(_unpacked(row["bodies"], np.int64)))
                else:
                    data, size = pa.decompress(row["bodies"], int(size.sum()), "zstd"), size.astype(np.int64)
                    data = np.frombuffer(data, np.uint8)
                    held.append((doc, mark, start, data, size, window_names(data, least)[np.cumsum(size) - size]))
        if held:
            doc, mark, start, data, size, names = (np.concatenate(x) for x in zip(*held, strict=True))
            for stretch, offset, length, earliest in _repeats_in(data, size, names, doc, least):
                yield rows(doc[stretch], mark[stretch], start[stretch] + offset, length, doc[earliest])

    return dealt.mapInArrow(run, "doc bigint, mark int, start int, length int, earliest bigint")


def _texts(docs: DataFrame) -> DataFrame:
    """``doc, mark, text`` dealt by document; equal ids with different texts have different marks."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), F.hash(text).alias("mark"), text.alias("text")
    ).repartition("doc")


def _find(texts: DataFrame, docs: DataFrame, least: int, common: int) -> DataFrame:
    if least < PIECE + 8:
        raise ValueError(f"repeats must have {PIECE + 8} bytes or more")
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), "text")
    names = stored(_shared_names(plain, least, buckets, common), "shared-passages")
    many = np.unique(names.where("doc is null").select("name").toArrow()["name"].to_numpy().view(np.uint64))
    of_doc = names.where("doc is not null").groupBy("doc").agg(F.collect_list("name").alias("shared"))
    dealt = _cut_out(texts.join(of_doc.hint("shuffle_hash"), "doc"), least, buckets, many)
    return _compare(dealt.repartition(buckets, "bucket"), least)


def find_repeats(docs: DataFrame, least: int = LEAST, common: int = COMMON) -> DataFrame:
    """Passages of ``least`` bytes or more that a document with a smaller id has too: ``doc_id, start, length, earlier_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts count as
    UTF-8 bytes, and a repeat never spans two documents.  ``earlier_id`` is a smaller document
    with the same bytes: their smallest document itself or one that leads there.  So every
    occurrence is listed but the first.  Long repeats come in several, overlapping parts.
    Null and empty texts have no repeats.  Rows with one id never count as repeats of each other; rows
    without an id come last.
    """
    found = _find(_texts(docs), docs, least, common)
    return found.select(F.nullif("doc", F.lit(LAST)).alias("doc_id"), "start", "length", F.col("earliest").alias("earlier_id"))


def remove_repeats(docs: DataFrame, least: int = LEAST, common: int = COMMON) -> DataFrame:
    """Each text without its repeats: ``doc_id, n_bytes, n_removed, n_spans, kept``, one row per row of ``docs``.

    All bytes in a repeat found by ``find_repeats`` go; ``n_spans`` counts the gaps this
    leaves.  ``kept`` holds the other bytes; a cut may fall inside a character.
    """
    texts = _texts(docs)
    spans = _find(texts, docs, least, common).groupBy("doc").agg(F.collect_list(F.struct("mark", "start", "length")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for mark, text, spans in zip(batch["mark"].to_pylist(), batch["text"].cast(pa.large_binary()), batch["spans"], strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_buffer()) else np.zeros(0, np.uint8)
                edge = np.zeros(len(data) + 1, np.int32)
                if spans.is_valid:
                    own, start, length = (spans.values.field(i).to_numpy() for i in range(3))
                    start, length = start[own == mark], length[own == mark]
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + length, -1)
                gone = np.cumsum(edge)[:-1] > 0
                gaps = np.count_nonzero(gone[1:] & ~gone[:-1]) + bool(len(gone) and gone[0])
                out.append((len(data), int(gone.sum()), int(gaps), data[~gone].tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    cut_texts = texts.join(spans.hint("shuffle_hash"), "doc", "left").select("doc", "mark", "text", "spans").mapInArrow(
        cut, "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
    return cut_texts.select(F.nullif("doc", F.lit(LAST)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the folder's documents without passages of 50 bytes that earlier ones have, with a digest of it."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
