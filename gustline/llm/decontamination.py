"""Find documents that contain benchmark items, also with small edits.

An item with up to k edits is cut into k + 1 pieces.  However the edits fall, one
piece is left whole, so looking for all pieces at once finds every place where the
item can be.  There the true number of edits is computed with Myers' bit-parallel
algorithm: a whole column of the distance table is one large integer.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.sources.tables import read_table

#: Edits allowed for each character of an item.
EDIT_RATE = 0.05
#: Shorter items must occur unchanged and between word borders; single words would match ordinary text and are ignored.
LEAST_CHARACTERS = 40
#: Signs of scripts without spaces between words: Thai to Burmese, Khmer, kana and Chinese characters.  So many in a row are more than a word.
SPACELESS, LEAST_SPACELESS = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"), 6
#: Items are sent to the tasks in blocks of about so many characters; each block is one pass over the documents.
BLOCK_CHARACTERS = 1_000_000

LEAKS = "doc_id bigint, item_id bigint, edits int, item_characters int, passage string"


def plain(text: str | None) -> str:
    """Lower case with single spaces."""
    return " ".join((text or "").lower().split())


def fewest_edits(item: str, text: str, most: int) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where that part ends; ``most + 1`` if it is larger."""
    top, full = 1 << len(item) - 1, (1 << len(item)) - 1
    signs: dict[str, int] = defaultdict(int)
    for i, sign in enumerate(item):
        signs[sign] |= 1 << i
    up, down, score, best, at = full, 0, len(item), most + 1, 0
    for i, sign in enumerate(text, start=1):
        same = signs.get(sign, 0)
        across = (((same & up) + up) ^ up) | same
        rises, falls = down | ~(across | up) & full, up & across
        score += (rises & top > 0) - (falls & top > 0)
        if score < best:
            best, at = score, i
        rises, falls, same = rises << 1, falls << 1, same | down
        up, down = (falls | ~(same | rises)) & full, rises & same
    return best, at


class ItemFinder:
    """Finds some items in texts; built once in each task."""

    def __init__(self, items: list[tuple[int, str]]):
        import ahocorasick

        self._items, places = items, defaultdict(list)
        for n, (_, item) in enumerate(items):
            pieces = self.edits(item) + 1
            bounds = [len(item) * i // pieces for i in range(pieces + 1)]
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                places[item[start:end]].append((n, end))
        self._pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self._pieces.add_word(piece, found)
        self._pieces.make_automaton()

    @staticmethod
    def edits(item: str) -> int:
        return int(len(item) * EDIT_RATE) if len(item) >= LEAST_CHARACTERS else 0

    @staticmethod
    def stands_alone(text: str, start: int, end: int) -> bool:
        """Whether no word of ``text`` goes on beyond either end of the passage."""
        return not any(
            0 < at < len(text) and text[at - 1 : at + 1].isalnum() and not SPACELESS.search(text, at - 1, at + 1) for at in (start, end)
        )

    def find(self, text: str | None) -> dict[int, tuple[int, int, str]]:
        """For each item in the text: fewest edits, the item's length, and the passage (about, if edited)."""
        text = plain(text)
        starts = defaultdict(set)
        for at, found in self._pieces.iter(text):
            for n, end in found:
                starts[n].add(at + 1 - end)
        out = {}
        for n, begins in starts.items():
            name, item = self._items[n]
            if len(item) < LEAST_CHARACTERS:
                if any(self.stands_alone(text, b, b + len(item)) for b in begins):
                    out[name] = min(out.get(name, (len(item) + 1,)), (0, len(item), item))
                continue
            most = self.edits(item)
            at = text.find(item)
            best = (0, at + len(item)) if at >= 0 else (most + 1, 0)
            window: list[int] = []
            for begin in [*sorted(begins), None] if best[0] else []:
                # Places closer to each other than the item is long are searched as one.
                if window and (begin is None or begin > window[1] + len(item)):
                    low = max(0, window[0] - most)
                    edits, end = fewest_edits(item, text[low : window[1] + len(item) + most], most)
                    best = min(best, (edits, low + end))
                    window = []
                if begin is not None:
                    window = [window[0] if window else begin, begin]
            if best[0] <= most:
                known = out.get(name)
                passage = text[max(0, best[1] - len(item)) : best[1]]
                out[name] = min(known or (len(item) + 1,), (best[0], len(item), passage))
        return out


def _is_searched(item: str) -> bool:
    """Whether an item is more than a single short word."""
    return len(item) >= LEAST_CHARACTERS or " " in item or len(SPACELESS.findall(item)) >= LEAST_SPACELESS


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The benchmark's distinct items in blocks of bounded size; short single words are left out."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna(subset=["text"]).distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).head()[0] or 0) // BLOCK_CHARACTERS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = [(r["item_id"], plain(r["text"])) for r in rows]
        if found := [x for x in found if _is_searched(x[1])]:
            yield found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and the benchmark items they contain: ``doc_id, item_id, edits, item_characters, passage``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Texts are compared in lower case with
    single spaces.  An item counts as contained if some passage differs from it by
    at most 5% of its characters; ``edits`` is the least such difference.  Items of
    fewer than 40 characters must occur unchanged, as whole words; single words among
    them are ignored, but not six or more characters of a script without spaces.  Items
    without an id are searched for as well and share one row, with a null ``item_id``.
    Null and empty texts contain nothing; repeated rows are reported once each.
    """
    out = docs.sparkSession.createDataFrame([], LEAKS)
    for items in item_blocks(benchmark):

        def run(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(items)
            for batch in batches:
                rows = [
                    (doc_id, item_id, *found)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
                    for item_id, found in finder.find(text.as_py()).items()
                ]
                names = [c.split()[0] for c in LEAKS.split(", ")]
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string()]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        out = out.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, LEAKS))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns; see ``find_leaks``."""
    for items in item_blocks(benchmark):

        def run(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(items)
            for batch in batches:
                yield batch.filter(pa.array([not finder.find(text.as_py()) for text in batch["text"]], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents that contain items of its benchmark."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
