"""Group spelling variants: words one edit apart, each led to its much more frequent neighbour.

One edit leaves one half of a word as it is.  So words are dealt by either half, and
only the rest is compared, in sorted lists.  A list is searched for all of its words at
once, letter by letter: words with a common beginning share one row of the edit matrix,
of which only the band around the diagonal is kept.  Once the row of a beginning has no
value below two edits, the whole range of words behind it is skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.shared import stored

#: Lists longer than this are dealt again by smaller parts of the words.
LONG_LIST = 200_000
#: Letters of words searched at once, and distinct words counted before they are handed on.
AT_ONCE, COUNTED = 1_000_000, 2_000_000

#: Latin-1 letters with A-Z as a-z; all else separates words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF in Latin-1, with only A-Z as a-z."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split(b" ") if text else []


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` for all words of ``docs.text``; see ``words_of``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            counts.pop(b"", None)
            return pa.record_batch({"word": [w.decode("latin-1") for w in counts], "n": pa.array(counts.values(), pa.int64())},
                                   pa.schema([("word", pa.string()), ("n", pa.int64())]))

        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text.as_py()))
            if len(counts) > COUNTED:
                yield rows()
                counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _bounds(part: Column) -> Column:
    """How many letters of a word of ``size`` letters lie before ``part`` of ``parts``."""
    return F.floor(F.col("size") * part / F.col("parts")).cast("int")


def _dealt(rows: DataFrame) -> DataFrame:
    """Add ``key``, the letters outside a part of the word, and ``rest``, that part."""
    before, after = _bounds(F.col("part")), F.col("size") - _bounds(F.col("part") + 1)
    length = F.length("word")
    key = F.concat_ws(
        " ", "size", "parts", "part", F.substring("word", F.lit(1), before), F.substring("word", length - after + 1, after)
    )
    return rows.withColumn("key", key).withColumn("rest", F.substring("word", before + 1, length - before - after))


def _lists(words: DataFrame, longest: int) -> DataFrame:
    """Words in lists (``key``) such that any two that are one edit apart meet in one of them.

    A word of ``size`` letters meets all of that size or one more.  Lists that are too long
    are dealt again, by halves of the part in which their words differ.
    """
    size = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    part = F.explode(F.array(F.lit(0), F.lit(1))).alias("part")
    rows = words.select("word", "n", size).select("*", F.lit(2).alias("parts"), part)
    done = None
    while True:
        rows = _dealt(rows)
        long = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("size") / F.col("parts")).alias("letters"))
        long = stored(long.where((F.col("n") > longest) & (F.col("letters") > 1)).select("key"), "long-lists")
        if long.isEmpty():
            return rows if done is None else done.union(rows)
        short = rows.join(long, "key", "left_anti").select(rows.columns)
        done = short if done is None else done.union(short)
        again = rows.join(long, "key", "left_semi").select("word", "n", "size", F.col("parts") * 2, "part")
        half = F.explode(F.array(F.col("part") * 2, F.col("part") * 2 + 1)).alias("part")
        rows = again.toDF("word", "n", "size", "parts", "part").select("word", "n", "size", "parts", half)


def one_edit_apart(group: np.ndarray, letters: np.ndarray, size: np.ndarray, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in one group whose strings differ by one edit; only those that ``asks`` marks are the first of a pair.

    The rows are sorted by group, then by their ``letters`` (code points, 0 after the end).
    """
    n, width = letters.shape
    letters = np.pad(letters, ((0, 0), (1, 2)))  # letter i of a string is in column i + 1
    # Rows with a common beginning form a node; all of a group are its root.
    start = np.append(True, group[1:] != group[:-1])
    node = np.cumsum(start) - 1
    ask = np.flatnonzero(asks)
    # For each state: a row that asks, a node, and the edits up to the letters before, at and after the diagonal.
    state = (ask, node[ask], *(np.full(len(ask), x, np.int8) for x in (2, 0, 1)))
    found = [_ended(state, np.flatnonzero(start), node, size, 0)]
    for depth in range(width):
        column = letters[:, depth + 1]
        here = size > depth
        start = (start | np.append(True, column[1:] != column[:-1])) & here
        first = np.flatnonzero(start)
        if not len(first) or not len(state[0]):
            break
        # Children of a node are neighbours, in the order of their parents.
        parent = node[first]
        from_, until = np.searchsorted(parent, state[1]), np.searchsorted(parent, state[1], "right")
        times = until - from_
        child = np.repeat(from_ - (np.cumsum(times) - times), times) + np.arange(times.sum())
        row, low, middle, high = (np.repeat(state[i], times) for i in (0, 2, 3, 4))
        letter = column[first[child]]
        a = np.minimum(low + (letter != letters[row, depth]), middle + 1)
        b = np.minimum(np.minimum(middle + (letter != letters[row, depth + 1]), high + 1), a + 1)
        c = np.minimum(high + (letter != letters[row, depth + 2]), b + 1)
        near = np.minimum(np.minimum(a, b), c) < 2
        state = tuple(x[near] for x in (row, child, a, b, c))
        node = np.where(here, np.cumsum(start) - 1, -1)
        found.append(_ended(state, first, node, size, depth + 1))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _ended(state: tuple, first: np.ndarray, node: np.ndarray, size: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """States at the end of both strings, with one edit: the row that asks and each row that ends there."""
    row, at, *edits = state
    ends = np.flatnonzero(size == depth)
    nodes = node[ends]
    from_, until = np.searchsorted(nodes, at), np.searchsorted(nodes, at, "right")
    off = size[row] - depth
    value = np.select([off == -1, off == 0, off == 1], edits, 2)
    times = np.where(value == 1, until - from_, 0)
    other = ends[np.repeat(from_ - (np.cumsum(times) - times), times) + np.arange(times.sum())]
    return np.repeat(row, times), other


def near_words(words: DataFrame, longest: int = LONG_LIST) -> DataFrame:
    """``word, near, near_n`` for all words (``word, n``; each once, two letters or more) that are one edit apart, both ways."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(map(len, held)):
            return
        rows = pa.Table.from_batches(held)
        size = rows["size"].to_numpy()
        codes = rows["key"].combine_chunks().dictionary_encode().indices.to_numpy()
        # Lists of words of one size are searched together, up to a number of letters.
        starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        letters = np.cumsum(size.astype(np.int64) + 1)[np.append(starts[1:], len(size)) - 1]
        block = np.cumsum(np.append(False, (size[starts][1:] != size[starts][:-1]) | (np.diff(letters // AT_ONCE) > 0)))
        for b in range(block[-1] + 1):
            lists = np.flatnonzero(block == b)
            low, high = starts[lists[0]], starts[lists[-1] + 1] if lists[-1] + 1 < len(starts) else len(size)
            part = rows.slice(low, high - low)
            rest = np.array(part["rest"].to_pylist(), "U")
            signs = rest.view(np.uint32).reshape(len(rest), -1)
            long = part["length"].to_numpy() > part["size"].to_numpy()
            i, j = one_edit_apart(codes[low:high], signs, np.char.str_len(rest), ~long)
            i, j = np.append(i, j[long[j]]), np.append(j, i[long[j]])  # longer words do not ask
            yield pa.RecordBatch.from_arrays(
                [part["word"].take(i).combine_chunks(), part["word"].take(j).combine_chunks(), part["n"].take(j).combine_chunks()],
                ["word", "near", "near_n"],
            )

    lists = _lists(words, longest).select("key", "rest", "word", "n", F.col("size").cast("int"), F.length("word").alias("length"))
    sorted_lists = lists.repartition("key").sortWithinPartitions("key", "rest")
    return sorted_lists.mapInArrow(run, "word string, near string, near_n bigint").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms (``word, form``) lead to; the way is halved in each round."""
    state = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(state.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        state = ahead.drop("next")
        if ahead.where("next is not null").isEmpty():
            return state


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, times: float = 2, longest: int = LONG_LIST) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of enough letters and occurrences.

    ``docs`` needs ``text``; other columns are ignored.  Words are runs of Latin-1 letters,
    A-Z as a-z; null texts have none, and repeated rows count each time.  ``n`` counts a
    word, ``n_near`` the words one inserted, deleted or replaced letter away.  ``form`` is the
    most frequent of these (of equals the first in code-point order), with ``form_n``
    occurrences, if it is at least ``times`` as frequent as the word, else null.  ``root`` is
    where the forms lead to: the usual spelling of a group of variants.
    """
    words = count_words(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    words = stored(words, "vocabulary")
    best = F.struct((-F.col("near_n")).alias("order"), "near")
    near = near_words(words, longest).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(best).alias("best"))
    fits = -F.col("best.order") >= times * F.col("n")
    forms = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(fits, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(fits, -F.col("best.order")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
