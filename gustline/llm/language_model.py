"""Score texts with a hidden Markov model trained on all documents.

Hidden states follow each other from word to word and emit word classes; a class
is shared by the words with the same ending, and emits a word by its smoothed count.
Baum-Welch rounds gather the expected counts of states, steps and classes over all
partitions.  The exact probability of a whole text comes from the forward recursion,
scaled at each word.

Word counts may be too many for one machine.  Only a bounded number of frequent
words is sent to the tasks; counts of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.shared import stored
from gustline.llm.words import Texts, Words, find_words, mixed, slices
from gustline.sources.tables import read_table

STATES = 8
#: Classes of words; one more stands for the end of a text.
CLASSES = 2048
END = CLASSES
#: Frequent words sent to all tasks (16 MB).
FREQUENT = 1_000_000
#: Training cuts texts into pieces of so many words; scoring does not.
PIECE = 256
#: The first rounds use so many pieces of all texts, only to find starting values for the rounds over all.
START_PIECES, START_ROUNDS = 4096, 15
#: Texts are scored side by side in tables of at most so many words, or one by one if longer.
TABLE = 16_000_000
SMOOTH = 0.1


@dataclass
class Hmm:
    """Probabilities: ``first`` state, ``step`` from state to state, ``emit`` (class by state)."""

    first: np.ndarray
    step: np.ndarray
    emit: np.ndarray


@dataclass
class LanguageModel:
    """``counts``: word, n.  ``tokens``, ``words``: all and distinct training tokens, ends included."""

    hmm: Hmm
    counts: DataFrame
    tokens: int
    words: int
    end_count: int
    class_totals: np.ndarray


def word_classes(texts: Texts, words: Words) -> np.ndarray:
    """The class of each word, from its last three bytes (A-Z as a-z)."""
    ending = np.zeros(len(words.starts), np.uint64)
    for back in range(1, 4):
        at = words.ends - back
        byte = texts.data[at]
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        ending = ending * np.uint64(256) + np.where(at >= words.starts, byte, 0).astype(np.uint64)
    return (mixed(ending) % np.uint64(CLASSES)).astype(np.uint16)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``class`` and ``n`` for every distinct word of ``docs.text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def summed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            word, kind, n = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(word)
            starts = np.flatnonzero(np.append(True, np.diff(word[order]) != 0))
            return word[order][starts], kind[order][starts], np.add.reduceat(n[order], starts)

        def rows() -> pa.RecordBatch:
            word, kind, n = summed()
            return pa.record_batch({"word": word.view(np.int64), "class": kind.astype(np.int32), "n": n})

        for batch in batches:
            for texts in slices(batch["text"]):
                words = find_words(texts)
                if len(words.hashes):
                    distinct, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                    held.append((distinct, word_classes(texts, words)[first], n))
                if sum(len(x[0]) for x in held) > 4_000_000:
                    held = [summed()]
                    if len(held[0][0]) > 2_000_000:
                        yield rows()
                        held = []
        if held:
            yield rows()

    found = docs.select("text").mapInArrow(run, "word bigint, class int, n bigint")
    return found.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


def _sequences(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``classes`` of each text's words with its end, as 16-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for texts in slices(batch["text"]):
                words = find_words(texts)
                kinds = np.insert(word_classes(texts, words), words.of_text[1:], END)
                bounds = words.of_text + np.arange(len(texts) + 1)
                out += [kinds[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "classes": pa.array(out, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, classes binary")


def _side_by_side(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as columns, longest first, and how many there are at each step."""
    sequences = sorted(sequences, key=len, reverse=True)
    length = np.array([len(s) for s in sequences])
    table = np.zeros((length[0], len(sequences)), np.uint16)
    for i, s in enumerate(sequences):
        table[: len(s), i] = s
    return table, np.searchsorted(-length, -np.arange(length[0]), "left")


def expected_counts(hmm: Hmm, pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One Baum-Welch pass: expected counts of first states, of steps and of classes by state, and the log10 probability."""
    table, active = _side_by_side(pieces)
    steps, n = table.shape
    ahead = np.zeros((steps, n, STATES), np.float32)
    scale = np.ones((steps, n, 1), np.float32)
    step, emit = hmm.step.astype(np.float32), hmm.emit.astype(np.float32)
    seen = emit[table]
    for t in range(steps):
        m = active[t]
        now = (ahead[t - 1, :m] @ step if t else hmm.first.astype(np.float32)) * seen[t, :m]
        scale[t, :m] = now.sum(axis=1, keepdims=True)
        ahead[t, :m] = now / scale[t, :m]
    back = np.ones((n, STATES), np.float32)
    moves = np.zeros((STATES, STATES))
    for t in range(steps - 1, 0, -1):
        m = active[t]
        coming = seen[t, :m] * back[:m] / scale[t, :m]
        moves += ahead[t - 1, :m].T @ coming
        back[:m] = coming @ step.T
        ahead[t - 1, :m] *= back[:m]
    of_state = np.stack(
        [np.bincount(table.ravel(), weights=ahead[:, :, k].ravel(), minlength=CLASSES + 1) for k in range(STATES)], axis=1
    )
    return ahead[0].sum(axis=0), moves * hmm.step, of_state, np.log10(scale, dtype=np.float64).sum()


def refit(first: np.ndarray, moves: np.ndarray, of_state: np.ndarray) -> Hmm:
    """The model for expected counts, each smoothed towards what all states share."""
    overall = (of_state.sum(axis=1, keepdims=True) + SMOOTH) / (of_state.sum() + SMOOTH * (CLASSES + 1))
    emit = of_state + 10 * overall
    moves, first = moves + SMOOTH, first + SMOOTH
    return Hmm(first / first.sum(), moves / moves.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _cut(classes: list[bytes]) -> list[np.ndarray]:
    rows = (np.frombuffer(c, np.uint16) for c in classes)
    return [r[i : i + PIECE] for r in rows for i in range(0, len(r), PIECE)]


def _some_pieces(sequences: DataFrame) -> list[np.ndarray]:
    """At most ``START_PIECES`` pieces, chosen by a hash from the pieces of all texts."""
    size = 2 * PIECE  # a class takes two bytes
    starts = F.sequence(F.lit(1), F.octet_length("classes"), F.lit(size))
    pieces = F.transform(starts, lambda at: F.substring("classes", at, F.lit(size)))
    rows = sequences.select("doc_id", F.posexplode(pieces).alias("nth", "piece"))
    chosen = rows.orderBy(F.xxhash64("doc_id", "nth"), "doc_id", "nth", "piece").limit(START_PIECES)
    return _cut([r["piece"] for r in chosen.select("piece").collect()])


#: Numbers that a Baum-Welch pass gathers: expected counts and, last, the log10 probability.
GATHERED = STATES + STATES**2 + STATES * (CLASSES + 1) + 1


def _all_counts(hmm: Hmm, pieces: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(GATHERED)
    pieces = sorted(pieces, key=len)
    for i in range(0, len(pieces), 1024):
        total += np.concatenate([x.ravel() for x in expected_counts(hmm, pieces[i : i + 1024])])
    return total


def _from_counts(total: np.ndarray) -> Hmm:
    first, moves, of_state, _ = np.split(total, [STATES, STATES + STATES**2, GATHERED - 1])
    return refit(first, moves.reshape(STATES, STATES), of_state.reshape(-1, STATES))


def train(docs: DataFrame, gain: float = 0.001, rounds: int = 20) -> LanguageModel:
    """Learn from all texts of ``docs`` (``doc_id``, ``text``; null counts as empty).

    Word counts cover every text, and so does each round of Baum-Welch.  Rounds follow until
    one raises the mean log10 probability of a word by less than ``gain``, at most ``rounds``.
    """
    counts = stored(count_words(docs), "word-counts")
    sequences = stored(_sequences(docs), "word-classes")
    totals = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    texts = sequences.count()
    class_totals = np.full(CLASSES + 1, SMOOTH)
    for r in totals:
        class_totals[r["class"]] += r["n"] + SMOOTH * r["words"]
    class_totals[END] += texts + SMOOTH * (texts > 0)

    random = np.random.default_rng(5)
    noise = np.exp(random.normal(size=(CLASSES + 1, STATES)))
    hmm = refit(np.ones(STATES), np.eye(STATES) * 9 * STATES + 1, class_totals[:, None] * noise)
    pieces = _some_pieces(sequences)
    for _ in range(START_ROUNDS if pieces else 0):
        hmm = _from_counts(_all_counts(hmm, pieces))

    size = counts.agg(F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).head()
    tokens, before = size["n"] + texts, -np.inf
    for _ in range(rounds if texts else 0):
        model = hmm

        def run(batches: Iterator[pa.RecordBatch], model: Hmm = model) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                for i in range(0, len(batch), 1000):
                    total = total + _all_counts(model, _cut(batch["classes"].slice(i, 1000).to_pylist()))
            if isinstance(total, np.ndarray):
                yield pa.record_batch({"cell": np.arange(len(total), dtype=np.int32), "n": total})

        cells = sequences.select("classes").mapInArrow(run, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
        total = np.zeros(GATHERED)
        for r in cells.collect():  # as many rows as the model has numbers
            total[r["cell"]] = r["n"]
        hmm = _from_counts(total)
        if total[-1] - before < gain * tokens:
            break
        before = total[-1]
    return LanguageModel(hmm, counts, tokens, size["words"] + (texts > 0), texts, class_totals)


def _side_by_side_likelihoods(hmm: Hmm, sequences: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each sequence; the longest must come first."""
    table, active = _side_by_side(sequences)
    out, state = np.zeros(len(sequences)), None
    for t in range(len(table)):
        m = active[t]
        state = (state[:m] @ hmm.step if t else hmm.first) * hmm.emit[table[t, :m]]
        scale = state.sum(axis=1)
        out[:m] += np.log10(scale)
        state /= scale[:, None]
    return out


def log_likelihoods(hmm: Hmm, sequences: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each whole sequence of classes by the scaled forward recursion.

    Sequences of similar length are taken together, so a very long one makes no room for the others as long.
    """
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    result, i = np.zeros(len(sequences)), 0
    while i < len(order):
        group = order[i : i + max(1, TABLE // len(sequences[order[i]]))]
        result[group] = _side_by_side_likelihoods(hmm, [sequences[k] for k in group])
        i += len(group)
    return result


def _frequent(counts: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The most frequent words, at most ``FREQUENT``: their least count, sorted hashes and counts."""
    sizes = counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    least, room = 100_001, FREQUENT
    for r in sizes:
        room -= r["count"]
        if room < 0:
            break
        least = r["n"]
    rows = counts.where(F.col("n") >= least).select("word", "n").toArrow()
    word, n = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(word)
    return least, word[order], n[order]


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; a null or empty text is only an end.
    ``n_known`` counts the tokens seen in training, ``train_tokens`` all training
    tokens.  ``base_score`` is the log10 probability under smoothed word counts
    alone, ``score`` that under the hidden Markov model.
    """
    spark = docs.sparkSession
    least, words, counts = _frequent(model.counts)
    hmm, class_log = model.hmm, np.log10(model.class_totals)
    sent = spark.sparkContext.broadcast((words, np.log10(counts + SMOOTH)))
    end_log, end_known = float(np.log10(model.end_count + SMOOTH)), int(model.end_count > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = sent.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            sequences, columns = [], []
            for texts in slices(batch["text"]):
                found = find_words(texts)
                kinds = word_classes(texts, found)
                at = np.minimum(np.searchsorted(known, found.hashes), max(len(known) - 1, 0))
                frequent = known[at] == found.hashes if len(known) else np.zeros(len(at), bool)
                value = np.where(frequent, logs[at], 0.0) if len(known) else np.zeros(len(at))
                sums = [np.concatenate([[0], np.cumsum(x)]) for x in (value, frequent, class_log[kinds], ~frequent)]
                a, b = found.of_text[:-1], found.of_text[1:]
                value, n, shared, rare = (x[b] - x[a] for x in sums)
                columns.append((b - a + 1, n, value - shared, value, rare, found.hashes[~frequent]))
                bounds = found.of_text + np.arange(len(texts) + 1)
                kinds = np.insert(kinds, b, END)
                sequences += [kinds[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
            n_tokens, n_known, inside, value, rare, hashes = (np.concatenate(x) for x in zip(*columns, strict=True))
            yield pa.record_batch(
                {
                    "row": np.arange(row, row + len(batch)),
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "n_known": n_known.astype(np.int64) + end_known,
                    "value": value + end_log,
                    "score": inside + end_log - class_log[END] + log_likelihoods(hmm, sequences),
                    "rare": pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(rare)]), pa.int32()), pa.array(hashes.view(np.int64))
                    ),
                }
            )
            row += len(batch)

    schema = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, value double, score double, rare array<bigint>"
    scored = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema), "text-scores")
    others = model.counts.where(F.col("n") < least).select("word", "n")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(others, "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("value"))
        .select("row", "known", F.col("value").alias("more"))
    )
    more = F.coalesce("more", F.lit(0.0))
    total = float(np.log10(model.tokens + SMOOTH * (model.words + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("value") + more - F.col("n_tokens") * total).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """A tenth of the documents that the model does not learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 10 == 0


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each of the folder's documents under a model of those that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = score_texts(docs, train(docs.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])
