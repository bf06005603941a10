import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from gustline.llm import decontamination, language_model, quality
from gustline.llm.components import components
from gustline.llm.mixing import SOURCE_TARGETS_SQL, apportion, mix_documents, mix_sources
from gustline.llm.similar_texts import similar_texts
from tests.llm.conftest import prose


def edited(text: str, seed: int, edits: int) -> str:
    words, pick = text.split(), random.Random(seed)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"edit{pick.random()}"
    return " ".join(words)


def similar_by_force(texts: dict[int, str]) -> tuple[dict[int, int], dict[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links, root = Counter(), {i: i for i in texts}
    for i, a in sets.items():
        for j, b in sets.items():
            if i != j and (len(a & b) >= 0.8 * len(a | b) if a | b else True):
                links[i] += 1
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root, links


def test_similar_texts_equal_brute_force(spark):
    base = [prose(seed, 120) for seed in range(6)]
    texts = [None, "", "a b", "a b", "A  b", *base, base[0], *(edited(base[1], s, 1 + s % 4) for s in range(60))]
    texts += [edited(base[2], s, 2) for s in range(5)] + [prose(50, 30) + " " + base[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    root, links = similar_by_force(dict(enumerate(texts)))
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(docs).collect()}
    assert got == {i: (root[i], links[i]) for i in root}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("gustline.llm.similar_texts.BLOCK_TEXTS", 7)
    texts = [edited(prose(9, 150), s, 1) for s in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    root, links = similar_by_force(dict(enumerate(texts)))
    assert {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(docs).collect()} == {i: (root[i], links[i]) for i in root}


def test_near_copies_do_not_hide_less_similar_pairs(spark):
    texts = [f"{prose(9, 404)} w{i}" for i in range(450)]
    for seed in range(1000, 1800):  # 40 shingles, and the same with 10 more
        text = prose(seed, 54)
        texts += [" ".join(text.split()[:44]), text]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(docs).collect()}
    assert got == {i: (0, 449) if i < 450 else (i - i % 2, 1) for i in range(len(texts))}


def test_components(spark):
    pick = random.Random(4)
    pairs = [(i, i + 1) for i in range(30)] + [(pick.randint(100, 160), pick.randint(100, 160)) for _ in range(40)] + [(7, None)]
    root = {n: n for p in pairs for n in p if n is not None}
    for a, b in [p for p in pairs if None not in p] * 2:
        low, high = sorted((root[a], root[b]))
        root = {k: low if r == high else r for k, r in root.items()}
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert got == {n: r for n, r in root.items() if n in got} and set(root) - set(got) <= {n for n, _ in pairs}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def distance(item: str, text: str) -> int:
    """Edit distance to the best part of a text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        below = [i]
        for j, y in enumerate(text, 1):
            below.append(min(below[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = below
    return min(row)


def test_leaks_equal_brute_force(spark):
    items = [(i, prose(200 + i, 14)) for i in range(5)] + [(5, None), (6, "short"), (None, prose(300, 14))]
    pick, texts = random.Random(2), [None, "", prose(1, 30)]
    for _ in range(40):
        passage = list(pick.choice(items[:5])[1])
        for _ in range(pick.randint(0, 6)):
            passage[pick.randrange(len(passage))] = pick.choice(["", "x", "Q", "zz"])
        texts.append(f"{prose(pick.randint(400, 420), 12)}\n{''.join(passage)}  {prose(3, 8)}")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, items int")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = {}
    for i, text in enumerate(texts):
        for name, item in items[:5]:
            item = decontamination.plain(item)
            if (edits := distance(item, decontamination.plain(text))) <= int(len(item) * decontamination.EDIT_RATE):
                want[i, name] = edits
    assert len(want) > 10
    assert {(r.doc_id, r.item_id): r.edits for r in decontamination.find_leaks(docs, benchmark).collect()} == want
    kept = decontamination.without_leaks(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {i for i, _ in want}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_leak_as_whole_words(spark):
    texts = ["Q: Who  wrote it?", "who wrote it", "so who wrote items?", "xwho wrote it", "who wrote at", "it", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "Who wrote it"), (2, "it"), (3, "wrote it?")], "item_id bigint, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(0, 1, 0), (0, 3, 0), (1, 1, 0)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {2, 3, 4, 5, 6}


def test_items_without_spaces_or_ids_leak(spark):
    # Invented questions; the second is the last syllables of a longer Thai sentence.
    texts = ["前文。世界上最高的山峰是哪一座山？後文", "ประเทศไทยมีกี่จังหวัด", "最高的", "who was it that wrote it", "世界"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = [(1, "世界上最高的山峰是哪一座山"), (2, "มีกี่จังหวัด"), (3, "世界"), (None, "that wrote it"), (None, "who was it"), (None, None)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 2), (3, None)]
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {2, 4}


def test_quality_on_held_out_documents(spark, medium):
    scores = quality.score_document_quality(spark, medium).where("held_out")
    labels = spark.read.parquet(f"{medium}/labels.parquet").where("quality is not null")
    right = scores.join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).head()[0]
    assert right > 0.95


def test_language_model_beats_word_counts(spark, small):
    rows = language_model.score_documents(spark, small).where("held_out").agg(F.sum("score"), F.sum("base_score")).head()
    assert rows[0] > rows[1] * 0.97


def test_chances_of_all_short_texts_sum_to_one():
    """The forward recursion over every sequence of two classes and an end leaves no mass out or over."""
    import numpy as np

    random_ = np.random.default_rng(1)
    kinds = 4
    first, step = random_.dirichlet(np.ones(3)), random_.dirichlet(np.ones(3), 3)
    hmm = language_model.Hmm(first, step, random_.dirichlet(np.ones(kinds), 3).T)
    every = [np.array([a, b, c], np.uint16) for a in range(kinds) for b in range(kinds) for c in range(kinds)]
    assert sum(10 ** language_model.log_likelihoods(hmm, every)) == pytest.approx(1)


def test_word_counts_alone_equal_brute_force(spark, odd_rows):
    odd_rows = odd_rows.where("doc_id < 8")  # the others hold letters and signs of many kinds
    held_out = F.col("doc_id").isin(5, 7)
    model = language_model.train(odd_rows.where(~held_out))
    ends = -1

    def tokens(row):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower()), ends]

    known = Counter(t for row in odd_rows.where(~held_out).collect() for t in tokens(row))
    rows = {row.doc_id: tokens(row) for row in odd_rows.collect()}
    for r in language_model.score_texts(odd_rows, model).collect():
        words = rows[r.doc_id]
        score = sum(math.log10((known[w] + 0.1) / (known.total() + 0.1 * (len(known) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in known for w in words), known.total())
        assert r.base_score == pytest.approx(score)


def test_one_long_text_among_short_ones_takes_little_memory():
    import numpy as np

    random_ = np.random.default_rng(1)
    states, classes = language_model.STATES, language_model.CLASSES + 1
    hmm = language_model.Hmm(*(random_.dirichlet(np.ones(states), n).squeeze() for n in (1, states)), random_.dirichlet(np.ones(classes), states).T)
    short = [random_.integers(0, classes, n).astype(np.uint16) for n in random_.integers(1, 40, 9_999)]
    want = language_model.log_likelihoods(hmm, short)
    long = random_.integers(0, classes, 100_000).astype(np.uint16)
    tracemalloc.start()
    got = language_model.log_likelihoods(hmm, [*short, long])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got[:-1] == pytest.approx(want) and got[-1] < -100_000 and peak < 200e6


def test_rare_words_are_counted_like_frequent_ones(spark, small, monkeypatch):
    want = {r.doc_id: r for r in language_model.score_documents(spark, small).collect()}
    monkeypatch.setattr(language_model, "FREQUENT", 300)
    for r in language_model.score_documents(spark, small).collect():
        assert (r.n_tokens, r.n_known) == (want[r.doc_id].n_tokens, want[r.doc_id].n_known)
        assert (r.base_score, r.score) == pytest.approx((want[r.doc_id].base_score, want[r.doc_id].score), rel=1e-5)


def test_highest_quotients(spark):
    shares = {"a": 53, "b": 24, "c": 23, "d": 0}
    want, won = Counter(), []
    for _ in range(17):
        best = max("abc", key=lambda k: (shares[k] / (2 * want[k] + 1), -ord(k)))
        want[best] += 1
        won.append(best)
    parts = spark.createDataFrame([(k, float(v), 17) for k, v in shares.items()], "k string, share double, seats bigint")
    assert {r.k: r.blocks for r in apportion(parts, "k", "share", "seats").collect()} == {k: want[k] for k in "abcd"}


def test_mix_meets_targets(spark, medium):
    mixed = [r.asDict() for r in mix_documents(spark, medium).collect()]
    assert mixed == [r.asDict() for r in mix_documents(spark, medium).collect()] or sorted(
        map(str, mixed)
    ) == sorted(str(r.asDict()) for r in mix_documents(spark, medium).collect())
    db = duckdb.connect()
    db.execute(f"create view documents as from read_parquet('{medium}/documents.parquet')")
    want = sorted((size, target) for _, size, target in db.execute(SOURCE_TARGETS_SQL).fetchall())
    taken, targets = defaultdict(int), {}
    for r in mixed:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source_size"], r["target"]] += r["taken"]
        targets[r["source_size"], r["target"]] = r["target"]
    assert [t for _, t in sorted(targets)] == pytest.approx([t for _, t in want])
    for key, target in targets.items():
        assert taken[key] == pytest.approx(target, rel=0.01)


def test_odd_and_no_documents(spark, odd_rows, no_rows):
    sizes = {r.doc_id: (r.size, r.taken) for r in mix_sources(odd_rows).collect()}
    assert sizes[0] == sizes[1] == sizes[2] == (0, 0) and sizes[7][0] == 60_000
    assert mix_sources(no_rows).count() == 0
    classes = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(odd_rows).collect()}
    assert classes[0] == (0, 2) and classes[5][0] == classes[6][0] == 4 and classes[3] == (3, 0)
    assert similar_texts(no_rows).count() == 0
    labels = spark.createDataFrame([(3, 1), (4, 0), (5, None)], "doc_id bigint, quality int")
    scored = quality.score_quality(odd_rows, quality.fit_quality(odd_rows, labels), "size").collect()
    assert len(scored) == 11 and all(0 <= r["size"] <= 1 for r in scored)
    assert quality.score_quality(no_rows, quality.fit_quality(no_rows, labels)).count() == 0
    texts = language_model.score_texts(odd_rows, language_model.train(odd_rows, rounds=1)).collect()
    assert len(texts) == 11 and all(r.score < 0 for r in texts) and {r.n_tokens for r in texts if r.doc_id < 3} == {1}
    assert language_model.score_texts(no_rows, language_model.train(no_rows)).count() == 0
    assert language_model.score_texts(odd_rows, language_model.train(no_rows)).count() == 11
    assert decontamination.find_leaks(odd_rows, odd_rows.select(F.col("doc_id").alias("item_id"), "text")).count() >= 5
