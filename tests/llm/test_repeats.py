import random

import numpy as np
import pytest

from gustline.llm import repeats
from gustline.llm.repeats import LAST, find_repeats, remove_repeats, scan_intervals, suffix_array


def without_repeats(rows, least):
    """What has to be left, from a table of all windows."""
    first = {}
    texts = [(LAST if doc is None else doc, (text or "").encode()) for doc, text in rows]
    for doc, data in texts:
        for i in range(len(data) - least + 1):
            window = data[i : i + least]
            first[window] = min(first.get(window, doc), doc)
    out = []
    for doc, data in texts:
        gone = bytearray(len(data))
        for i in range(len(data) - least + 1):
            if first[data[i : i + least]] < doc:
                gone[i : i + least] = b"\1" * least
        spans = sum(g > before for before, g in zip(b"\0" + gone, gone))
        kept = bytes(x for x, g in zip(data, gone, strict=True) if not g)
        out.append((None if doc == LAST else doc, len(data), sum(gone), spans, kept))
    return sorted(out, key=str)


def removed(docs, **options):
    return sorted(((*r[:4], bytes(r.kept)) for r in remove_repeats(docs, **options).collect()), key=str)


@pytest.fixture(scope="module")
def passages():
    """Made-up texts that share parts of a few passages, with runs of one letter, repeated ids and rows, and missing ids."""
    pick = random.Random(4)

    def prose(words):
        return " ".join(pick.choice(["alpha", "bet", "gam", "della", "é", "zeta", "eta", "theta"]) for _ in range(words))

    shared, rows = [prose(60) for _ in range(6)], []
    for i in range(200):
        text = prose(pick.randint(0, 20))
        for _ in range(pick.randint(0, 3)):
            passage = pick.choice(shared)
            at = pick.randint(0, len(passage))
            text += passage[at : at + pick.randint(30, 300)] + prose(pick.randint(0, 10))
        rows.append((i, text))
    odd = ["a" * 500, "b" + "a" * 300, "a" * 49, None, ""]
    rows += [(200 + i, text) for i, text in enumerate(odd)]
    return [*rows, (300, shared[0]), (301, shared[0]), (301, shared[1]), (301, shared[1]), (None, shared[2] + "x"), (None, shared[2])]


@pytest.mark.parametrize(("parts", "least", "common"), [(1, 50, 100_000), (5, 50, 100_000), (5, 50, 3), (3, 31, 100_000)])
def test_removed_bytes_are_those_of_all_windows(spark, passages, parts, least, common):
    docs = spark.createDataFrame(passages, "doc_id bigint, text string").repartition(parts)
    assert removed(docs, least=least, common=common) == without_repeats(passages, least)


def test_odd_rows(odd_rows, no_rows):
    rows = [(r.doc_id, r.text) for r in odd_rows.collect()]
    assert removed(odd_rows) == without_repeats(rows, 50)
    assert removed(no_rows) == []


def test_repeats_lead_to_the_earliest_document(spark):
    passage = "one passage that three of these four made-up documents have in common"
    rows = [(7, "x" + passage), (3, "y" + passage + "z"), (5, passage), (4, "something else of more than fifty bytes, all by itself")]
    found = find_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in found} == {5, 7}
    assert {r.earlier_id for r in found if r.doc_id == 5} == {3}
    assert {r.earlier_id for r in found if r.doc_id == 7} <= {3, 5}
    assert min(r.start for r in found if r.doc_id == 7) == 1
    assert max(r.start + r.length for r in found if r.doc_id == 5) == len(passage)


def test_intervals_hold_all_occurrences_and_skip_what_a_longer_repeat_covers():
    texts = ["xabcde", "xabcdf", "yabcd", "zabq"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    start = np.concatenate([np.arange(e - len(t), e) for t, e in zip(texts, ends)])
    end = np.repeat(ends, [len(t) for t in texts])
    order, common = suffix_array(data, start, end)
    suffixes = [data[a:b].tobytes() for a, b in zip(start, end)]
    assert [suffixes[i] for i in order] == sorted(suffixes)
    doc = np.repeat(np.arange(4), [len(t) for t in texts])
    offset = start - np.repeat(ends - [len(t) for t in texts], [len(t) for t in texts])
    left = [int(data[start[i] - 1]) if offset[i] else -1 for i in order]
    found = scan_intervals(common.tolist(), doc[order].tolist(), left, 2)
    # "xabcd", "abcd" and "ab" follow different letters; "bcd" and "b" always follow an a, and "cd" a b.
    assert {(int(doc[order[s]]), int(offset[order[s]]), n) for s, n, _ in found} == {(1, 0, 5), (1, 1, 4), (2, 1, 4), (3, 1, 2)}


def test_stretches_compared_in_small_blocks_give_the_same_repeats(monkeypatch):
    random = np.random.default_rng(3)
    common = random.integers(97, 123, (30, 60)).astype(np.uint8)
    bodies = [np.append(common[i], random.integers(97, 123, 8).astype(np.uint8)) for i in np.repeat(np.arange(30), 4)]
    data, size = np.concatenate(bodies), np.full(120, 68)
    names, doc = np.repeat(np.arange(30), 4).astype(np.uint64), np.tile(np.arange(4), 30)

    def found():
        return {tuple(map(int, row)) for part in repeats._repeats_in(data, size, names, doc, 50) for row in zip(*part, strict=True)}

    whole = found()
    monkeypatch.setattr(repeats, "SUFFIXES", 100)
    assert found() == whole and {s for s, *_ in whole} == {i for i in range(120) if i % 4}
