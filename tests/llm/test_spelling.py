import random
from collections import Counter

import pytest

from gustline.llm.spelling import near_words, spelling_variants, words_of


def apart(a: str, b: str) -> bool:
    """Whether one edit turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] + a[i + (len(a) == len(b)) :] == b[:i] + b[i + 1 :] for i in range(len(b)))


def variants(texts, letters=5, count=3):
    counts = Counter(w.decode("latin-1") for t in texts for w in words_of(t) if w)
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= count}
    near = {w: [v for v in words if apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v is not None and words[v] >= 2 * words[w] else None for w, v in best.items()}
    out = []
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return sorted(out)


@pytest.fixture(scope="module")
def typed():
    """Made-up words with typing errors of up to two letters, some very long or of one letter throughout."""
    pick, texts = random.Random(2), []
    stems = ["".join(pick.choice("abcé") for _ in range(pick.randint(4, 9))) for _ in range(40)] + ["z" * 9, "q" * 3000, "ÀÉÎ×÷ÿ"]
    for _ in range(400):
        words = []
        for _ in range(pick.randint(0, 60)):
            word = stems[int(len(stems) * pick.random() ** 2)]
            for _ in range(pick.choice([0, 0, 0, 1, 2])):
                at = pick.randrange(len(word) + 1)
                word = word[:at] + pick.choice(["", "a", "B", "é"]) + word[at + pick.randint(0, 1) :]
            words.append(word)
        texts.append(pick.choice([" ", "-", "\n", "1"]).join(words))
    return [*texts, None, "", "İıſẞ K"]


@pytest.mark.parametrize("longest", [200_000, 10])
def test_variants_are_those_of_all_pairs(spark, typed, longest):
    docs = spark.createDataFrame([(t, 1, 2) for t in typed], "text string, n int, word int").repartition(4)
    got = sorted(map(tuple, spelling_variants(docs, longest=longest).collect()))
    want = variants(typed)
    assert got == want
    assert sum(w[1] is not None for w in want) > 20 and any(w[2] not in (w[0], w[1]) for w in want)


def test_odd_rows(odd_rows, no_rows):
    assert sorted(map(tuple, spelling_variants(odd_rows).collect())) == variants([r.text for r in odd_rows.collect()])
    assert spelling_variants(no_rows).count() == 0


def test_short_words_and_ends(spark):
    words = ["ab", "ba", "abc", "bc", "aab", "aaab", "aaaab", "xaaaab"]
    got = near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint")).collect()
    assert sorted((r.word, r.near, r.near_n) for r in got) == sorted(
        (a, b, words.index(b)) for a in words for b in words if apart(a, b)
    )
