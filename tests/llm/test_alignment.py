import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from gustline.llm.alignment import align_tokens, usual_counterparts

# Invented texts with white space, special strings and signs that the tokenizers cut differently.
TRICKY = [
    "a<|endoftext|> b <s>", "  x\n\n y", "x▁ y", "a  b\r\nc", "\na", " \n", "é😀 ① 😀", "don't 'tis it's\n's", "ﬁ ", "a\x00b",
    "unbelievable misunderstandings, internationalization", "漢字かな交じり文",
]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def expected(texts, spec, model):
    """Groups, links and counts, token by token."""
    first, second = Tokenizer.from_str(spec), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(x for x in range(256) if x not in printable)}
    documents, counts = [], Counter()
    for text in texts:
        a = [(i, bytes(signs[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, second.id_to_piece(i)) for i in second.encode(text)] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode()) for i, p in b]
        if text and not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            a = b = []
        groups, i, j, left, right = [], 0, 0, 0, 0
        while i < len(a):
            now = [], []
            while not now[0] or left != right:
                if left <= right:
                    now[0].append(a[i][0])
                    left, i = left + len(a[i][1]), i + 1
                else:
                    now[1].append(b[j][0])
                    right, j = right + len(b[j][1]), j + 1
            groups.append(now)
        pairs = [(x, y) for g in groups for x in g[0] for y in g[1]]
        counts.update(set(pairs))
        documents.append((len(a), len(b), groups, pairs))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    out = []
    for n_a, n_b, groups, pairs in documents:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        n_best = sum(counts[p] == best[p[0]] for p in pairs)
        out.append((n_a, n_b, len(groups), len(pairs), n_best, sum(counts[p] for p in pairs), digest))
    return out


@pytest.mark.parametrize("frequent", [1_000_000, 20, 0])
def test_alignment_is_that_of_a_walk_along_both_sides(spark, odd_rows, tokenizer_spec, model, frequent):
    spec = tokenizer_spec("byte_bpe_50k.json")
    tricky = spark.createDataFrame([(100 + i, t) for i, t in enumerate(TRICKY)], "doc_id bigint, text string")
    docs = odd_rows.unionByName(tricky, allowMissingColumns=True)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    aligned = align_tokens(docs, spec, model)
    got = aligned.join(usual_counterparts(aligned, frequent), "row").collect()
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    want = [(i, *x) for (i, _), x in zip(rows, expected([t or "" for _, t in rows], spec, model), strict=True)]
    assert sorted((r.doc_id, *(r[c] for c in columns)) for r in got) == sorted(want)
    assert sum(w[1] == 0 for w in want) == 3  # null, empty, and a sign that one side turns into a space


def test_no_rows(no_rows, tokenizer_spec, model):
    aligned = align_tokens(no_rows, tokenizer_spec("byte_bpe_50k.json"), model)
    assert aligned.join(usual_counterparts(aligned), "row").count() == 0
