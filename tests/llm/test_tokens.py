import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gustline.llm.token_counts import count_document_tokens, count_tokens
from gustline.llm.token_records import frame, read_token_records, unframe, write_token_records
from gustline.llm.wordwise import tokenizer

# Invented texts with white space and signs that are easy to cut wrongly.
TRICKY = [
    "", None, "  a  b \n\n c\t", "x<|endoftext|> y <|endoftext|>", "it's don't 'tis rock'n'roll", "é ́a  café́   b",
    "a\x1cb \x1c c \x85 d", "\n a", "12 345 a1b2 #1! --", "İstanbul ǅ ß ẞ", "a\nb\r\nc. D,\nE '\n's", "word.\n's x", " ",
    "a b  c", "ÀÉ*** über, STRASSE|", "😀 ok 😀😀", "end ",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_alone_give_the_ids_of_the_whole_text(name, tokenizer_spec):
    whole = Tokenizer.from_str(tokenizer_spec(name))
    want = [whole.encode(t or "", add_special_tokens=False).ids for t in TRICKY * 2]
    column = pa.array(TRICKY * 2)
    assert [x.tolist() for x in tokenizer(tokenizer_spec(name)).ids(column)] == want
    assert tokenizer(tokenizer_spec(name)).count(column).tolist() == [len(w) for w in want]


def test_counts_of_odd_rows_and_a_second_run(spark, odd_rows, no_rows, scratch, tokenizer_spec):
    spec = tokenizer_spec("byte_bpe_50k.json")
    whole = Tokenizer.from_str(spec)
    want = []
    for row in odd_rows.collect():
        n = len(whole.encode(row.text or "", add_special_tokens=False).ids)
        want.append((row.doc_id, len((row.text or "").encode()), n, n > 512))
    cache = f"{scratch}/cache"
    assert count_tokens(no_rows, spec, cache).count() == 0
    for _ in range(2):
        assert sorted(map(tuple, count_tokens(odd_rows, spec, cache).collect())) == sorted(want)
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == 7


def test_later_runs_encode_nothing_again(spark, small, monkeypatch):
    want = sorted(map(tuple, count_document_tokens(spark, small).collect()))
    # Without a tokenizer, a text that has to be encoded stops the job.
    monkeypatch.setattr("gustline.llm.token_counts.tokenizer", None)
    assert sorted(map(tuple, count_document_tokens(spark, small).collect())) == want


def test_records_round_trip(odd_rows, no_rows, scratch, tokenizer_spec):
    spec = tokenizer_spec("word_bpe_49k.json")
    whole = Tokenizer.from_str(spec)
    got = read_token_records(write_token_records(odd_rows, spec, f"{scratch}/a", end_id=2)).orderBy("start").collect()
    start = 0
    for row, record in zip(sorted(odd_rows.collect(), key=lambda r: r.doc_id), got, strict=True):
        ids = [*whole.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert (record.doc_id, record.start, record.n_tokens, record.ids) == (row.doc_id, start, len(ids), ids)
        assert record.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert read_token_records(write_token_records(no_rows, spec, f"{scratch}/b", end_id=2)).count() == 0


def test_a_damaged_record_is_noticed():
    record = frame(np.array([1, 70_000]), 4)
    assert unframe(memoryview(record)).tolist() == [1, 70_000]
    for at in (0, 9, 14, len(record) - 1):
        with pytest.raises(ValueError):
            unframe(memoryview(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :]))
