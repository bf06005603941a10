"""Encode whole texts with a ``tokenizers`` file, each distinct word once.

Tokenizers of the byte-level family first cut a text into words, then encode
every word by itself.  Most words of a corpus repeat, so a worker keeps the ids
of the words it has seen and hands only new ones to the library.  The result is
that of encoding the whole text: a cut before a single space or line end between
two other characters is one that those tokenizers make themselves.  Texts with
any other white space are handed over whole, as are all texts where the file
does not describe such a tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from gustline.llm.words import Texts, Words, find_words, mixed, slices

#: Words that one worker keeps, about 100 MB; beyond that it starts afresh.
CACHED_WORDS = 4_000_000


#: Latin letters, then ASCII marks without apostrophes: always separate words to these tokenizers.
_LETTERS_AND_MARKS = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ſ]+)([!-&(-/:-@\\[-`{-~]*)")
#: What may stand before a word whose ids are known: nothing, a line end or a space.
_JOINS = np.isin(np.arange(256), [0, 10, 32])
#: The characters that stand for the bytes 0 to 255: printable ones for themselves, the others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_SIGNS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in _PRINTABLE)
}


def _steps(part: dict | None, key: str) -> list[dict]:
    return (part or {}).get(key, [part] if part else [])


class WordwiseTokenizer:
    """Token ids of texts, from the contents of a tokenizer file; ``lead`` is put before each text that is not empty."""

    def __init__(self, spec: str, lead: str = ""):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self._lead = lead
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = self._tokenizer.get_vocab_size()
        rules = json.loads(spec)
        kinds = {s["type"] for s in _steps(rules["normalizer"], "normalizers")}
        cuts = _steps(rules["pre_tokenizer"], "pretokenizers")
        drops_space = any(s["type"] == "Split" and s["behavior"] == "Removed" and s["invert"] for s in cuts)
        self.by_word = bool(cuts) and cuts[-1]["type"] == "ByteLevel" and (drops_space or cuts[-1]["use_regex"])
        self._drops_space, self._lowers = drops_space, "Lowercase" in kinds
        self._marks: dict[str, list[int]] = {}
        self._forget()

    def _forget(self) -> None:
        """Known words: sorted hashes, and where the ids of each begin and how many they are (-1: not a safe cut)."""
        self._hashes = np.zeros(0, np.uint64)
        self._begin, self._count = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._ids, self._used = np.zeros(1 << 16, np.uint32), 0

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words, each with the space or line end before it.

        Latin words need only the library's merges, not its clean-up and patterns.
        """
        merge, marks, signs = self._tokenizer.model.tokenize, self._marks, _BYTE_SIGNS
        parts = [_LETTERS_AND_MARKS.fullmatch(w, w[:1] in (" ", "\n")) for w in words]
        new = list({m[2] for m in parts if m} - marks.keys() | ({"\n"} - marks.keys()))
        marks.update(zip(new, self.encode(new), strict=True))
        rest = iter(self.encode([w for w, m in zip(words, parts, strict=True) if not m]))
        out = []
        for word, m in zip(words, parts, strict=True):
            if not m:
                out.append(next(rest))
                continue
            letters = m[1].lower() if self._lowers else m[1]
            if not letters.isascii():
                letters = "".join([signs[b] for b in letters.encode()])
            if word[0] == " " and not self._drops_space:
                letters = signs[32] + letters
            ids = [t.id for t in merge(letters)]
            if m[2]:
                ids += marks[m[2]]
            out.append(marks["\n"] + ids if word[0] == "\n" else ids)
        return out

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self._encode_words(words)
        unsafe = [w.lstrip(" \n") != w.strip() for w in words]  # white space outside ASCII at an end
        count = np.fromiter(map(len, ids), np.int32, len(ids))
        total = int(count.sum())
        if self._used + total > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._used], np.zeros(self._used + total + (1 << 16), np.uint32)])
        self._ids[self._used : self._used + total] = np.fromiter((i for x in ids for i in x), np.uint32, total)
        begin = self._used + np.cumsum(count) - count
        self._used += total
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._begin = np.insert(self._begin, at, begin)
        self._count = np.insert(self._count, at, np.where(unsafe, -1, count))

    def _look_up(self, texts: Texts, words: Words) -> np.ndarray:
        """The place of each word among the known ones, after learning the new ones."""
        starts, before = words.starts, words.before
        distinct, first, which = np.unique(
            mixed(words.hashes + before.astype(np.uint64)), return_index=True, return_inverse=True
        )
        place = np.minimum(np.searchsorted(self._hashes, distinct), max(len(self._hashes) - 1, 0))
        new = self._hashes[place] != distinct if len(self._hashes) else np.ones(len(distinct), bool)
        if new.any():
            if len(self._hashes) > CACHED_WORDS:
                self._forget()
                new[:] = True
            raw = texts.data.tobytes()
            at = first[new]
            self._learn(
                distinct[new],
                [
                    (raw[s - 1 : e] if b else self._lead.encode() + raw[s:e]).decode()
                    for s, e, b in zip(starts[at], words.ends[at], before[at], strict=True)
                ],
            )
            place = np.searchsorted(self._hashes, distinct)
        return place[which]

    def _whole(self, texts: Texts, words: Words, place: np.ndarray) -> np.ndarray:
        """Texts that have to be encoded whole: with white space other than single spaces and line ends between words."""
        gaps = np.diff(words.of_text) - 1
        size = np.diff(texts.bounds)
        letters = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        other = size - (letters[words.of_text[1:]] - letters[words.of_text[:-1]])
        odd = (self._count[place] < 0) | ~_JOINS[words.before]
        odd = np.concatenate([[0], np.cumsum(odd)])
        return (size > 0) & ((other != gaps) | (odd[words.of_text[1:]] > odd[words.of_text[:-1]]))

    def _slices(self, column: pa.Array):
        """For each slice: counts and begins by word, the first word of each text, and the texts to encode whole."""
        for texts in slices(column):
            words = find_words(texts, fold_case=False)
            if self.by_word and len(words.starts):
                place = self._look_up(texts, words)
                whole = self._whole(texts, words, place)
            else:
                place, whole = np.zeros(0, np.int64), np.diff(texts.bounds) > 0
            raw = texts.data
            encoded = self.encode(
                [self._lead + raw[texts.bounds[i] : texts.bounds[i + 1]].tobytes().decode() for i in np.flatnonzero(whole)]
            )
            yield texts, words, place, dict(zip(np.flatnonzero(whole).tolist(), encoded, strict=True))

    def count(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        out = np.zeros(len(column), np.int64)
        for texts, words, place, whole in self._slices(column):
            if len(place):
                total = np.concatenate([[0], np.cumsum(self._count[place])])
                out[texts.first : texts.first + len(texts)] = total[words.of_text[1:]] - total[words.of_text[:-1]]
            for i, ids in whole.items():
                out[texts.first + i] = len(ids)
        return out

    def ids(self, column: pa.Array):
        """Yields the ids of each text in turn as an array; null counts as empty."""
        for texts, words, place, whole in self._slices(column):
            count = np.maximum(self._count[place], 0)
            ends = np.cumsum(count)
            ids = self._ids[np.repeat(self._begin[place] - (ends - count), count) + np.arange(count.sum())]
            bounds = np.concatenate([[0], ends])[words.of_text] if len(place) else np.zeros(len(texts) + 1, np.int64)
            for i in range(len(texts)):
                yield np.array(whole[i], np.uint32) if i in whole else ids[bounds[i] : bounds[i + 1]]


@lru_cache(maxsize=2)
def tokenizer(spec: str) -> WordwiseTokenizer:
    """The tokenizer for the contents of a file; a worker keeps it, and its words, for later tasks."""
    return WordwiseTokenizer(spec)
