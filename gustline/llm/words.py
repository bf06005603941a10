"""Find and hash the words of many texts at once, on the raw bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: White space that separates words: tab to carriage return, and the space.
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A random number for each byte; A-Z share those of a-z in the table that folds case.
_EXACT = np.where(_IS_SPACE, 0, np.random.default_rng(20).integers(1, 2**63, 256)).astype(np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_RADIX = np.uint64(0x9E3779B97F4A7C15)
#: Texts are handled in slices of about so many bytes, so memory stays bounded by this and the longest text.
SLICE_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Texts:
    """Some texts of a column: ``data[bounds[i]:bounds[i + 1]]`` is text ``first + i`` in UTF-8."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words ``data[starts[k]:ends[k]]``; those of text i are ``of_text[i]`` to ``of_text[i + 1]``.

    ``before`` is the byte in front of a word, 0 where its text begins with it.
    """

    starts: np.ndarray
    ends: np.ndarray
    of_text: np.ndarray
    before: np.ndarray
    hashes: np.ndarray


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in slices of about ``most`` bytes; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + most, "right")) - 1)
        j = min(j, len(column))
        yield Texts(i, data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        i = j


def find_words(texts: Texts, fold_case: bool = True) -> Words:
    """All words of the texts with a 64-bit hash each; ``fold_case`` hashes A-Z as a-z."""
    data, bounds = texts.data, texts.bounds
    n = len(data)
    border = np.zeros(n + 1, bool)
    border[bounds] = True
    space = np.ones(n + 1, bool)
    space[:n] = _IS_SPACE[data]
    after = border.copy()  # of these bytes, each that is no space begins a word
    after[1:] |= space[:n]
    starts = np.flatnonzero(after & ~space)
    ends = np.flatnonzero((space | border)[1:] & ~space[:n]) + 1
    of_text = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(starts, ends, of_text, starts.astype(np.uint8), starts.astype(np.uint64))
    before = np.where(border[starts], 0, data[starts - 1]).astype(np.uint8)
    span = np.diff(np.append(starts, n))
    at = np.arange(starts[0], n) - np.repeat(starts, span)
    powers = np.multiply.accumulate(np.full(int(span.max()), _RADIX))
    values = (_FOLDED if fold_case else _EXACT)[data[starts[0] :]]
    values *= powers[at]
    return Words(starts, ends, of_text, before, mixed(np.add.reduceat(values, starts - starts[0])))
