"""Words of whole text columns as numpy arrays, read straight from Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Every word gets a 64-bit hash that depends on its bytes alone, so the
same word has the same hash in every task of every run. Documents are handled in slices
of bounded size; a single text larger than the bound forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 256 << 10
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_STEPS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """``first[i]:first[i + 1]`` are the words of text i; begin and end are byte offsets
    of each word in ``data``."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    v = values ^ (values >> np.uint64(30))
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` bytes of text, or one row."""
    texts = batch.column(column)
    if not len(texts):
        return
    offsets = _offsets(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield batch.slice(start, stop - start)
        start = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = _offsets(texts)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0] : offsets[-1]] if buffer is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 2), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table[:size]


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of every text; ``fold_case`` hashes A-Z as a-z."""
    data, starts = text_bytes(texts)
    inside = np.empty(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.logical_not(_SPACE[data], out=inside[1:-1])
    change = inside[1:] != inside[:-1]
    opens = inside[1:] & change
    closes = inside[:-1] & change
    # A word also ends where its text ends.
    cut = starts[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]
    opens[cut] = closes[cut] = True
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
    weights = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    weights *= _power_table(_BASE, len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(weights, out=sums[1:])
    hashes = (sums[end] - sums[begin]) * _power_table(_BASE_INVERSE, len(data) + 1)[begin]
    return Words(mix(hashes), np.searchsorted(begin, starts), begin, end, data)


def window_hashes(words: Words, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; windows that leave their text are
    to be left out with ``window_starts``."""
    n = max(len(words.hashes) - size + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total += words.hashes[k : k + n] * _STEPS[k]
    return mix(total)


def range_hashes(words: Words, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hash of the words from each ``low`` to before each ``high``."""
    sums = np.zeros(len(words.hashes) + 1, dtype=np.uint64)
    np.cumsum(words.hashes * _power_table(_BASE, len(words.hashes)), out=sums[1:])
    return mix((sums[high] - sums[low]) * _power_table(_BASE_INVERSE, len(sums))[low])


def window_starts(words: Words, size: int) -> np.ndarray:
    """True for each word that starts a window of ``size`` words inside its own text."""
    n = max(len(words.hashes) - size + 1, 0)
    inside = np.ones(n, dtype=bool)
    for stop in words.first[1:-1]:
        inside[max(stop - size + 1, 0) : stop] = False
    return inside


def text_of_word(words: Words) -> np.ndarray:
    """Index of the text that each word belongs to."""
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
