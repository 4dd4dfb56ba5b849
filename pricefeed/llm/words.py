"""Words of Arrow text columns as numpy arrays, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LETTERS = _LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20
_SIGNS = [ord(c) for c in "+-*/=<>^%"]
_EXACT = _LOWER.copy()
_EXACT[[b for b in range(128) if not chr(b).isalnum() and b not in _SIGNS]] = 0x20
_IS_SIGN = np.zeros(256, bool)
_IS_SIGN[_SIGNS] = True
_BYTES = np.array([0] + [(1 << 8 * n) - 1 for n in range(1, 9)], np.uint64)


def u64(value: int) -> np.uint64:
    return np.uint64(value & 0xFFFFFFFFFFFFFFFF)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values in which every input bit reaches every output bit."""
    out = values ^ (values >> u64(30))
    out *= u64(0xBF58476D1CE4E5B9)
    out ^= out >> u64(27)
    out *= u64(0x94D049BB133111EB)
    out ^= out >> u64(31)
    return out


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit name for each ordered pair."""
    return mix(left * u64(0x9E3779B97F4A7C15) + right)


@dataclass
class Words:
    """Words of several texts, in order.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte positions in ``data``, the UTF-8 bytes of all texts.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def names(self) -> np.ndarray:
        """A 64-bit fingerprint of each word, from eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        length = self.end - self.start
        names = mix((eight[self.start] & _BYTES[np.minimum(length, 8)]) + u64(0x9E3779B97F4A7C15) * length.astype(np.uint64))
        long, at = np.flatnonzero(length > 8), 8
        while len(long):
            part = eight[self.start[long] + at] & _BYTES[np.minimum(length[long] - at, 8)]
            names[long] = chain(names[long], part)
            at += 8
            long = long[length[long] > at]
        return names


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where words begin or end without a space; blanks the punctuation of wide characters in ``data``."""
    cut = np.zeros(len(data) + 4, bool)
    sign = _IS_SIGN[data]
    cut[1 : len(data)] = sign[1:] != sign[:-1]
    wide = np.flatnonzero(data >= 0xE0)
    if len(wide):
        cut[wide] = cut[wide + np.where(data[wide] >= 0xF0, 4, 3)] = True
        lead, second, third = data[wide], data[wide + 1], data[wide + 2]
        full_width = (lead == 0xEF) & (second == 0xBC) & ((third < 0x90) | ((third > 0x99) & (third < 0xA1)))
        for k in range(3):
            data[wide[(lead == 0xE2) & (second <= 0x81) | (lead == 0xE3) & (second == 0x80) | full_width] + k] = 0x20
    return cut[: len(data)]


def words(texts: pa.Array, lower: bool = False, letters: bool = False, exact: bool = False) -> Words:
    """Words are runs of bytes other than space, tab, newline, vertical tab, form feed and return.

    A null text has no words. ``lower`` turns A-Z into a-z first; ``letters``
    also turns all other ASCII characters but a-z into spaces. ``exact`` keeps digits
    and signs of arithmetic, with runs of signs as words, and takes each character of three or
    more bytes as a word, as most scripts without spaces have them.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower or letters or exact:
        data = (_EXACT if exact else _LETTERS if letters else _LOWER)[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    cut = _cuts(data) if exact else None
    space = _SPACE[data]
    before, after = np.empty(len(data), bool), np.empty(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[offsets < len(data)]] = True
    after[offsets[offsets > 0] - 1] = True
    if exact:
        before |= cut
        after[:-1] |= cut[1:]
    start = np.flatnonzero(before & ~space)
    end = np.flatnonzero(after & ~space) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def sliced(function: Callable[[pa.RecordBatch], pa.RecordBatch | None], column: str = "text", size: int = 1 << 21) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``function`` to runs of rows that hold about ``size`` bytes (or list items) of ``column`` each.

    For ``DataFrame.mapInArrow``; keeps a task's memory at a few times the
    larger of ``size`` and its longest text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(column)
            measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
            length = pc.fill_null(measure(values), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(length.astype(np.int64)) // size
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                out = function(batch.slice(a, b - a))
                if out is not None and out.num_rows:
                    yield out

    return run


def lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """``values[first[i]:first[i + 1]]`` as the i-th list of an Arrow array."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values, kind))
