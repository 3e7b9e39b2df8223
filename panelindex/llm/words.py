"""Words of many texts at once, as NumPy arrays over one buffer of UTF-8 bytes.

Text operators run inside Arrow batches. Splitting each text into Python strings would dominate
their time, so words are found with byte masks over all texts of a slice together, and each word
gets a 64-bit value that depends on its bytes alone. The value is a polynomial hash over a fixed
table of byte codes; equal words have equal values on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 500_000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    data: np.ndarray  # the lower-cased bytes of all texts
    start: np.ndarray  # of each word, in data
    end: np.ndarray
    value: np.ndarray  # of each word, uint64
    first: np.ndarray  # per text the number of its first word, and one more entry for the end

    def text(self, word: int) -> bytes:
        return self.data[self.start[word] : self.end[word]].tobytes()


def _table(is_word) -> np.ndarray:
    """Maps a byte to itself in lower case (A-Z only), or to 0 between words."""
    out = np.zeros(256, np.uint8)
    for b in range(1, 256):
        low = b + 32 if 65 <= b <= 90 else b
        if is_word(low):
            out[b] = low
    return out


#: Letters and digits, and every character outside ASCII.
ALPHANUMERIC = _table(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
#: Whatever lies between white space. A NUL byte counts as part of a word, as the code 1.
UNSPACED = _table(lambda b: b != 32 and not 9 <= b <= 13)
UNSPACED[0] = 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits; a bijection."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(way: str, n: int) -> np.ndarray:
    if len(_powers[way]) < n:
        steps = np.full(max(n, SLICE_BYTES * 2), _BASE if way == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[way] = np.multiply.accumulate(steps)
    return _powers[way][:n]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `most` bytes together; a longer text has a range of its own."""
    at = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4) if len(texts) else np.zeros(1)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
        yield i, min(j, len(texts))
        i = min(j, len(texts))


def strings(column: pa.Array) -> pa.Array:
    """A text column with 32-bit offsets and empty texts for nulls."""
    column = column.cast(pa.string()) if column.type != pa.string() else column
    return column.fill_null("") if column.null_count else column


def words(texts: pa.Array, table: np.ndarray) -> Words:
    """The words of `texts` (from `strings`), where `table` maps the bytes between words to 0."""
    n = len(texts)
    if not n or texts.buffers()[2] is None:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, none.astype(np.uint64), np.zeros(n + 1, np.int64))
    at = np.frombuffer(texts.buffers()[1], np.int32, n + 1, texts.offset * 4).astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    data = table[raw]
    inside = data != 0
    size = len(data)
    edge = np.zeros(size + 1, bool)
    edge[at] = True
    before = np.zeros(size, bool)
    before[1:] = inside[:-1]
    before &= ~edge[:-1]
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(size, bool)
    after[:-1] = inside[1:]
    after &= ~edge[1:]
    end = np.flatnonzero(inside & ~after) + 1
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(_CODES[data] * _power("up", size), out=total[1:])
    value = mixed((total[end] - total[start]) * _power("down", size + 1)[start] + (end - start).astype(np.uint64))
    return Words(data, start, end, value, np.searchsorted(start, at))


def runs(value: np.ndarray, length: int) -> np.ndarray:
    """The value of each run of `length` words that starts at a word; in order of its words."""
    n = len(value) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= np.uint64(_BASE)
        out += value[k : k + n]
    return mixed(out)


def map_texts(df: DataFrame, text: str, function: Callable, schema: str, most: int = SLICE_BYTES) -> DataFrame:
    """Apply `function(rows, texts)` to slices of `df` of about `most` bytes of text, within its partitions.

    `rows` is a record batch with all columns, `texts` its text column without nulls; the function
    returns a dict of columns for `schema`, or None.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = strings(part.column(text))
            for i, j in slices(texts, most):
                out = function(part.slice(i, j - i), texts.slice(i, j - i))
                if out is not None:
                    yield pa.RecordBatch.from_pydict(out)

    return df.mapInArrow(batches, schema)


def filter_texts(df: DataFrame, text: str, keep: Callable) -> DataFrame:
    """The rows of `df` for which `keep(texts)` gives true, with all their columns."""

    def kept(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        some = rows.filter(pa.array(keep(texts), pa.bool_()))
        return dict(zip(some.schema.names, some.columns, strict=True))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return map_texts(df, text, kept, fields)
