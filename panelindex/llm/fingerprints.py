"""I-Match fingerprints: hashes of the terms of a text that are neither common nor rare.

Terms in a band of document frequency carry a text's subject. Very common ones are in all texts, and
rare ones change with every typing error. The distinct terms of the band are sorted and hashed. One
hash would change with a single term, so more hashes are taken over random subsets of the lexicon, of
several sizes: the fewer terms of a text a subset holds, the more edits its hash survives. The share
of equal hashes tells how alike two texts are, at the size that suits their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelindex.llm.stored import stored
from panelindex.llm.words import ALPHANUMERIC, map_texts, mixed, slices, strings, words

#: Shares of the texts that a term of the lexicon must be in: at least the first, at most the second.
BAND = (0.001, 0.1)
#: Shares of the lexicon that the random subsets hold; there are EACH subsets of every size.
SIZES = (1 / 4, 1 / 16, 1 / 64, 1 / 256, 1 / 1024)
EACH = 12
_COUNTED_AT_ONCE = 4_000_000
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, len(SIZES) * EACH, dtype=np.uint64)
#: Hexadecimal digits of the hash of all terms, and of those of a subset.
_WHOLE, _PART = 16, 4


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, term) of the distinct terms of each text, sorted."""
    found = words(texts, ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts)), np.diff(found.first))
    order = np.lexsort((found.value, owner))
    owner, value = owner[order], found.value[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], value[new]


def lexicon(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> np.ndarray:
    """The sorted hashes of all terms whose share of the texts lies in `band`, exactly.

    Tasks count the terms of their texts, Spark adds the counts up, and only terms inside the band leave it.
    A text has a bounded number of terms on average; the lexicon holds at most that number over the lower
    limit, however many texts there are.
    """
    least, most = band

    def counted(held: list[np.ndarray], texts: int) -> pa.RecordBatch:
        """How many texts have each term; the term 0 stands for all texts."""
        term, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"term": np.append(term, np.uint64(0)).view(np.int64), "texts": np.append(times, texts)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, texts = [], 0, 0
        for batch in batches:
            column = strings(batch.column(0))
            for i, j in slices(column):
                held.append(_terms(column.slice(i, j - i))[1])
                size, texts = size + len(held[-1]), texts + j - i
                if size >= _COUNTED_AT_ONCE:
                    yield counted(held, texts)
                    held, size, texts = [], 0, 0
        if held:
            yield counted(held, texts)

    counts = stored(docs.select(text).mapInArrow(count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts")), "terms")
    n = (counts.where("term = 0").first() or [0, 0])[1]
    kept = counts.where((F.col("term") != 0) & (F.col("texts") >= least * n) & (F.col("texts") <= most * n)).select("term")
    return np.sort(kept.toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def _set_hashes(owner: np.ndarray, value: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the values of each text, and their number; `owner` ascends."""
    total = np.append(np.uint64(0), np.cumsum(mixed(value)))
    ends = np.searchsorted(owner, np.arange(texts + 1))
    return mixed(total[ends[1:]] - total[ends[:-1]] + np.uint64(1)), np.diff(ends)


def _prints(texts: pa.Array, known: np.ndarray) -> list[str]:
    owner, term = _terms(texts)
    at = np.searchsorted(known, term)
    inside = np.append(known, np.uint64(0))[at] == term
    inner, chosen = owner[inside], term[inside]
    whole, count = _set_hashes(inner, chosen, len(texts))
    whole = np.where(count > 0, whole, _set_hashes(owner, term, len(texts))[0])
    parts = np.zeros((len(texts), len(_SEEDS)), ">u2")
    for k, seed in enumerate(_SEEDS):
        draw = mixed(chosen ^ seed)
        few = np.flatnonzero(draw < np.uint64(SIZES[k // EACH] * 2.0**64))
        own, count = _set_hashes(inner[few], draw[few], len(texts))
        parts[:, k] = np.where(count > 0, np.maximum(own >> np.uint64(48), 1), 0)
    return [a.tobytes().hex() + b.tobytes().hex() for a, b in zip(whole.astype(">u8"), parts, strict=True)]


def fingerprinted(docs: DataFrame, known: np.ndarray, names: dict[str, str]) -> DataFrame:
    """`docs` with the text columns that are keys of `names` replaced by fingerprints, under the new names.

    A fingerprint is a string of hexadecimal digits: 16 for the terms in the lexicon, then 4 for those in each
    subset, 0000 if there are none. Equal texts have equal fingerprints. A text without a term in the band is hashed with all its terms; null, empty and
    wordless texts are alike. Other columns and repeated rows stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(known)
    kept = [c for c in docs.columns if c not in names]
    fields = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), *(f"`{c}` string" for c in names.values())])

    def add(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        out = {c: rows.column(c) for c in kept}
        for source, target in names.items():
            column = strings(rows.column(source))
            out[target] = pa.array([x for i, j in slices(column) for x in _prints(column.slice(i, j - i), sent.value)], pa.string())
        return out

    return map_texts(docs, next(iter(names)), add, fields)


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: the largest share of equal hashes among the subsets of one size.

    Subsets without a term of either text don't count, but at least half of a size's subsets do.
    """
    shares = []
    for k in range(len(SIZES)):
        first = _WHOLE + 1 + k * EACH * _PART
        places = F.sequence(F.lit(first), F.lit(first + (EACH - 1) * _PART), F.lit(_PART))
        pairs = F.transform(places, lambda i: F.struct(F.substring(a, i, F.lit(_PART)).alias("a"), F.substring(b, i, F.lit(_PART)).alias("b")))
        some = F.filter(pairs, lambda p: (p["a"] != "0" * _PART) | (p["b"] != "0" * _PART))
        shares.append(F.size(F.filter(some, lambda p: p["a"] == p["b"])) / F.greatest(F.size(some), F.lit(EACH // 2)))
    return F.when(a == b, 1.0).otherwise(F.greatest(*shares))
