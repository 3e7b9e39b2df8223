"""Finding passages of benchmarks in training texts, and removing them or the texts that hold them.

A benchmark item is known by its windows of 13 consecutive words; an item with fewer words is one
window. The hashes of all windows go to every task. A task hashes each run of words of its texts,
looks it up, and compares the words themselves before it counts a hit. Texts aren't shuffled.

The windows of a benchmark take memory in every task, so they are sent in blocks of bounded size. A
larger benchmark is searched for block after block, with the findings so far in a stored table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelindex.llm.stored import read_table, stored
from panelindex.llm.words import ALPHANUMERIC, Words, map_texts, runs, words

WINDOW = 13
#: Bytes of benchmark text whose windows are sent to the tasks at once.
BLOCK_BYTES = 8_000_000
#: A text is contaminated if at least this share of its words lies in benchmark windows.
LEAST_SHARE = 0.05
_FILTER = 1 << 20


class Windows:
    """The windows of a block of benchmark items: sorted hashes, and the words themselves to verify a hit."""

    def __init__(self, items: list[tuple[str | None, str]]):
        found = words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        count = np.diff(found.first)
        self.names = [name for name, _ in items]
        self.item = np.repeat(np.arange(len(items), dtype=np.int32), count)  # of each word
        self.words = Words(found.data, found.start.astype(np.int32), found.end.astype(np.int32), found.value[:0], found.first)
        self.lengths: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # hashes, and the first word of each window
        for length in np.unique(np.minimum(count[count > 0], WINDOW)).tolist():
            left = found.first[1:][self.item] - np.arange(len(self.item))  # words of the item from each one on
            first = np.flatnonzero((np.minimum(count, WINDOW)[self.item] == length) & (left >= length)).astype(np.int32)
            value = runs(found.value, length)[first]
            order = np.argsort(value)
            self.lengths[length] = value[order], first[order]

    def hits(self, found: Words) -> Iterator[tuple[int, int, set[str | None]]]:
        """(first word, length, names of the items) of every window that occurs within a text."""
        for length, (known, first) in self.lengths.items():
            maybe = np.zeros(_FILTER, bool)
            maybe[known & np.uint64(_FILTER - 1)] = True
            value = runs(found.value, length)
            at = np.flatnonzero(maybe[value & np.uint64(_FILTER - 1)])
            at = at[at + length <= found.first[np.searchsorted(found.first, at, "right")]]
            begin, end = (np.searchsorted(known, value[at], side) for side in ("left", "right"))
            for k in np.flatnonzero(end > begin).tolist():
                said = joined(found, at[k], length)
                if names := {self.names[self.item[w]] for w in first[begin[k] : end[k]] if joined(self.words, w, length) == said}:
                    yield int(at[k]), length, names


def joined(found: Words, first: int, length: int) -> bytes:
    return b" ".join(found.text(k) for k in range(first, first + length))


def blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[Windows]:
    """The windows of the whole benchmark, in blocks of bounded size."""
    held, size = [], 0
    for name, words_of_item in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        held.append((name, words_of_item or ""))
        size += len(words_of_item or "")
        if size >= BLOCK_BYTES:
            yield Windows(held)
            held, size = [], 0
    if held:
        yield Windows(held)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """Per row of `docs`: its key, n_words, n_hit, items and spans.

    `n_hit` counts the words inside any window, `items` are the sorted names of the items that have
    such windows, `spans` the byte ranges (start, end, start, end, ...) of the hit passages in the UTF-8
    text. Null and empty texts have no words. Items without words hit nothing; an item without a
    name hits but isn't named. Repeated rows each give a row; an empty benchmark hits nothing.
    """
    names = "array<string>"
    now = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = now.schema["key"].dataType.simpleString()
    now = now.withColumns({"hit": F.lit(None).cast("array<int>"), "items": F.lit(None).cast(names)})

    def search(rows: DataFrame, windows: Windows, last: bool) -> DataFrame:
        sent = rows.sparkSession.sparkContext.broadcast(windows)

        def look(part: pa.RecordBatch, texts: pa.Array) -> dict:
            found = words(texts, ALPHANUMERIC)
            hit = [set(x or ()) for x in part.column("hit").to_pylist()]
            items = [set(x or ()) for x in part.column("items").to_pylist()]
            for first, length, has in sent.value.hits(found):
                k = int(np.searchsorted(found.first, first, "right")) - 1
                hit[k].update(range(first - int(found.first[k]), first - int(found.first[k]) + length))
                items[k].update(x for x in has if x is not None)
            spans = []
            begin = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4) - np.int64(0)
            for k, places in enumerate(hit):
                at = np.array(sorted(places), np.int64)
                cut = np.flatnonzero(np.diff(at) > 1)
                ends = np.stack([at[np.append(0, cut + 1)], at[np.append(cut, len(at) - 1)]], 1) if len(at) else np.zeros((0, 2), np.int64)
                own = found.first[k] + ends
                spans.append((np.stack([found.start[own[:, 0]], found.end[own[:, 1]]], 1) - (begin[k] - begin[0])).ravel() if len(at) else [])
            return {
                "key": part.column("key"),
                "text": pa.nulls(len(part), pa.string()) if last else part.column("text"),
                "n_words": pa.array(np.diff(found.first), pa.int64()),
                "hit": pa.array([sorted(x) for x in hit], pa.list_(pa.int32())),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                "spans": pa.array(spans, pa.list_(pa.int64())),
            }

        schema = f"key {kind}, text string, n_words long, hit array<int>, items {names}, spans array<long>"
        return map_texts(rows.select("key", "text", "hit", "items"), "text", look, schema)

    coming = blocks(benchmark, item, text)
    windows = next(coming, None) or Windows([])
    while windows is not None:
        after = next(coming, None)
        now = search(now, windows, after is None)
        now = now if after is None else stored(now, "searched")
        windows = after
    return now.select(F.col("key").alias(key), "n_words", F.size("hit").cast("long").alias("n_hit"), "items", "spans")


def is_contaminated(n_words, n_hit):
    return (n_hit > 0) & (n_hit >= LEAST_SHARE * n_words)


def clean_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", remove: str = "documents") -> DataFrame:
    """`docs` without benchmark content, and with all its columns.

    remove="documents" drops the rows that are contaminated. remove="spans" keeps all rows and cuts the
    hit passages out of the texts. Rows without a text stay as they are.
    """
    wide = docs.withColumn("_row", F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    found = benchmark_hits(wide.select("_row", F.col(text).alias("text")), benchmark, "_row", "text")
    if remove == "documents":
        return found.where(~is_contaminated(F.col("n_words"), F.col("n_hit"))).select("_row.*")
    whole = F.encode(F.col(f"_row.`{text}`"), "UTF-8")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.expr("filter(spans, (x, i) -> i % 2 = 1)"))
    ends = F.concat(F.expr("filter(spans, (x, i) -> i % 2 = 0)"), F.array(F.length(whole).cast("long")))
    kept = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda s: F.decode(F.substring(whole, (s["a"] + 1).cast("int"), (s["b"] - s["a"]).cast("int")), "UTF-8"))
    cut = F.when(F.size("spans") > 0, F.array_join(kept, "")).otherwise(F.col(f"_row.`{text}`"))
    return found.select(*[cut.alias(c) if c == text else F.col(f"_row.`{c}`").alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = benchmark_hits(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
