"""Which tokens of two tokenizers stand for the same text, and how often each pair does.

Both tokenizers cut the same bytes. Where both end a token, a group ends; each token of one side is
linked with all tokens of the other side in its group. A pair of ids counts the documents that hold it
linked.

The first pass over the texts gives the distinct pairs of each task with their counts. A minimal perfect
hash numbers the pairs without gaps, so the counts of a task become a dense vector, and vectors are added
up in a tree. The second pass aligns the texts again and looks the counts up: the hash gives a place,
where the pair itself is stored to verify it. Tables have a fixed greatest size; if there are more pairs, ranges
of ids have tables of their own, and each takes a pass.

Neither tokenizer has a token that goes on with a space after something else. So texts are cut before such
spaces, and equal parts of the texts at hand are encoded and aligned once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelindex.llm.stored import read_table, stored
from panelindex.llm.tokens import ByteVocabulary, byte_encoder, byte_tokens, byte_vocabulary, read_file
from panelindex.llm.words import map_texts, mixed, slices, strings

#: A table of pairs that is sent to the tasks has at most about so many, at 13 bytes each.
TABLE_PAIRS = 8_000_000
#: Pairs that a task holds before it hands them on.
HELD_PAIRS = 2_000_000
#: Vectors are added up so many at a time, in slices of so many counts.
FAN_IN = 32
SLICE_COUNTS = 1 << 16
_LINKS_AT_ONCE = 4_000_000
#: Texts that are cut and aligned together; the more, the more parts are equal.
SLICE_BYTES = 8_000_000


class PairHash(NamedTuple):
    """A minimal perfect hash: each key is alone in its cell on one of the levels; its number is the rank of the cell."""

    cells: list[np.ndarray]  # per level, a bit for each cell that holds one key
    before: list[np.ndarray]  # per level, the number of such cells before each 64

    @staticmethod
    def _cell(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return mixed(keys.astype(np.uint64) + np.uint64((level + 1) << 40)) % np.uint64(64 * words)

    @classmethod
    def of(cls, keys: np.ndarray) -> PairHash:
        """The hash of distinct keys below 2^32."""
        cells, before, total = [], [], 0
        while len(keys):
            words = len(keys) // 32 + 1
            at = cls._cell(keys, len(cells), words).astype(np.int64)
            alone = np.bincount(at, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            count = np.bitwise_count(bits).astype(np.int64)
            cells.append(bits)
            before.append(total + np.cumsum(count) - count)
            total += int(count.sum())
            keys = keys[~alone[at]]
        return cls(cells, before)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; that of another key or -1 for one that the hash wasn't made of."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.cells, self.before, strict=True)):
            at = self._cell(keys[left], level, len(bits))
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (bits[word] >> bit) & np.uint64(1) == 1
            lower = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[hit]] = (before[word] + np.bitwise_count(lower))[hit]
            left = left[~hit]
        return out


class PairTable(NamedTuple):
    numbers: PairHash
    pair: np.ndarray  # by number
    count: np.ndarray
    best: np.ndarray  # whether no pair with the same first id has a higher count

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair and whether it is its first id's best; 0 and false for other pairs."""
        if not len(self.pair):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.numbers.number(pairs)
        known = (at >= 0) & (self.pair[at] == pairs)
        return np.where(known, self.count[at], 0), known & self.best[at]


class Aligned(NamedTuple):
    """The tokens of the distinct parts of some texts, each side in a row, with the group and part of each token."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    part_a: np.ndarray
    part_b: np.ndarray
    part: np.ndarray  # the parts that all texts are made of, one text after another
    cut: np.ndarray  # per text the place of its first part there, and one more entry for the end

    def per_text(self, value: np.ndarray) -> np.ndarray:
        """The sum of each text's parts, from a value for each distinct part."""
        total = np.append(0, np.cumsum(value[self.part]))
        return total[self.cut[1:]] - total[self.cut[:-1]]

    def texts(self) -> np.ndarray:
        """The number of the text that each entry of `part` belongs to."""
        return np.repeat(np.arange(len(self.cut) - 1), np.diff(self.cut))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins and the last ends."""
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]], at - at[0]


def _after_solid(said: np.ndarray) -> np.ndarray:
    """Whether the byte before each one, or before the end, is the last of a character other than white space.

    White space outside ASCII begins with the byte C2 and takes two, or with E1 to E3 and takes three.
    Other characters that begin so, and control characters, are taken for white space too.
    """
    before = np.append(np.full(3, 32, np.uint8), said)
    three, two, one = before[:-2], before[1:-1], before[2:]
    return ((one > 32) & (one < 127)) | ((one > 127) & (two != 0xC2) & ~((three > 0xE0) & (three < 0xE4)))


def text_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct parts, parts of all texts, first part of each text) of a space and each text that isn't empty.

    A part begins with a space, and the part before it ends with something else than white space.
    """
    raw, at = _bytes(texts)
    size = np.diff(at)
    spaces = np.append(0, np.cumsum(size > 0))
    said = np.full(len(raw) + spaces[-1], 32, np.uint8)
    said[np.arange(len(raw)) + np.repeat(spaces[1:], size)] = raw
    first = (said == 32) & _after_solid(said)[:-1]
    begin = at[:-1] + spaces[:-1]
    first[begin[size > 0]] = True
    start = np.flatnonzero(first)
    offsets = pa.py_buffer(np.append(start, len(said)).astype(np.int32))
    found = pa.Array.from_buffers(pa.string(), len(start), [None, offsets, pa.py_buffer(said)]).dictionary_encode()
    cut = np.searchsorted(start, np.append(begin, len(said)))
    return found.dictionary, found.indices.to_numpy().astype(np.int64), cut


class Aligner:
    """Both tokenizers, built once a task."""

    def __init__(self, vocabulary: ByteVocabulary, pieces: bytes):
        import sentencepiece

        self.encode = byte_encoder(vocabulary)
        tokens = byte_tokens(vocabulary)
        self.size_a = np.zeros(max(tokens.values()) + 1, np.int64)
        self.size_a[list(tokens.values())] = [len(t) for t in tokens]
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        name = self.pieces.id_to_piece
        self.bytes_b = [bytes([int(name(i)[3:5], 16)]) if self.pieces.is_byte(i) else name(i).replace("▁", " ").encode() for i in range(self.pieces.get_piece_size())]
        self.size_b = np.array([len(x) for x in self.bytes_b])
        self.space = [self.pieces.piece_to_id("▁")]

    def _encode(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of side A and the part of each. Parts that don't end in white space are encoded together."""
        said, at = _bytes(parts)
        solid = _after_solid(said)[at[1:]]
        joined, apart = np.flatnonzero(solid), np.flatnonzero(~solid)
        ids = self.encode(said[np.repeat(solid, np.diff(at))].tobytes().decode())
        own = joined[np.searchsorted(np.cumsum(np.diff(at)[joined]), np.cumsum(self.size_a[ids]))]
        rest = [self.encode(part) for part in parts.take(pa.array(apart)).to_pylist()]
        own = np.append(own, np.repeat(apart, [len(i) for i in rest]))
        order = np.argsort(own, kind="stable")
        return np.concatenate([ids, *rest])[order].astype(np.int64), own[order]

    def _sound(self, parts: pa.Array, b: np.ndarray, part_b: np.ndarray) -> np.ndarray:
        """Whether the tokens of side B have the bytes of each part."""
        said, at = _bytes(parts)
        size = np.diff(at)
        sound = np.bincount(part_b, self.size_b[b], len(parts)) == size
        given = np.frombuffer(b"".join(map(self.bytes_b.__getitem__, b[sound[part_b]].tolist())), np.uint8)
        own = np.repeat(np.arange(len(parts)), size)
        inside = sound[own]
        sound[own[inside][given != said[inside]]] = False
        return sound

    def align(self, texts: pa.Array) -> Aligned:
        """Texts that are empty, or that a tokenizer doesn't give back byte by byte, have no parts."""
        parts, part, cut = text_parts(texts)
        # A text's last space can be a part of its own. Without it nothing is left, to which side B adds no space.
        pieces = [ids or self.space for ids in self.pieces.encode([p[1:] for p in parts.to_pylist()], num_threads=1)]
        part_b = np.repeat(np.arange(len(parts)), [len(ids) for ids in pieces])
        b = np.fromiter(chain.from_iterable(pieces), np.int64, len(part_b))
        sound = self._sound(parts, b, part_b)
        a, part_a = self._encode(parts)
        a, part_a, b, part_b = a[sound[part_a]], part_a[sound[part_a]], b[sound[part_b]], part_b[sound[part_b]]
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        x = Aligned(a, b, np.searchsorted(ends, end_a), np.searchsorted(ends, end_b), part_a, part_b, part, cut)
        whole = x.per_text((~sound).astype(np.int64)) == 0
        size = np.diff(cut)
        return x._replace(part=part[np.repeat(whole, size)], cut=np.append(0, np.cumsum(size * whole)))


def _tally(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, id, times), by group."""
    both = np.sort((group << 16) | ids, kind="stable")
    new = np.flatnonzero(np.append(True, both[1:] != both[:-1])) if len(both) else np.zeros(0, np.int64)
    return both[new] >> 16, both[new] & 0xFFFF, np.diff(np.append(new, len(both)))


def links(x: Aligned) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(part, pair, times) of what is linked in each group, by part and in portions of bounded size.

    A pair holds the first side's id above the second's 16 bits. Equal pairs of different groups are apart.
    """
    group, a, times_a = _tally(x.group_a, x.a)
    group_b, b, times_b = _tally(x.group_b, x.b)
    part = x.part_a[np.searchsorted(x.group_a, group)]
    first = np.searchsorted(group_b, group)
    each = np.searchsorted(group_b, group, "right") - first
    total = np.cumsum(each)
    start = 0
    while start < len(a):
        stop = max(start + 1, int(np.searchsorted(total, total[start] - each[start] + _LINKS_AT_ONCE)))
        n = each[start:stop]
        i = np.repeat(np.arange(start, min(stop, len(a))), n)
        j = np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n) + first[i]
        yield part[i], (a[i] << 16) | b[j], times_a[i] * times_b[j]
        start = stop


@cache
def _names(mark: str) -> np.ndarray:
    return np.array([f"{i}{mark}" for i in range(1 << 16)], object)


def distinct_pairs(x: Aligned) -> np.ndarray:
    """The pairs of all texts, each as often as there are texts that hold it linked."""
    held = _distinct((x.texts() << 32) | x.part)
    text, part = held >> 32, held & 0xFFFFFFFF
    found = np.zeros(0, np.int64)
    for own, pair, _ in links(x):
        first = np.searchsorted(own, part)
        each = np.searchsorted(own, part, "right") - first
        at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(first, each)
        found = _distinct(np.append(found, (np.repeat(text, each) << 32) | pair[at]))
    return found & 0xFFFFFFFF


def group_texts(x: Aligned) -> list[str]:
    """The groups of each text, such as `7,8|9;5|6`: ids of one side, a bar, and those of the other."""
    out = np.empty(len(x.a) + len(x.b), object)
    for ids, own, before, end in ((x.a, x.group_a, np.searchsorted(x.group_b, x.group_a), "|"), (x.b, x.group_b, np.searchsorted(x.group_a, x.group_b, "right"), ";")):
        last = np.append(own[1:] != own[:-1], True)[: len(ids)]
        out[np.arange(len(ids)) + before] = np.where(last, _names(end)[ids], _names(",")[ids])
    parts = np.arange(max(x.part_a.max(initial=-1), x.part.max(initial=-1)) + 2)
    cut = np.searchsorted(x.part_a, parts) + np.searchsorted(x.part_b, parts)
    said = np.array(["".join(out[i:j]) for i, j in pairwise(cut)] or [""], object)[x.part]
    return ["".join(said[i:j])[:-1] for i, j in pairwise(x.cut)]


class _Files(NamedTuple):
    vocabulary: ByteVocabulary
    pieces: bytes


def _files(folder: str) -> _Files:
    return _Files(byte_vocabulary(folder), read_file(folder, "piece_bpe_32k.model"))


def _pairs_of_tasks(docs: DataFrame, text: str, files) -> DataFrame:
    """Rows of distinct pairs and the number of texts of a part of a task that hold each."""

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pair, at = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
        return pair, np.bincount(at, np.concatenate([c for _, c in held]), len(pair)).astype(np.int64)

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held = Aligner(*files.value), []
        for part in parts:
            texts = strings(part.column(0))
            for i, j in slices(texts, SLICE_BYTES):
                held.append(np.unique(distinct_pairs(aligner.align(texts.slice(i, j - i))), return_counts=True))
                if sum(len(p) for p, _ in held) > HELD_PAIRS:
                    held = [merged(held)]
                    if len(held[0][0]) > HELD_PAIRS // 2:
                        yield pa.RecordBatch.from_pydict({"pairs": [held[0][0]], "counts": [held[0][1]]})
                        held = []
        if held:
            pair, times = merged(held)
            yield pa.RecordBatch.from_pydict({"pairs": [pair], "counts": [times]})

    return docs.select(text).mapInArrow(count, "pairs array<long>, counts array<long>")


def tree_sum(vectors: DataFrame) -> DataFrame:
    """One row (slice, counts) for each slice of `vectors` (slice, part, counts: array of the same length)."""

    def add(rows: pa.Table) -> pa.Table:
        counts = rows.column("counts").combine_chunks()
        total = counts.flatten().to_numpy().reshape(len(rows), -1).sum(axis=0)
        return pa.table({"slice": rows.column("slice")[:1], "part": rows.column("part")[:1], "counts": pa.array([total], pa.list_(pa.int64()))})

    left = (vectors.agg(F.max("part")).first()[0] or 0) + 1
    while left:
        vectors = vectors.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("slice", "part").applyInArrow(add, "slice long, part long, counts array<long>")
        left = (left - 1) // FAN_IN
    return vectors.select("slice", "counts")


def _table(tasks: DataFrame, distinct: DataFrame, low: int, high: int) -> PairTable:
    """The pairs whose first id is from `low` to below `high`, with the number of texts that hold them."""
    spark = tasks.sparkSession
    keys = distinct.where((F.col("pair") >= low << 16) & (F.col("pair") < high << 16)).toPandas()["pair"].to_numpy(np.int64)
    numbers, size = PairHash.of(keys), len(keys)
    pair = np.zeros(size, np.int64)
    pair[numbers.number(keys)] = keys
    sent = spark.sparkContext.broadcast(numbers)

    def dense(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-size // SLICE_COUNTS) * SLICE_COUNTS, np.int64)
        for part in parts:
            for pairs, counts in zip(part.column(0), part.column(1), strict=True):
                pairs, counts = pairs.values.to_numpy(), counts.values.to_numpy()
                own = (pairs >= low << 16) & (pairs < high << 16)
                total[sent.value.number(pairs[own])] += counts[own]
        for k, own in enumerate(total.reshape(-1, SLICE_COUNTS)):
            if own.any():
                yield pa.RecordBatch.from_pydict({"slice": [k], "part": [TaskContext.get().partitionId()], "counts": [own]})

    sums = tree_sum(stored(tasks.mapInArrow(dense, "slice long, part long, counts array<long>"), "vectors")).toPandas()
    count = np.zeros((-(-size // SLICE_COUNTS), SLICE_COUNTS), np.int64)
    for k, own in zip(sums["slice"], sums["counts"], strict=True):
        count[k] = own
    count = count.ravel()[:size]
    most = np.zeros(1 << 16, np.int64)
    np.maximum.at(most, pair >> 16, count)
    return PairTable(numbers, pair.astype(np.uint32), count, count == most[pair >> 16])


def _ranges(distinct: DataFrame) -> list[tuple[int, int]]:
    """Ranges of first ids with at most about TABLE_PAIRS pairs each."""
    sizes = np.zeros(1 << 16, np.int64)
    for row in distinct.groupBy(F.shiftright("pair", 16).alias("a")).count().collect():  # at most one row an id
        sizes[row["a"]] = row["count"]
    table = np.cumsum(sizes) // TABLE_PAIRS
    cuts = [0, *(np.flatnonzero(table[1:] != table[:-1]) + 1).tolist(), 1 << 16]
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def aligned(docs: DataFrame, tokenizer_dir: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How two tokenizers cut each text: key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups.

    Side A is byte_bpe_50k on a space and the text, side B piece_bpe_32k, which adds the space. `groups` lists the
    ids of each group, `n_links` counts pairs of tokens that share one. The count of such a pair is the number
    of rows that hold its ids linked; `count_sum` adds it up over the links, and `n_best` counts the links whose
    ids have the highest count of all with that id of side A.

    Texts that are null, empty, or that side B changes (as it reads U+2581 as a space) have no tokens: zeros
    and no groups. Strings of control tokens are ordinary text. Rows with equal or null keys are texts of
    their own; other columns are ignored.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast(_files(tokenizer_dir))
    tasks = stored(_pairs_of_tasks(docs, text, files), "pairs-of-tasks")
    distinct = stored(tasks.select(F.explode("pairs").alias("pair")).distinct(), "pairs")

    def looked_up(rows: DataFrame, table: PairTable, last: bool) -> DataFrame:
        sent = spark.sparkContext.broadcast(table)
        aligner = None

        def look(part: pa.RecordBatch, texts: pa.Array) -> dict:
            nonlocal aligner
            aligner = aligner or Aligner(*files.value)
            x = aligner.align(texts)
            parts = int(max(x.part_a.max(initial=-1), x.part.max(initial=-1))) + 1
            best, total, n_links = (np.zeros(parts, np.int64) for _ in range(3))
            for own, pair, times in links(x):
                count, is_best = sent.value.find(pair)
                np.add.at(best, own, times * is_best)
                np.add.at(total, own, times * count)
                np.add.at(n_links, own, times)
            sums = {"n_best": x.per_text(best) + part.column(2).to_numpy(), "count_sum": x.per_text(total) + part.column(3).to_numpy()}
            if not last:
                return {"key": part.column(0), "text": texts} | sums
            ends = np.append(x.group_a[1:] != x.group_a[:-1], True)[: len(x.a)]
            counts = {"n_a": x.part_a, "n_b": x.part_b, "n_groups": x.part_a[ends]}
            counts = {name: x.per_text(np.bincount(own, minlength=parts)) for name, own in counts.items()}
            return {"key": part.column(0)} | counts | {"n_links": x.per_text(n_links)} | sums | {"groups": group_texts(x)}

        kind = rows.schema["key"].dataType.simpleString()
        if last:
            return map_texts(rows, "text", look, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string", SLICE_BYTES)
        return map_texts(rows, "text", look, f"key {kind}, text string, n_best long, count_sum long", SLICE_BYTES)

    zero = F.lit(0).cast("long")
    rows, ranges = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), zero.alias("n_best"), zero.alias("count_sum")), _ranges(distinct)
    for low, high in ranges[:-1]:
        rows = stored(looked_up(rows, _table(tasks, distinct, low, high), False), "counted")
    return looked_up(rows, _table(tasks, distinct, *ranges[-1]), True).withColumnRenamed("key", key)


def aligned_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers cut each document, with a digest of the groups.

    The tokenizers' files are in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names.
    """
    out = aligned(read_table(spark, sf_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
