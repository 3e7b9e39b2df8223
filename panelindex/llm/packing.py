"""Packing tokenised documents into training sequences of several lengths, without padding.

Documents go to tiers by their length: contexts of 2048, 1024, 512 and 256 tokens. A document longer than
the longest context fills whole windows first, and its rest goes to a tier. A window takes the longest
document of its tier that is left; its gap is filled with the longest documents of shorter tiers that
fit, and at last with the head of one that doesn't, whose tail stays for a later window. So every window is
full. What is left at the end of a partition makes sequences whose lengths are powers of two.

Windows are grouped into steps with the same context and the same number of tokens, so that no
device waits for another. Partitions are packed on their own; nothing is shuffled.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelindex.llm.stored import read_table
from panelindex.llm.tokens import byte_encoder, byte_vocabulary
from panelindex.llm.words import slices, strings

TIERS = (256, 512, 1024, 2048)
END_TOKEN = 1
STEP_TOKENS = 32 * 2048
#: Tokens that wait in a task for a window that they fit into.
WAITING_TOKENS = 2_000_000
SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, context int, step long, ids binary"


class Piece(NamedTuple):
    key: object
    start: int
    ids: np.ndarray
    total: int


class Packer:
    """Takes documents and gives full windows: lists of pieces."""

    def __init__(self):
        self.by_length: dict[int, list[Piece]] = defaultdict(list)
        self.lengths: list[int] = []  # those that have pieces, ascending
        self.waiting = 0

    def _put(self, piece: Piece) -> None:
        n = len(piece.ids)
        if n:
            if not self.by_length[n]:
                insort(self.lengths, n)
            self.by_length[n].append(piece)
            self.waiting += n

    def _take(self, place: int) -> Piece:
        n = self.lengths[place]
        piece = self.by_length[n].pop()
        if not self.by_length[n]:
            del self.lengths[place]
        self.waiting -= n
        return piece

    def add(self, key: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        longest = TIERS[-1]
        whole = len(ids) // longest * longest
        for start in range(0, whole, longest):
            yield [Piece(key, start, ids[start : start + longest], len(ids))]
        self._put(Piece(key, whole, ids[whole:], len(ids)))
        if self.waiting > WAITING_TOKENS:
            yield from self.windows(WAITING_TOKENS // 2)

    def windows(self, leave: int) -> Iterator[list[Piece]]:
        """Full windows from what waits, until at most `leave` tokens do, or too few to fill one."""
        while self.waiting > leave:
            context = next(t for t in TIERS if t >= self.lengths[-1])
            if self.waiting < context:
                break
            yield self._fill(context)

    def _fill(self, context: int) -> list[Piece]:
        window, gap = [], context
        while gap:
            place = bisect_right(self.lengths, gap) - 1
            if place >= 0:
                window.append(self._take(place))
            else:
                piece = self._take(0)
                window.append(piece._replace(ids=piece.ids[:gap]))
                self._put(piece._replace(start=piece.start + gap, ids=piece.ids[gap:]))
            gap -= len(window[-1].ids)
        return window

    def rest(self) -> Iterator[list[Piece]]:
        yield from self.windows(0)
        while self.waiting:
            yield self._fill(min(TIERS[-1], 1 << (self.waiting.bit_length() - 1)))


def packed(docs: DataFrame, tokenizer_dir: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents: key, start, length, doc_tokens, sequence_id, offset, context, step, ids.

    A document is its token ids and an end token. `start` counts the document's ids before the piece,
    `offset` those of the sequence. `ids` holds little-endian unsigned 32-bit ids. Every id lies in one
    piece. Null and empty texts are only the end token. Strings of control tokens are ordinary text.
    Rows with equal or null keys are documents of their own; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(byte_vocabulary(tokenizer_dir))

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(vocabulary.value)
        first = TaskContext.get().partitionId() << 36
        packer, made, of_context = Packer(), 0, defaultdict(int)
        steps: dict[tuple[int, int], int] = {}
        out: list[tuple] = []

        def note(window: list[Piece]) -> int:
            nonlocal made
            context = sum(len(p.ids) for p in window)
            step = steps.setdefault((context, of_context[context] * context // STEP_TOKENS), len(steps))
            of_context[context] += 1
            offset = 0
            for p in window:
                out.append((p.key, p.start, len(p.ids), p.total, first + made, offset, context, first + step, p.ids.astype("<u4").tobytes()))
                offset += len(p.ids)
            made += 1
            return context

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True))
            out.clear()
            kinds = [key_type, *[pa.int64()] * 5, pa.int32(), pa.int64(), pa.binary()]
            names = [key, *(c.split()[0] for c in SCHEMA.split(", "))]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        size, key_type = 0, pa.null()
        for part in parts:
            key_type, texts = part.schema.field(0).type, strings(part.column(1))
            for i, j in slices(texts):
                for name, said in zip(part.column(0).slice(i, j - i).to_pylist(), texts.slice(i, j - i).to_pylist(), strict=True):
                    ids = np.append(encode(said), np.uint32(END_TOKEN))
                    for window in packer.add(name, ids):
                        size += note(window)
                if size > WAITING_TOKENS:
                    yield batch()
                    size = 0
        for window in packer.rest():
            note(window)
        if out:
            yield batch()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(pack, f"`{key}` {kind}, {SCHEMA}")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids.

    The tokenizer's files are in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names.
    """
    pieces = packed(read_table(spark, sf_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step")
