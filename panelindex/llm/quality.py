"""A quality classifier that learns which passages decide: attention-based multiple-instance learning.

Labels belong to whole texts, but junk often fills only a part of one. So a text is a bag of passages
of 100 words. Each passage is encoded from its form (letters, symbols, digits, repeats, lengths); a
gated attention net weighs the passages, and the weighted mean of their encodings gives the score.
Encoder, attention and classifier are learnt together, from the labels of texts alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelindex.llm.labelled import fold, labelled_sample
from panelindex.llm.stored import read_table
from panelindex.llm.words import UNSPACED, filter_texts, map_texts, words

PASSAGE = 100
HIDDEN = 16
STEPS = 250
GOOD = 0.3

#: Kinds of bytes whose shares describe a passage.
_KINDS = np.full(256, 7)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:!?'\"()-", bytes(range(128, 256)))):
    _KINDS[list(_bytes)] = _kind
FEATURES = 8 + 9


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, description) of every passage. A text without words has one empty passage."""
    found = words(texts, UNSPACED)
    count = np.diff(found.first)
    parts = np.maximum(1, -(-count // PASSAGE))
    owner = np.repeat(np.arange(len(texts)), parts)
    begin = np.cumsum(parts) - parts
    word_owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(found.value)) - found.first[word_owner]
    own = begin[word_owner] + place // PASSAGE
    n = np.bincount(own, minlength=len(owner)).astype(float)
    size = (found.end - found.start).astype(float)

    at = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    kinds = _KINDS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]]
    head = np.flatnonzero(place % PASSAGE == 0)
    edges = np.append(at[:-1] - at[0], found.start[head[place[head] > 0]]) if len(head) else at[:-1] - at[0]
    lengths = np.diff(np.append(np.sort(edges), len(kinds)))
    shares = np.bincount(np.repeat(np.arange(len(owner)), lengths) * 8 + kinds, minlength=8 * len(owner)).reshape(-1, 8)
    shares = shares / np.maximum(1, shares.sum(1, keepdims=True))

    per_word = lambda x: np.bincount(own, x, len(owner)) / np.maximum(1, n)
    same = [np.append(np.zeros(min(k, len(own))), (found.value[k:] == found.value[:-k]) & (word_owner[k:] == word_owner[:-k])) for k in (1, 2, 3)]
    order = np.lexsort((found.value, word_owner))
    again = np.zeros(len(own))
    again[order[1:]] = (found.value[order[1:]] == found.value[order[:-1]]) & (word_owner[order[1:]] == word_owner[order[:-1]])
    mean = per_word(size)
    spread = np.sqrt(np.maximum(0, per_word(size**2) - mean**2))
    rest = [np.log1p(n), np.log1p(count[owner]), np.log1p(mean), np.log1p(spread), per_word(size <= 3), *map(per_word, same), per_word(again)]
    return owner, np.column_stack([shares, *rest]).astype(np.float32)


def _forward(x: np.ndarray, owner: np.ndarray, w: dict[str, np.ndarray]):
    """Scores of the texts, and what the gradient needs. `owner` ascends from 0 without gaps."""
    begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    code, content, gate = np.tanh(x @ w["code"]), np.tanh(x @ w["content"]), 1 / (1 + np.exp(-np.clip(x @ w["gate"], -30, 30)))
    energy = (content * gate) @ w["attention"]
    share = np.exp(energy - np.maximum.reduceat(energy, begin)[owner])
    share /= np.add.reduceat(share, begin)[owner]
    bag = np.add.reduceat(share[:, None] * code, begin)
    return 1 / (1 + np.exp(-np.clip(bag @ w["out"] + w["bias"], -30, 30))), share, bag, code, content, gate, begin


def learn(owner: np.ndarray, x: np.ndarray, label: np.ndarray, steps: int = STEPS) -> Model:
    """Fit by Adam on all passages of the sample at once, from a fixed start."""
    mean, scale = x.mean(0), x.std(0) + 1e-3
    x = np.column_stack([np.clip((x - mean) / scale, -8, 8), np.ones(len(x))]).astype(np.float32)
    random = np.random.default_rng(7)
    shapes = {"code": (x.shape[1], HIDDEN), "content": (x.shape[1], HIDDEN), "gate": (x.shape[1], HIDDEN), "attention": HIDDEN, "out": HIDDEN, "bias": 1}
    w = {k: (random.normal(0, 0.3, s)).astype(np.float32) for k, s in shapes.items()}
    moved, squared = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        p, share, bag, code, content, gate, begin = _forward(x, owner, w)
        off = (p - label) / len(label)
        to_bag = (off[:, None] * w["out"])[owner]
        to_share = (code * to_bag).sum(1)
        to_energy = share * (to_share - np.add.reduceat(share * to_share, begin)[owner])
        to_both = to_energy[:, None] * w["attention"]
        slope = {
            "code": x.T @ (share[:, None] * to_bag * (1 - code**2)),
            "content": x.T @ (to_both * gate * (1 - content**2)),
            "gate": x.T @ (to_both * content * gate * (1 - gate)),
            "attention": (content * gate).T @ to_energy,
            "out": bag.T @ off,
            "bias": off.sum(keepdims=True),
        }
        for k in w:
            g = slope[k] + 1e-5 * w[k]
            moved[k] += 0.1 * (g - moved[k])
            squared[k] += 0.01 * (g * g - squared[k])
            w[k] = (w[k] - 0.03 * (moved[k] / (1 - 0.9**step)) / (np.sqrt(squared[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return Model(mean, scale, w)


def fit(sample: DataFrame) -> Model | None:
    """Learn from (text, label), label 1 for good; None without texts."""

    def describe(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        owner, x = passages(texts)
        at = np.searchsorted(owner, np.arange(len(texts) + 1))
        own = [x[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
        return {"label": rows.column("label"), "passages": pa.array(own, pa.binary())}

    # in a fixed order, so that the same sample gives the same model
    bags = map_texts(sample, "text", describe, "label int, passages binary").orderBy(F.xxhash64("passages"), "label").toPandas()
    if bags.empty:
        return None
    each = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in bags["passages"]]
    owner = np.repeat(np.arange(len(each)), [len(x) for x in each])
    return learn(owner, np.concatenate(each), bags["label"].to_numpy(np.float32))


def judged(texts: pa.Array, model: Model | None) -> tuple[np.ndarray, np.ndarray]:
    """The quality of each text, and the number of the passage that weighed most."""
    if model is None:
        return np.full(len(texts), 0.5), np.zeros(len(texts), np.int64)
    owner, x = passages(texts)
    x = np.column_stack([np.clip((x - model.mean) / model.scale, -8, 8), np.ones(len(x))]).astype(np.float32)
    p, share, *_, begin = _forward(x, owner, model.weights)
    top = np.lexsort((-share, owner))[begin] - begin
    return p.astype(float), top


def scored(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """`docs` without the text column, with quality (0 to 1) and main_passage.

    main_passage is the number of the passage of 100 words with the largest weight, from 0. Null and
    empty texts are scored as one empty passage. A column of one of the new names is replaced.
    Without a model every score is 0.5.
    """
    kept = [c for c in docs.columns if c not in (text, "quality", "main_passage")]
    sent = docs.sparkSession.sparkContext.broadcast(model)
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)

    def score(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        quality, top = judged(texts, sent.value)
        return {c: rows.column(c) for c in kept} | {"quality": quality, "main_passage": top}

    return map_texts(docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text)), text, score, f"{fields}, quality double, main_passage long")


def good_texts(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """The rows of `docs` that are good enough as training text, with all columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, text, lambda texts: judged(texts, sent.value)[0] >= GOOD)


def learnt(docs: DataFrame, labels: DataFrame) -> Model | None:
    """The model from the labelled texts outside the held-out fifth."""
    return fit(labelled_sample(docs, labels, "quality", fold("doc_id", 5) != 0))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How good each document is as training text."""
    docs = read_table(spark, sf_dir, "documents")
    out = scored(docs.select("doc_id", "text"), learnt(docs, read_table(spark, sf_dir, "labels")))
    held_out, good = F.coalesce(fold("doc_id", 5) == 0, F.lit(False)), (F.col("quality") >= GOOD).cast("int")
    return out.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), good.alias("predicted"), "main_passage")
