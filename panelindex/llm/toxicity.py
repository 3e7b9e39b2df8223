"""Toxic passages as maximum-scoring segments of a text.

Each word weighs the log-odds of its use in toxic against clean texts (once a text), with a Dirichlet
prior that draws rare words to zero, less a small cost, so that ordinary text scores below zero. A linear-time
scan (Ruzzo and Tompa) finds all maximal segments of a text. Chance gives long texts high segments
too: by extreme-value statistics a segment of score S in n words has evidence lambda S - ln(K n),
where lambda and K follow from clean texts. A text's evidence is the sum over its significant
segments, and a logistic curve makes it a probability.

How strong the prior is, and how sure a word's log-odds must be, is chosen by cross-validation among the
texts that the model learns from.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelindex.llm.labelled import fold, labelled_sample, logistic
from panelindex.llm.stored import read_table, stored
from panelindex.llm.words import ALPHANUMERIC, filter_texts, map_texts, words

#: The choices for the prior's weight in words, and for the standard errors by which a word's log-odds must differ from zero.
CHOICES = [(prior, sure) for prior in (10_000.0, 100_000.0) for sure in (2.0, 2.5, 3.0)]
FOLDS = 3
WORD_COST = 0.1
TOXIC = 0.7
_FILTER = 1 << 20


class Toxicity(NamedTuple):
    word: np.ndarray  # sorted hashes of words that speak for toxicity
    weight: np.ndarray
    rate: float  # lambda
    size: float  # K
    curve: np.ndarray  # of the logistic regression on the evidence


def segments(place: np.ndarray, weight: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """All maximal segments (first place, last place, score), best or not, in linear time.

    The words at `place`, ascending, have a positive `weight`; every word between them costs `cost`.
    Ties go to the shorter segment.
    """
    found: list[tuple[float, float, int, int]] = []  # total before, total after, first, last
    lower: list[int] = []  # of each, the closest earlier one with a lower total before, or -1
    total, at = 0.0, 0
    for p, w in zip(place.tolist(), weight.tolist(), strict=True):
        total -= cost * (p - at)
        own, k = (total, total + w, p, p), len(found) - 1
        total, at = total + w, p + 1
        while True:
            while k >= 0 and found[k][0] >= own[0]:
                k = lower[k]
            if k < 0 or found[k][1] >= own[1]:
                found.append(own)
                lower.append(k)
                break
            own, before = (found[k][0], own[1], found[k][2], own[3]), lower[k]
            del found[k:], lower[k:]
            k = before
    return [(first, last, after - before) for before, after, first, last in found]


def _segments_of(texts: pa.Array, word: np.ndarray, weight: np.ndarray):
    """The words of the texts, and of each text its segments."""
    found = words(texts, ALPHANUMERIC)
    maybe = np.zeros(_FILTER, bool)
    maybe[word & np.uint64(_FILTER - 1)] = True
    at = np.flatnonzero(maybe[found.value & np.uint64(_FILTER - 1)])
    known = np.searchsorted(word, found.value[at])
    hit = np.append(word, np.uint64(0))[known] == found.value[at]
    at, known = at[hit], known[hit]
    cut = np.searchsorted(at, found.first)
    return found, [segments(at[a:b] - first, weight[known[a:b]], WORD_COST) if b > a else [] for a, b, first in zip(cut[:-1], cut[1:], found.first, strict=False)]


class _Words(NamedTuple):
    """What the toxic and clean texts of a sample use, each word once a text."""

    word: np.ndarray  # sorted hashes
    toxic: np.ndarray
    clean: np.ndarray
    all_toxic: int
    all_clean: int

    def weights(self, prior_words: float, sure: float) -> tuple[np.ndarray, np.ndarray, float]:
        """Words with significant positive log-odds, their weights, and lambda."""
        often = self.toxic >= 3
        word, toxic, clean = self.word[often], self.toxic[often], self.clean[often]
        prior = prior_words * (toxic + clean) / (self.all_toxic + self.all_clean) if len(word) else toxic
        odds = lambda x, total: np.log((x + prior) / (total + prior_words - x - prior))
        weight = odds(toxic, self.all_toxic) - odds(clean, self.all_clean)
        own = (weight > 2 * WORD_COST) & (weight > sure * np.sqrt(1 / (toxic + prior) + 1 / (clean + prior)))
        word, weight, share = word[own], weight[own] - WORD_COST, (clean[own] + 0.5) / max(self.all_clean, 1)
        low, high = 1e-6, 50.0
        for _ in range(80):  # the rate at which the mean of exp(rate * score) is 1 over clean words
            rate = (low + high) / 2
            mean = (share * np.exp(np.minimum(rate * weight, 500))).sum() + max(0.0, 1 - share.sum()) * np.exp(-rate * WORD_COST)
            low, high = (rate, high) if mean < 1 else (low, rate)
        return word, weight, low


def _word_uses(sample: DataFrame) -> list[_Words]:
    """The uses in all folds but each one, and at last in all of them."""

    def count(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        found = words(texts, ALPHANUMERIC)
        owner = np.repeat(np.arange(len(texts)), np.diff(found.first))
        order = np.lexsort((found.value, owner))
        owner, own = owner[order], found.value[order]
        new = np.append(True, (own[1:] != own[:-1]) | (owner[1:] != owner[:-1]))[: len(own)]
        label, fold = (rows.column(c).to_numpy(zero_copy_only=False)[owner[new]] for c in ("label", "fold"))
        value, at = np.unique(own[new], return_inverse=True)
        at = at * FOLDS + fold
        n = {"toxic": np.bincount(at, label > 0, FOLDS * len(value)), "uses": np.bincount(at, minlength=FOLDS * len(value))}
        return {"word": value.view(np.int64)} | {f"{c}{k}": x[k::FOLDS].astype(np.int64) for c, x in n.items() for k in range(FOLDS)}

    names = [f"{c}{k}" for c in ("toxic", "uses") for k in range(FOLDS)]
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]
    uses = stored(map_texts(sample, "text", count, "word long, " + ", ".join(f"{c} long" for c in names)).groupBy("word").agg(*sums), "word-uses")
    total = uses.agg(*sums).first()
    often = uses.where(" + ".join(names[:FOLDS]) + " >= 3").toPandas()
    word = often["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(word)
    out = []
    for left_out in range(FOLDS + 1):
        within = lambda c: [f"{c}{k}" for k in range(FOLDS) if k != left_out]
        toxic, uses_ = (often[within(c)].sum(axis=1).to_numpy(float)[order] for c in ("toxic", "uses"))
        all_toxic, all_uses = (sum(total[c] for c in within(name)) for name in ("toxic", "uses"))
        out.append(_Words(word[order], toxic, uses_ - toxic, all_toxic, all_uses - all_toxic))
    return out


def _evidence(scores: np.ndarray, n_words: int, rate: float, size: float) -> float:
    return float(np.maximum(0, rate * scores - np.log(max(1.0, size * n_words))).sum())


def _shape(evidence: np.ndarray) -> np.ndarray:
    return np.column_stack([evidence > 0, np.log1p(evidence)]).astype(float)


def _calibrated(label: np.ndarray, n_words: np.ndarray, scores: list, rate: np.ndarray) -> tuple[float, np.ndarray, float]:
    """K, the curve, and its mean log-loss on texts with these segments' scores and rates."""
    clean = (label == 0) & (n_words > 0)
    top = np.array([max(x, default=0.0) for x in scores])[clean]
    # Gumbel: the mean of lambda S - ln n is ln K plus Euler's constant
    size = float(np.exp((rate[clean] * top - np.log(n_words[clean])).mean() - np.euler_gamma)) if clean.any() else 1.0
    shape = _shape(np.array([_evidence(np.array(s), n, r, size) for s, n, r in zip(scores, n_words, rate, strict=True)]))
    curve = logistic(shape, label)
    logit = np.clip(np.column_stack([shape, np.ones(len(shape))]) @ curve, -30, 30)
    return size, curve, float(np.log1p(np.exp(np.where(label > 0, -logit, logit))).mean())


def fit(sample: DataFrame) -> Toxicity:
    """Learn from (text, label), label 1 for toxic. Without texts of both kinds every score is alike."""
    sample = sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int"))
    uses = _word_uses(sample)
    # per choice the weights without each fold, and last those from all texts
    weights = [[own.weights(*choice) for own in uses] for choice in CHOICES]

    def score(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        fold = rows.column("fold").to_numpy(zero_copy_only=False)
        out = {"label": rows.column("label"), "fold": rows.column("fold")}
        for c, models in enumerate(weights):
            by_model = [_segments_of(texts, word, weight) for word, weight, _ in models]
            out["n"] = np.diff(by_model[0][0].first)
            scores = lambda model_of: pa.array([[s for _, _, s in by_model[m][1][k]] for k, m in enumerate(model_of)], pa.list_(pa.float64()))
            out |= {f"apart{c}": scores(fold), f"whole{c}": scores(np.full(len(fold), FOLDS))}
        return out

    columns = ", ".join(f"apart{c} array<double>, whole{c} array<double>" for c in range(len(CHOICES)))
    seen = map_texts(sample, "text", score, f"label int, fold int, n long, {columns}").toPandas()
    if not len(seen):
        return Toxicity(*weights[0][-1], 1.0, np.zeros(3))
    label, n, fold = seen["label"].to_numpy(float), seen["n"].to_numpy(float), seen["fold"].to_numpy()
    loss = [_calibrated(label, n, seen[f"apart{c}"], np.array([m[2] for m in models])[fold])[2] for c, models in enumerate(weights)]
    best = int(np.argmin(loss))
    word, weight, rate = weights[best][-1]
    size, curve, _ = _calibrated(label, n, seen[f"whole{best}"], np.full(len(seen), rate))
    return Toxicity(word, weight, rate, size, curve)


def judged(texts: pa.Array, m: Toxicity) -> tuple[np.ndarray, list[list[str]]]:
    """The toxicity of each text, and the texts of its significant segments."""
    found, own = _segments_of(texts, m.word, m.weight)
    evidence, passages = np.zeros(len(texts)), [[] for _ in range(len(texts))]
    for k, (segments_of_text, n, first) in enumerate(zip(own, np.diff(found.first), found.first, strict=False)):
        for a, b, score in segments_of_text:
            if (e := _evidence(np.array([score]), n, m.rate, m.size)) > 0:
                evidence[k] += e
                said = found.data[found.start[first + a] : found.end[first + b]].tobytes()
                passages[k].append(said.replace(b"\0", b" ").decode("utf-8", "replace"))
    shape = np.column_stack([_shape(evidence), np.ones(len(evidence))])
    return 1 / (1 + np.exp(-np.clip(shape @ m.curve, -30, 30))), passages


def scored(docs: DataFrame, model: Toxicity, text: str = "text") -> DataFrame:
    """`docs` without the text column, with toxicity (0 to 1) and toxic_passages (the texts of segments).

    Only significant segments are passages. Null and empty texts have no passages and the score of
    a text without evidence. All other columns are kept; a column of one of the new names is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "toxicity", "toxic_passages")]
    sent = docs.sparkSession.sparkContext.broadcast(model)
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)

    def score(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        toxicity, passages = judged(texts, sent.value)
        return {c: rows.column(c) for c in kept} | {"toxicity": toxicity, "toxic_passages": pa.array(passages, pa.list_(pa.string()))}

    return map_texts(docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text)), text, score, f"{fields}, toxicity double, toxic_passages array<string>")


def without_toxic(docs: DataFrame, model: Toxicity, text: str = "text") -> DataFrame:
    """The rows of `docs` whose texts aren't toxic, with all columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, text, lambda texts: judged(texts, sent.value)[0] < TOXIC)


def learnt(docs: DataFrame, labels: DataFrame) -> Toxicity:
    """The model from the labelled texts outside the held-out third."""
    return fit(labelled_sample(docs, labels, "toxic", fold("doc_id", 3) != 1))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is, and the passages that make it so."""
    docs = read_table(spark, sf_dir, "documents")
    out = scored(docs.select("doc_id", "text"), learnt(docs, read_table(spark, sf_dir, "labels")))
    held_out, toxic = F.coalesce(fold("doc_id", 3) == 1, F.lit(False)), (F.col("toxicity") >= TOXIC).cast("int")
    return out.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), toxic.alias("predicted"), "toxic_passages")
