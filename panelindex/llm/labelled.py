"""Training samples of labelled texts, and logistic regression."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelindex.llm.stored import stored
from panelindex.llm.words import ALPHANUMERIC, map_texts, runs, words

#: Models learn from at most so many labelled texts; which, depends on the hash of their ids alone.
SAMPLE_ROWS = 16_000


def fold(key: str, folds: int) -> Column:
    """A number from 0 to folds - 1 for each id, from the CRC-32 of its text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int = SAMPLE_ROWS, key: str = "doc_id") -> DataFrame:
    """(text, label) of at most `rows` labelled texts whose id satisfies `learn`, in a stored table.

    Ids without a label, or with contradicting ones, are left out. Of near copies one text stays, as
    else their common words would look like signs of their label: of texts with the same least hash
    of three words in a row, that with the smallest id.
    """

    def mark(part: pa.RecordBatch, texts: pa.Array) -> dict:
        found = words(texts, ALPHANUMERIC)
        value = runs(found.value, 3)
        least = [int(value[a : b - 2].min() >> np.uint64(1)) if b - a > 2 else -1 - int(i or 0) for a, b, i in zip(found.first, found.first[1:], part.column(0).to_pylist(), strict=False)]
        return {"id": part.column(0), "mark": pa.array(least, pa.int64()), "text": texts, "label": part.column("label")}

    known = labels.where(learn & F.col(label).isNotNull()).groupBy(key).agg(F.min(label).alias("label"), F.max(label).alias("_most"))
    known = known.where("label = _most").orderBy(F.xxhash64(key), key).limit(rows).select(key, F.col("label").cast("int"))
    sample = docs.select(key, "text").join(F.broadcast(known), key).select(F.col(key).cast("long").alias("id"), "text", "label")
    sample = stored(map_texts(sample, "text", mark, "id long, mark long, text string, label int"), "sample")
    first = sample.groupBy("mark").agg(F.min("id").alias("id"))
    return stored(sample.join(F.broadcast(first), ["mark", "id"], "left_semi").select("text", "label"), "sample")


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression of y on the columns of x and a constant, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    keep = np.diag([penalty] * (len(w) - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep + 1e-9 * np.eye(len(w)), x.T @ (y - p) - keep @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w
