"""Language identification on made-up languages, and its letter sequences against plain counting."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from panelindex.llm import languages


def counted(text: str) -> Counter:
    out, edge = Counter(), "\1"
    for word in "".join(c.lower() if c.isalpha() else " " for c in text).split():
        padded = edge + word + edge
        out.update(word)
        out.update(padded[k : k + 2] for k in range(len(padded) - 1))
        out.update(padded[k : k + 3] for k in range(len(padded) - 2))
    return out


def test_sequences_equal_plain_counting():
    texts = ["", "a", "Ab, ab! ß2É", "\0x y", "東京 タワー Ωμέγα", " - ", "one-two\nthree"]
    text, value, times = languages.sequences(pa.array(texts))
    for k, said in enumerate(texts):
        own = {"".join(chr(c) for c in (v >> 42, v >> 21 & 0x1FFFFF, v & 0x1FFFFF) if c): n for t, v, n in zip(text, value.tolist(), times.tolist(), strict=True) if t == k}
        assert own == counted(said)


def test_languages_are_told_apart(spark):
    rnd = random.Random(8)
    parts = {"aa": ("ka", "lo", "mi", "ta"), "bb": ("sch", "ung", "ei", "ta"), "cc": ("ция", "на", "по", "ст")}
    rows = []
    for k in range(300):
        lang = ("aa", "bb", "cc")[k % 3]
        words = ["".join(rnd.choice(parts[lang]) for _ in range(rnd.randint(1, 3))) for _ in range(rnd.randint(3, 60))]
        rows.append((k, " ".join(words), lang))
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "bb"), (902, rows[0][1], None), (None, "kalo", "aa"), (903, "x " * 2_000_000, None)], "doc_id long, text string, lang string")
    known = languages.learnt(docs, F.col("doc_id") < 150)
    assert known.languages == ["aa", "bb", "cc"]
    got = {r["doc_id"]: r for r in languages.identified(docs.withColumn("language", F.lit("old")), known).collect()}
    assert all(got[k]["language"] == lang for k, _, lang in rows if k >= 150)
    assert {(got[k]["language"], got[k]["language_fit"]) for k in (900, 901)} == {("und", 0.0)} and got[902]["language"] == "aa"
    assert all(0 <= r["language_fit"] <= 1 for r in got.values()) and len(got) == len(rows) + 5
    nothing = languages.learnt(docs.limit(0), F.lit(True))
    assert {r["language"] for r in languages.identified(docs, nothing).collect()} == {"und"}
