"""The language of a text, from the ranks of its most frequent letter sequences.

A profile lists the most frequent sequences of one to three letters of a language, in order of their
frequency; word edges count as a letter. A text is ranked the same way, and each language gets the sum
of how far out of place the text's sequences are in its profile (Cavnar and Trenkle). The language with
the smallest sum is the text's.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelindex.llm.labelled import fold
from panelindex.llm.stored import read_table, stored
from panelindex.llm.words import map_texts

#: A profile, and the ranked part of a text, have so many sequences.
RANKS = 400
#: Profiles are learnt from at most so many texts of each language; which, depends on the hash of their ids alone.
PROFILE_TEXTS = 4_000
UNKNOWN = "und"
_EDGE = 1


class Profiles(NamedTuple):
    languages: list[str]
    sequence: np.ndarray  # sorted
    rank: np.ndarray  # of each sequence in each language, infinite if its profile lacks it


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, sequence, times) for each text, by text.

    A sequence holds up to three code points of 21 bits each, with 1 for a word's edge. Upper and lower
    case are the same.
    """
    low = pc.utf8_lower(texts)
    size = pc.utf8_length(low).to_numpy(zero_copy_only=False).astype(np.int64)
    said = np.frombuffer("".join(low.to_pylist()).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(size)), size + 1)  # with an edge before each text
    letter = np.zeros(len(owner) + 1, np.uint32)
    letter[np.arange(len(said)) + np.repeat(np.arange(len(size)), size) + 1] = np.where(_letters()[said], said, 0)
    owner = np.append(owner, len(size))
    inside = letter != 0
    kept = inside | np.append(True, inside[:-1])
    letter, owner = letter[kept], owner[kept]

    used = np.zeros(0x110000, bool)
    used[letter] = True
    used[0] = False
    points = np.append([0, _EDGE], np.flatnonzero(used))
    digit = np.full(0x110000, 1, np.int64)
    digit[points[2:]] = np.arange(2, len(points))
    d, base = digit[letter], len(points)
    one = np.flatnonzero(d > 1)
    after, before = d[one] * base + d[one + 1], d[one - 1] * base + d[one]  # the first and last place are edges
    first = d[one - 1] == 1
    each = owner[one] * base**3
    found = np.concatenate([each + d[one], each + after, (each + before)[first], each + before * base + d[one + 1]])
    found.sort()
    new = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
    times = np.diff(np.append(new, len(found)))
    text, value = np.divmod(found[new], base**3)
    value = (points[value // base**2] << 42) | (points[value // base % base] << 21) | points[value % base]
    return text, value, times


def ranked(text: np.ndarray, value: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, sequence, rank) of the RANKS most frequent sequences of each text.

    Sequences that are equally frequent share the mean of their ranks.
    """
    order = np.lexsort((-times, text))
    text, value, times = text[order], value[order], times[order]
    place = np.arange(len(text)) - np.searchsorted(text, text)
    new = np.flatnonzero(np.append(True, (times[1:] != times[:-1]) | (text[1:] != text[:-1]))) if len(text) else np.zeros(0, np.int64)
    alike = np.diff(np.append(new, len(text)))
    rank = np.repeat(place[new] + (alike - 1) / 2, alike)
    top = place < RANKS
    return text[top], value[top], rank[top]


def judged(texts: pa.Array, known: Profiles) -> tuple[list[str], np.ndarray]:
    """The language of each text, and how well the text fits its profile, from 0 to 1.

    Texts without letters are UNKNOWN and fit nothing. Of equally near languages the first by name wins.
    """
    text, value, rank = ranked(*sequences(texts))
    count = np.bincount(text, minlength=len(texts))
    if not known.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    at = np.minimum(np.searchsorted(known.sequence, value), len(known.sequence) - 1)
    place = np.where((known.sequence[at] == value)[:, None], known.rank[at], np.inf)
    apart = np.array([np.bincount(text, np.minimum(np.abs(own - rank), RANKS), len(texts)) for own in place.T])
    language = [known.languages[k] if n else UNKNOWN for k, n in zip(apart.argmin(axis=0), count, strict=True)]
    return language, np.where(count > 0, 1 - apart.min(axis=0) / np.maximum(count, 1) / RANKS, 0.0)


def learnt(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", language: str = "lang") -> Profiles:
    """The profile of each language, from the texts of `docs` that satisfy `learn` and name their language."""
    named = docs.where(learn & F.col(language).isNotNull() & F.col(text).isNotNull())
    first = Window.partitionBy("lang").orderBy("order", "id")
    some = named.select(F.col(key).alias("id"), F.col(language).alias("lang"), F.xxhash64(key).alias("order"))
    some = some.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= PROFILE_TEXTS).select("id", "lang").distinct()
    texts = named.select(F.col(key).alias("id"), F.col(language).alias("lang"), F.col(text).alias("text")).join(some, ["id", "lang"], "left_semi")

    def count(rows: pa.RecordBatch, said: pa.Array) -> dict:
        text, value, times = sequences(said)
        lang, name = np.unique(rows.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        order = np.lexsort((value, name[text]))
        own, value, times = name[text][order], value[order], times[order]
        new = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (own[1:] != own[:-1]))) if len(own) else np.zeros(0, np.int64)
        return {"lang": lang[own[new]], "sequence": value[new], "times": np.add.reduceat(times, new) if len(new) else new}

    counts = map_texts(texts, "text", count, "lang string, sequence long, times long").groupBy("lang", "sequence").agg(F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "sequence")) - 1
    top = stored(counts.withColumn("rank", place).where(F.col("rank") < RANKS), "profiles").toPandas()
    languages, sequence = sorted(top["lang"].unique()), np.unique(top["sequence"].to_numpy(np.int64))
    rank = np.full((len(sequence), len(languages)), np.inf)
    rank[np.searchsorted(sequence, top["sequence"]), np.searchsorted(languages, top["lang"])] = top["rank"]
    return Profiles(languages, sequence, rank)


def identified(docs: DataFrame, known: Profiles, text: str = "text") -> DataFrame:
    """`docs` without the text column, with language and language_fit (0 to 1).

    Null texts and texts without a letter are UNKNOWN, with a fit of 0; so are all texts if no language is
    known. Other columns are kept; a column of one of the new names is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "language", "language_fit")]
    sent = docs.sparkSession.sparkContext.broadcast(known)
    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)

    def name(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        language, fit = judged(texts, sent.value)
        return {c: rows.column(c) for c in kept} | {"language": pa.array(language, pa.string()), "language_fit": fit}

    return map_texts(docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text)), text, name, f"{fields}language string, language_fit double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learnt from four fifths of those that name theirs."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    out = identified(docs.select("doc_id", "text"), learnt(docs, ~held_out))
    return out.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_fit").alias("score"))
