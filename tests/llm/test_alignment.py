"""Alignment of two tokenizers against one token after another, on small odd texts."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from panelindex.llm import alignment

TEXTS = [None, "", " ", "the cat sat", "the cat sat", "Größe 東京 🙂🙂\n\n\tend", "a▁b", "x" + " " * 900, "</s> <|endoftext|> <0x41>", "ab" * 700, "a\0b", "Naïve  cafés, the cat", "the cat "]


@pytest.fixture(scope="module")
def want():
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text."""
    folder = os.environ["TOKENIZER_DIR"]
    whole = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    code = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    groups = []
    for text in TEXTS:
        own, ends, last = [], [], 0
        if text:
            a = [(i, len(bytes(code[c] for c in whole.id_to_token(i)))) for i in whole.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
            if b"".join(p for _, p in b) == (" " + text).encode():
                sides = [(np.array([i for i, _ in side]), np.cumsum([n if isinstance(n, int) else len(n) for _, n in side])) for side in (a, b)]
                ends = sorted(set(sides[0][1].tolist()) & set(sides[1][1].tolist()))
        for end in ends:
            own.append([ids[(at > last) & (at <= end)].tolist() for ids, at in sides])
            last = end
        groups.append(own)
    count = Counter(pair for own in groups for pair in {(a, b) for x, y in own for a in x for b in y})
    out = []
    for own in groups:
        linked = [(a, b) for x, y in own for a in x for b in y]
        best = sum(count[a, b] == max(n for (first, _), n in count.items() if first == a) for a, b in linked)
        said = ";".join("|".join(",".join(map(str, side)) for side in sides) for sides in own)
        out.append((sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(linked), best, sum(count[p] for p in linked), said))
    return out


@pytest.mark.parametrize("table", [8_000_000, 40])
def test_alignment_equals_one_token_after_another(spark, monkeypatch, want, table):
    monkeypatch.setattr(alignment, "TABLE_PAIRS", table)
    docs = spark.createDataFrame([(k if k else None, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, key string").repartition(3)
    got = {r["doc_id"] or 0: tuple(r)[1:] for r in alignment.aligned(docs, os.environ["TOKENIZER_DIR"]).collect()}
    assert [got[k] for k in range(len(TEXTS))] == want


def test_pairs_are_numbered_without_gaps():
    keys = np.random.default_rng(1).choice(1 << 32, 50_000, replace=False)
    numbers = alignment.PairHash.of(keys[:40_000])
    assert sorted(numbers.number(keys[:40_000]).tolist()) == list(range(40_000))
    assert numbers.number(keys[40_000:]).max() < 40_000
    assert len(alignment.PairHash.of(keys[:0]).number(keys[:5])) == 5


def test_vectors_are_added_in_a_tree(spark):
    rows = [(k % 2, k, [k, 1]) for k in range(100)]
    sums = alignment.tree_sum(spark.createDataFrame(rows, "slice long, part long, counts array<long>")).collect()
    assert {r["slice"]: r["counts"] for r in sums} == {0: [2450, 50], 1: [2500, 50]}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.aligned(docs, os.environ["TOKENIZER_DIR"]).count() == 0
