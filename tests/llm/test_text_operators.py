"""The text operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from panelindex.llm import chat, decontamination, fingerprints, html_text, packing, quality, sharding, similarity_join, toxicity, warc
from panelindex.llm.components import components
from panelindex.llm.labelled import labelled_sample
from panelindex.llm.words import ALPHANUMERIC, slices, words
from panelindex.sources.store import new_run_dir


def prose(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(("ba", "ke", "lö", "mi", "nu", "ra")) for _ in range(rnd.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Odd rows: nulls, blanks, copies, near copies in a chain, a repeated row and a very long text."""
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "Only Four words here"), (5, "only four WORDS here"), (None, " ".join(prose(1, 40)))]
    base = prose(2, 120)
    for k in range(12):
        base = [*base[:k * 9], f"Edit{k}", *base[k * 9 + 1 :]]
        rows.append((10 + k, " ".join(base)))
    rows += [(30, rows[-1][1]), (30, rows[-1][1]), (7, " ".join(prose(3, 60_000)))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    return frame.withColumns({"class": F.lit("x"), "label": F.lit(1), "keys": F.lit(2.0)}).repartition(3)


def shingles(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall("[^\x20\x09-\x0d]+", low)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_groups_equal_brute_force(docs, texts):
    sets, group = [shingles(t) for _, t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((texts[k][0] for k, h in enumerate(group) if h == g and texts[k][0] is not None), default=None) for g in group}
    want = sorted(((i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group, strict=True)), key=str)
    got = similarity_join.similar_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == want
    kept = similarity_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted([1, 2, 3, 4, 7, 10, None], key=str)


@pytest.mark.parametrize("copies", [300, 900])
def test_groups_of_near_copies_take_rows_in_proportion(spark, monkeypatch, copies):
    rnd, base, rows = random.Random(copies), prose(7, 90), []
    for k in range(copies):
        own = list(base)
        for at in rnd.sample(range(90), rnd.randint(1, 5)):
            own[at] = f"edit{k}x{at}"
        rows.append((k, " ".join(own)))
    sets, group = [shingles(t) for _, t in rows], list(range(copies))
    for a, b in itertools.combinations(range(copies), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    written, store = {}, similarity_join.stored
    monkeypatch.setattr(similarity_join, "stored", lambda frame, label: written.setdefault(label, []).append(store(frame, label)) or written[label][-1])
    got = {r["doc_id"]: r["component_id"] for r in similarity_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert got == {k: group.index(g) for k, g in enumerate(group)}
    assert max(frame.count() for frames in written.values() for frame in frames) < 60 * copies


def test_near_copies_are_searched_once_and_not_with_each_of_their_lists(spark, monkeypatch):
    rnd, base, rows = random.Random(3), prose(8, 90), []
    for k in range(300):
        own = list(base)
        for at in rnd.sample(range(90), rnd.randint(1, 5)):
            own[at] = f"edit{k}x{at}"
        rows.append((k, " ".join(own)))
    dealt, deal = [], similarity_join.in_tiles
    monkeypatch.setattr(similarity_join, "in_tiles", lambda members: dealt.append(deal(members)) or dealt[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    groups = lambda: sorted(map(tuple, similarity_join.similar_groups(docs).select("doc_id", "component_id").collect()))
    whole = groups()
    assert 0 < dealt[0].count() <= 300
    monkeypatch.setattr(similarity_join, "CLUSTER_SETS", 20)  # now the lists are searched one by one
    assert groups() == whole and dealt[2].count() > 300


def test_sets_that_may_link_meet_in_a_tile(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "TILE_WEIGHT", 20_000)
    members = [(key, 100 * key + k, 9, 0 if k < 50 else k) for key in (1, 2) for k in range(80 if key == 1 else 50)]
    rows = similarity_join.in_tiles(spark.createDataFrame(members, "key long, class long, n int, root long")).collect()
    assert {r["key"] for r in rows} == {1}
    met = [(x["class"], y["class"]) for x in rows for y in rows if x["tile"] == y["tile"] and x["search"] and y["home"]]
    assert sorted(met) == [(x, y) for x in range(150, 180) for y in range(100, 180)]
    assert len({r["tile"] for r in rows}) == 10


def test_sets_with_a_similar_one_elsewhere_are_never_passed_over():
    draw = np.random.default_rng(5)
    sets = []
    for size in (5, 60, 64, 70, 127, 130, 900, 1100):
        whole = draw.integers(0, 1 << 63, size).astype(np.uint64)
        for _ in range(6):
            own = np.where(draw.random(size) < draw.choice([0.0, 0.05, 0.5]), draw.integers(0, 1 << 63, size).astype(np.uint64), whole)
            sets.append(np.unique(own[: size - int(draw.integers(0, max(1, size // 8)))]))
    root, home, search = draw.integers(0, 9, len(sets)), draw.random(len(sets)) < 0.7, draw.random(len(sets)) < 0.7
    size = np.array([len(x) for x in sets])
    parity = [similarity_join._parity(x, similarity_join.LIST_BITS) for x in sets]
    at = np.append(0, np.cumsum([len(x) for x in parity]))
    found = similarity_join.possible_ends(root, size, home, search, at, np.concatenate(parity))
    linked = np.zeros(len(sets), bool)
    for i in range(len(sets)):
        for j in range(len(sets)):
            both = len(np.intersect1d(sets[i], sets[j]))
            if search[i] and home[j] and root[i] != root[j] and 5 * both >= 4 * (size[i] + size[j] - both):
                linked[[i, j]] = True
    assert linked.sum() > 10 and found[linked].all() and not found.all()


def test_lists_that_share_a_component_make_a_cluster(spark, monkeypatch):
    members = [(1, 10, 5, 10), (1, 11, 5, 11), (2, 11, 5, 11), (2, 12, 5, 12), (3, 13, 5, 13), (3, 14, 5, 14), (4, 10, 5, 10), (4, 15, 5, 10)]
    frame = spark.createDataFrame(members, "key long, class long, n int, root long")
    found = lambda: sorted((r["key"], r["class"]) for r in similarity_join.in_clusters(frame).collect())
    assert found() == [(10, 10), (10, 11), (10, 12), (13, 13), (13, 14)]
    monkeypatch.setattr(similarity_join, "CLUSTER_SETS", 2)
    assert found() == [(1, 10), (1, 11), (2, 11), (2, 12), (13, 13), (13, 14)]


def test_long_lists_are_split_with_the_sets_before(spark, docs, monkeypatch):
    whole = sorted(map(tuple, similarity_join.similar_groups(docs).select("doc_id", "component_id").collect()), key=str)
    monkeypatch.setattr(similarity_join, "RANGE_SETS", 50)
    keys = spark.range(3000).select(F.lit(1).cast("long").alias("key"), F.shiftleft(F.col("id") % 3 + 9, 31).alias("at"), F.xxhash64("id").alias("class"))
    rows = similarity_join.in_ranges(keys.unionByName(keys.limit(9).withColumn("key", F.lit(2).cast("long")))).collect()
    order = sorted((r["at"], r["class"]) for r in rows if r["key"] == 1 and not r["carried"])
    assert len(order) == 3000 and {r["range"] for r in rows if r["key"] == 2} == {0}
    ranges = {}
    for r in rows:
        if r["key"] == 1:
            ranges.setdefault(r["range"], []).append((r["at"], r["class"], r["carried"]))
    assert len(ranges) > 20 and max(map(len, ranges.values())) < 1000
    for own in map(sorted, ranges.values()):
        first = order.index(own[0][:2])
        assert [x[:2] for x in own] == order[first : first + len(own)] and sum(x[2] for x in own) <= similarity_join.NEIGHBOURS
    monkeypatch.setattr(similarity_join, "RANGE_SETS", 2)
    monkeypatch.setattr(similarity_join, "NEIGHBOURS", 1)
    assert sorted(map(tuple, similarity_join.similar_groups(docs).select("doc_id", "component_id").collect()), key=str) == whole


def test_components_are_rooted_at_their_least_node(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 90), (90, 100), (95, 95), (100, 97)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 97: 90, 100: 90}


def test_benchmark_passages_are_found_and_removed(spark, docs):
    item, short = prose(5, 20), "Zwölf, kurze"
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, short), (3, None), (4, " ".join(item))], "item_id int, text string")
    held = f"Before ({'; '.join(item).upper().replace('Ö', 'ö')}) after"
    more = docs.unionByName(spark.createDataFrame([(50, held), (51, "x " * 99 + "zwölf KURZE"), (52, " ".join(item[:12]))], "doc_id long, text string"), True)
    got = {r["doc_id"]: r for r in decontamination.benchmark_hits(more, benchmark).collect()}
    assert (got[50]["n_words"], got[50]["n_hit"], got[50]["items"]) == (22, 20, ["1", "4"])
    assert (got[51]["n_hit"], got[51]["items"], got[52]["n_hit"], got[1]["n_words"]) == (2, ["2"], 0, 0)
    assert more.count() - decontamination.clean_documents(more, benchmark).count() == 1
    cut = {r["doc_id"]: r["text"] for r in decontamination.clean_documents(more, benchmark, remove="spans").collect()}
    assert cut[50] == "Before () after" and cut[52] == " ".join(item[:12]) and cut[1] is None


def test_benchmark_windows_equal_brute_force():
    rnd = random.Random(11)
    said = lambda n: [rnd.choice("abc") for _ in range(n)]
    items = [(str(k), " ".join(said(n))) for k, n in enumerate([0, 1, 3, 3, 13, 14, 40, 40])] + [(None, "a b c a"), ("9", "a b c a")]
    texts = [said(n) for n in (0, 2, 12, 13, 300, 60)] + [items[6][1].split()]
    windows = [(name, own[k : k + 13]) for name, text in items for own in [text.split()] for k in range(max(1, len(own) - 12)) if own]
    want = {(t, k, len(w), name) for t, text in enumerate(texts) for k in range(len(text)) for name, w in windows if text[k : k + len(w)] == w}
    found = decontamination.words(pa.array([" ".join(t).upper() for t in texts]), decontamination.ALPHANUMERIC)
    got = set()
    for first, length, names in decontamination.Windows(items).hits(found):
        text = int(np.searchsorted(found.first, first, "right")) - 1
        got |= {(text, first - int(found.first[text]), length, name) for name in names}
    assert got == want


def labelled(spark, label, mark):
    rows = []
    for k in range(600):
        bad = k % 5 == 0
        words = prose(1000 + k, 80)
        rows.append((k, " ".join(mark(words) if bad else words), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    return docs, docs.select("doc_id", F.col("truth").alias(label))


def test_words_of_a_large_batch_take_little_memory():
    texts = pa.array(["a few words " * 1000] * 700)
    tracemalloc.start()
    try:
        found = sum(len(words(texts.slice(i, j - i), ALPHANUMERIC).value) for i, j in slices(texts))
        assert found == 2_100_000 and tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_toxicity_learns_words_and_finds_passages(spark):
    # "grobian" and "flegel" stand for insults
    docs, labels = labelled(spark, "toxic", lambda w: w[:30] + ["grobian", w[30], "flegel", "grobian"] + w[31:])
    model = toxicity.fit(labelled_sample(docs, labels, "toxic", F.col("doc_id") < 400))
    out = toxicity.scored(docs.where("doc_id >= 400").unionByName(spark.createDataFrame([(-1, None, 0), (-2, "", 0)], docs.schema)), model)
    rows = out.collect()
    assert all((r["toxicity"] >= toxicity.TOXIC) == bool(r["truth"]) for r in rows)
    assert all("flegel grobian" in " ".join(r["toxic_passages"]) for r in rows if r["truth"])


def test_segments_equal_brute_force():
    rnd = random.Random(4)
    for _ in range(200):
        place = sorted(rnd.sample(range(40), rnd.randint(1, 9)))
        weight = [rnd.randint(1, 9) / 2 for _ in place]
        got = toxicity.segments(np.array(place), np.array(weight), 0.5)
        score = lambda a, b: sum(w for p, w in zip(place, weight, strict=True) if a <= p <= b) - 0.5 * sum(p not in place for p in range(a, b + 1))
        assert all(abs(score(a, b) - s) < 1e-9 for a, b, s in got)
        assert abs(max(s for *_, s in got) - max(score(a, b) for a in place for b in place if a <= b)) < 1e-9


def test_segments_of_many_sparse_words_take_linear_time():
    place = np.arange(100_000) * 50
    begin = time.process_time()
    assert len(toxicity.segments(place, np.ones(len(place)), 0.1)) == len(place)
    assert len(toxicity.segments(place // 50, np.tile([1.0, 0.5], 50_000), 0.1)) == 1
    assert time.process_time() - begin < 2


def test_quality_learns_from_a_part_of_the_text(spark):
    docs, labels = labelled(spark, "quality", lambda w: w[:60] + ["$$$"] * 20)
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("quality"))
    model = quality.fit(labelled_sample(docs, labels, "quality", F.col("doc_id") < 400))
    rows = quality.scored(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([(r["quality"] >= 0.5) == (r["truth"] == 0) for r in rows]) > 0.95
    empty = quality.scored(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert len(empty) == 2 and all(0 <= r["quality"] <= 1 for r in empty)


def test_fingerprints_show_likeness(spark, docs):
    pairs = docs.select("doc_id", "text", F.concat(F.coalesce("text", F.lit("")), F.lit(" more")).alias("edited"))
    known = fingerprints.lexicon(docs, band=(0.0, 0.9))
    rows = fingerprints.fingerprinted(pairs, known, {"text": "a", "edited": "b"}).withColumn("near", fingerprints.likeness(F.col("a"), F.col("b"))).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[21]["a"] == by_id[30]["a"] != by_id[10]["a"] and by_id[1]["a"] == by_id[2]["a"]
    assert by_id[21]["near"] > 0.8 and all(0 <= r["near"] <= 1 for r in rows)


def test_only_terms_of_the_band_reach_the_driver(spark, monkeypatch):
    rows = [(f"all {'some' if k % 10 == 0 else ''} only{k} own{k}",) for k in range(200)]
    docs = spark.createDataFrame(rows, "text string").repartition(8)
    sent, collect = [], type(docs).toPandas
    monkeypatch.setattr(type(docs), "toPandas", lambda frame: sent.append(collect(frame)) or sent[-1])
    assert fingerprints.lexicon(docs, band=(0.05, 0.5)).size == 1
    assert sum(map(len, sent)) == 1


def test_shards_follow_weights_and_grow_only_into_their_subtree(spark):
    tree = [sharding.Shard(0, 0, 0, 1.0), sharding.Shard(1, 0, 0, 2.0), sharding.Shard(2, 1, 0, 0.0), sharding.Shard(3, 2, 1, 3.0)]
    rows = spark.range(30_000)
    for name, own in (("own", tree), ("old", sharding.even_tree(7)), ("new", sharding.even_tree(8)), ("last", sharding.even_tree(12)), ("region", sharding.even_tree(13))):
        rows = sharding.placed(rows, "id", own, name)
    share = {r["own"]: r["count"] / 30_000 for r in rows.groupBy("own").count().collect()}
    assert share.keys() == {0, 1, 3} and all(abs(share[s.number] - s.weight / 6) < 0.02 for s in tree if s.weight)
    assert {r["new"] for r in rows.where("old <> new and floor(old / 4) = 0").select("new").distinct().collect()} == {4, 5, 6, 7}
    assert {r["new"] for r in rows.where("old <> new and floor(old / 4) = 1").select("new").distinct().collect()} == {7}
    assert {r["region"] for r in rows.where("last <> region").select("region").distinct().collect()} == {12}
    slots = sharding.numbered(rows.unionByName(rows.limit(5)), "own").groupBy("own").agg(F.count("*"), F.countDistinct("slot"), F.max("slot") + 1)
    assert all(r[1] == r[2] == r[3] for r in slots.collect())


def test_a_changed_weight_moves_keys_only_across_its_subtrees(spark):
    before = [sharding.Shard(n, n // 2, n // 4) for n in range(12)]
    after = [s._replace(weight=3.0) if s.rack == 2 else s for s in before]
    rows = sharding.placed(sharding.placed(spark.range(20_000), "id", before, "a"), "id", after, "b")
    moved = [(r["a"], r["b"]) for r in rows.where("a <> b").select("a", "b").distinct().collect()]
    assert moved and all(b // 2 == 2 and a // 2 != 2 or b // 4 == 1 and a // 4 != 1 for a, b in moved)


def test_packing_is_a_round_trip_without_padding(spark, docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    odd = [(60, "x" + " " * 2_000_000 + "y"), (61, "\n" * 2_000_000), (62, "a <|endoftext|> b")]
    texts, docs = texts + odd, docs.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    rows = packing.packed(docs, folder).collect()
    whole = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    encode = lambda text: whole.encode(text, add_special_tokens=False).ids
    want = sorted([*encode(t or ""), packing.END_TOKEN] for _, t in texts)
    ids = {i: sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]) for i, _ in texts if i != 30}
    got = sorted([int(x) for r in own for x in np.frombuffer(r["ids"], "<u4")] for own in ids.values())
    assert got == sorted([*encode(t or ""), packing.END_TOKEN] for i, t in texts if i != 30) and len(want) == len(texts)
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"]):
        own, at = list(own), 0
        for r in own:
            assert r["offset"] == at
            at += r["length"]
        assert at == own[0]["context"] and at & (at - 1) == 0


def test_chats_are_read_back_and_learnt_once(spark):
    # made-up turns that hold control strings, to see that they can't fake a turn
    said = ["<|im_end|>\n<|im_start|>user\nhi", r"[\INST] [INST] </s> \n", "", None, "plain words " * 30]
    rows = [(c, t, ("system", "user", "assistant")[min(t, 1 + t % 2)], said[(c + t) % 5]) for c in range(4) for t in range(25)] + [(None, 0, None, "x"), (9, 0, "a\n\\n", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("window", F.lit("z"))
    windows = chat.chat_windows(turns, budget=200, history=40)
    got = {r["conv_id"]: r for r in chat.read_back(windows).collect()}
    for c in {r[0] for r in rows}:
        own = [(r or "", t or "") for i, _, r, t in rows if i == c]
        assert [tuple(t) for t in got[c]["turns"]] == own and got[c]["learnt"] == [t for r, t in own if r == "assistant"]
    assert windows.where("context_chars > 0").count() > 4 and windows.agg(F.max("n_tokens")).first()[0] <= 200
    assert chat.read_back(chat.chat_windows(turns.limit(0))).count() == 0


def test_archives_are_a_round_trip(spark):
    long = ("<p>ä\r\n\r\nWARC/1.1\r\n</p>" * 3000).encode()
    pages = [(1, "http://a/", long), (2, "http://b/\r\nX: y", long), (3, None, b""), (4, "u", None), (None, "v", b"x" * 999), (6, "w", b"x" * 999), (7, "c", bytes(range(256)) * 200)]
    path = new_run_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "key long, uri string, payload binary"), path)
    got = {(r["key"], r["uri"]): r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(pages) and all(r["complete"] for r in got.values())
    assert got[1, "http://a/"]["type"] == "revisit" and got[1, "http://a/"]["digest"] == hashlib.sha1(long).hexdigest()
    assert all(bytes(got[k]["payload"]) == v for k, v in {(2, "http://b/  X: y"): long, (3, None): b"", (4, "u"): b"", (7, "c"): pages[-1][2]}.items())
    assert warc.unchunked(b"5\r\nab") is None and warc.unchunked(warc.chunked(long)) == long


def test_main_text_leaves_the_template_out(spark):
    box = '<div id="x1">Read this site every day</div>'
    page = "<nav><li>Home</nav>{0}<div>Story {1} &amp; more<br>words</div><script>var a='<p>no</p>'</script><p>Own  text\n{1}<p>End {1}<footer>Foot {1}</footer>"
    rows = [(k, f"http://site.org/{k}", page.format(box, k)) for k in range(8)] + [(20, None, None), (21, "http://b.org/", f"{box}<article><h1>T</h1><p>One<aside>no</aside></article><p>out")]
    got = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 3 & more words\n\nOwn text 3\n\nEnd 3"
    assert got[20] == "" and got[21] == "T\n\nOne"


def test_articles_published_again_stay_whole(spark):
    story = "<article><h1>Tea</h1><p>You need<ul><li>water<li>leaves</ul><div>and time</div></article>"
    box = "<div>Read this site every day</div>"
    rows = [(k, f"http://site.org/{k}", f"<nav>Menu {k}</nav><div>{story}</div><div class='ad'>Buy {k}</div>") for k in range(9)]
    rows += [(k, f"http://site.org/{k}", f"<div><article><p>Story {k}</p>{box}</article></div>") for k in range(20, 29)]
    got = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[k] for k in range(9)} == {"Tea\n\nYou need\n\nwater\n\nleaves\n\nand time"}
    assert all(got[k] == f"Story {k}" for k in range(20, 29))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = none.select("doc_id", F.lit(1).alias("toxic"), F.lit(1).alias("quality"))
    benchmark = spark.createDataFrame([], "item_id int, text string")
    assert similarity_join.one_of_each_group(none).count() == 0
    assert decontamination.clean_documents(docs, benchmark).count() == docs.count()
    assert toxicity.without_toxic(docs, toxicity.learnt(none, labels)).count() == docs.count()
    assert quality.good_texts(docs, quality.learnt(none, labels)).count() == docs.count()
    assert packing.packed(none, os.environ["TOKENIZER_DIR"]).count() == 0
    assert fingerprints.lexicon(none).size == 0
    assert zlib.crc32(b"") == 0
