"""Exact similarity join of texts by their sets of word shingles, without comparing all pairs.

Two texts link when the Jaccard similarity of their sets of 5-word shingles is at least 0.8. The join
treats small and large sets differently:

- Put the shingles of each set in one global order, very common ones last. Two similar sets share a
  shingle among the first fifth of both, and share two if one more is taken.
- A small set is filed under each pair of those shingles (all subsets of size 2), which rarely
  collide by chance. A large set has too many pairs; it is filed under single shingles, as in an
  inverted list. Sets near the boundary are filed both ways, so that a small and a large one meet.
- The boundary is the size up to which filing the pairs costs less than scanning the lists.

Equal sets are one class from the start, so copies cost nothing. A list of many similar sets would
give a number of pairs that grows with its square. Therefore two rounds: first all pairs of the short lists
are compared, and each set of a long list only with a few others of about its size that it meets most often;
then the long lists are put together to clusters where they share a component, so that a set of many lists counts once.
Clusters that still hold several components are searched for sets that have a possible partner in another one, by a few
bits for each set. Tasks get tiles of what is left, and compare the sets of the smaller components with all others there. A tile gives
only links that connect something, so no row is made for a pair. Every pair that isn't compared is connected already or can't be similar, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelindex.llm.components import components
from panelindex.llm.stored import read_table, stored
from panelindex.llm.words import UNSPACED, map_texts, mixed, runs, slices, strings, words
from panelindex.operators.partitioning import spread_by

SHINGLE = 5
#: A shingle in more than this share of the texts is common. At most (mean set size / share) are.
COMMON_SHARE = 0.00005
#: In the first round a set of long lists is compared with at most so many others; the second round has no limit.
FIRST_PARTNERS = 8
#: The others are taken from so many that stand before it in a list, by size. A list is long if it has sets beyond them.
NEIGHBOURS = 8
#: Lists of more sets are split into ranges of about so many.
RANGE_SETS = 4096
#: So many ranges a list at most, as each of its sets is compared with their bounds.
MOST_RANGES = 256
#: Clusters of more sets aren't put together: their lists are searched one by one.
CLUSTER_SETS = 10_000
#: A tile of a cluster weighs about so much at most on each side, where a set weighs its size and SET_WEIGHT.
TILE_WEIGHT = 3_000_000
SET_WEIGHT = 1000
#: What comparing two sets costs, in filed keys.
COMPARE_COST = 40.0
#: Bits of parity for each shingle, at least: where lists are searched for possible partners, and where pairs are compared.
LIST_BITS, PAIR_BITS = 1, 2
#: So many words of bits are compared at once.
_WORDS_AT_ONCE = 4_000_000
#: Bits of the filter that picks the texts to compare; its size doesn't depend on the input.
FILTER_BITS = 1 << 25
_COUNTED_AT_ONCE = 4_000_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle) of all texts, with repeats; a text of 1 to 4 words is one shingle."""
    found = words(texts, UNSPACED)
    count = np.diff(found.first)
    value = runs(found.value, SHINGLE)
    each = np.maximum(count - SHINGLE + 1, 0)
    owner = np.repeat(np.arange(len(count)), each)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each) + np.repeat(found.first[:-1], each)
    value = value[at]
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    if len(short):
        whole = [runs(found.value[found.first[k] : found.first[k + 1]], count[k])[0] for k in short]
        owner, value = np.concatenate([owner, short]), np.concatenate([value, np.array(whole, np.uint64)])
    return owner, value


def common_shingles(docs: DataFrame, text: str, share: float) -> tuple[np.ndarray, float]:
    """The shingles in more than about `share` of the texts, and the mean number of texts of a shingle.

    They only decide the order, so an estimate does: a task reports what recurs within some million
    shingles. Both the reports and the result are bounded by the mean set size over `share`.
    """

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, texts = [], 0, 0

        def report():
            value, times = np.unique(np.concatenate(held), return_counts=True)
            often = times >= max(2, share * texts / 2)
            return pa.RecordBatch.from_pydict(
                {
                    "shingle": np.append(value[often].view(np.int64), 0),
                    "times": np.append(times[often], texts),
                    "seen": np.append(np.zeros(often.sum(), np.int64), times.sum()),
                    "distinct": np.append(np.zeros(often.sum(), np.int64), len(value)),
                }
            )

        for part in parts:
            column = strings(part.column(0))
            for i, j in slices(column):
                owner, value = shingle_sets(column.slice(i, j - i))
                held.append(value)
                size, texts = size + len(value), texts + j - i
                if size >= _COUNTED_AT_ONCE:
                    yield report()
                    held, size, texts = [], 0, 0
        if held:
            yield report()

    counts = docs.select(text).mapInArrow(count, "shingle long, times long, seen long, distinct long")
    sums = stored(counts.groupBy("shingle").agg(*[F.sum(c).alias(c) for c in ("times", "seen", "distinct")]), "common")
    total = sums.where("shingle = 0").first()
    if total is None:
        return np.zeros(0, np.uint64), 1.0
    common = sums.where((F.col("shingle") != 0) & (F.col("times") > share * total["times"])).select("shingle")
    values = common.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64)
    return np.sort(values), total["seen"] / max(1, total["distinct"])


def first_part(size: np.ndarray) -> np.ndarray:
    """How many shingles of a set must hold one that any similar set shares."""
    return size - (4 * size + 4) // 5 + 1


def boundary(mean_texts: float) -> int:
    """The largest set size for which filing all pairs costs less than scanning inverted lists.

    A list holds `mean_texts` sets on average; the others in it are compared. Pairs hardly ever meet
    by chance, but their number grows with the square of the set size.
    """
    size = np.arange(2, 1000)
    part = first_part(size)
    pairs, lists = part * (part + 1) / 2, part * (1 + COMPARE_COST * max(0.0, mean_texts - 1))
    return int(size[pairs <= lists].max(initial=1))


def filed(docs: DataFrame, key: str, text: str, common: np.ndarray, small: int) -> DataFrame:
    """Each text's id, set size, class (equal for equal sets) and the keys it is filed under."""

    def file(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        owner, value = shingle_sets(texts)
        known = np.zeros(len(value), bool)
        if len(common):
            known = common[np.minimum(np.searchsorted(common, value), len(common) - 1)] == value
        order = np.lexsort((value, known, owner))
        owner, value = owner[order], value[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
        owner, value = owner[new], value[new]
        size = np.bincount(owner, minlength=len(texts))
        begin = np.cumsum(size) - size
        total = np.append(np.uint64(0), np.cumsum(mixed(value ^ np.uint64(0x5851F42D4C957F2D))))
        kind = mixed(total[begin + size] - total[begin] + size.astype(np.uint64)).view(np.int64)
        place = np.arange(len(value)) - begin[owner]
        part = first_part(size)
        named = np.zeros(len(texts), bool)  # copies in a slice are filed once
        named[np.unique(kind, return_index=True)[1]] = True
        single = (place < part[owner]) & named[owner] & (size[owner] > 1) & (5 * size[owner] > 4 * small)
        keys, places, owners = [value[single]], [place[single]], [owner[single]]
        for n in range(2, small + 1):
            which = np.flatnonzero((size == n) & named)
            if len(which):
                i, j = np.triu_indices(min(n, int(first_part(np.array(n))) + 1), 1)
                a, b = value[begin[which][:, None] + i], value[begin[which][:, None] + j]
                keys.append(mixed(mixed(np.minimum(a, b)) + np.maximum(a, b)).ravel())
                places.append(np.tile(j - 1, len(which)))
                owners.append(np.repeat(which, len(i)))
        keys, places, owners = map(np.concatenate, (keys, places, owners))
        order = np.argsort(owners, kind="stable")
        at = pa.array(np.append(0, np.cumsum(np.bincount(owners, minlength=len(texts)))), pa.int32())
        return {
            "doc_id": rows.column(0),
            "text_hash": rows.column(2),
            "n_shingles": pa.array(size, pa.int64()),
            "class": pa.array(kind),
            "keys": pa.ListArray.from_arrays(at, pa.array(keys[order].view(np.int64))),
            "places": pa.ListArray.from_arrays(at, pa.array(places[order], pa.int32())),
        }

    schema = "doc_id long, text_hash long, n_shingles long, class long, keys array<long>, places array<int>"
    columns = F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash")
    return map_texts(docs.select(*columns), "text", file, schema)


def _may_link(a: Column, b: Column) -> Column:
    """Whether two sets (class, n, place) that share a key can be similar, by size and by what follows the key.

    Before the first key that two sets share they share nothing (but one shingle, for pairs).
    """
    most = F.least(a["n"] - a["place"], b["n"] - b["place"])
    return (9 * most >= 4 * (a["n"] + b["n"])) & (a["class"] != b["class"])


def _bits(ids: DataFrame) -> np.ndarray:
    """A bit for the hash of each id, as 64-bit words: a table of fixed size, made by Spark."""
    bit = F.pmod(F.col("doc_id"), F.lit(FILTER_BITS))
    cells = ids.select((bit / 64).cast("int").alias("cell"), F.expr(f"shiftleft(1L, cast(pmod(doc_id, {FILTER_BITS}) % 64 as int))").alias("bit"))
    found = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    out[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _parity(value: np.ndarray, bits: int) -> np.ndarray:
    """A bit for each of `bits` to twice `bits` times as many cells as values: whether it holds an odd number of them."""
    cells = max(64, bits << int(len(value)).bit_length())
    odd = np.bincount((value & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _least_difference(x: str, y: str):
    """A lower bound of the number of shingles that only one of two sets has, from their parities."""
    half = lambda c: F.zip_with(F.slice(c, F.lit(1), F.size(c) / 2), F.slice(c, F.size(c) / 2 + 1, F.size(c) / 2), lambda a, b: a.bitwiseXOR(b))
    a, b = F.when(F.size(x) > F.size(y), half(x)).otherwise(F.col(x)), F.when(F.size(y) > F.size(x), half(y)).otherwise(F.col(y))
    return F.aggregate(F.zip_with(a, b, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda n, k: n + k)


def _sets_of(docs: DataFrame, key: str, text: str, classes: DataFrame, bits: int | None = None) -> DataFrame:
    """(class, size, values) of the given classes (class, doc_id), from the texts that have these ids.

    The values are the shingles, or their parities with so many `bits` each. There may be rows of other classes.
    """
    chosen = docs.sparkSession.sparkContext.broadcast(_bits(classes))

    def pick(rows: pa.RecordBatch, texts: pa.Array) -> dict | None:
        place = np.mod(rows.column(0).to_numpy(zero_copy_only=False), FILTER_BITS)
        wanted = np.flatnonzero((chosen.value[place // 64] >> (place % 64).astype(np.uint64)) & np.uint64(1))
        if not len(wanted):
            return None
        owner, value = shingle_sets(texts.take(pa.array(wanted)))
        order = np.lexsort((value, owner))
        owner, value = owner[order], value[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
        at = np.append(0, np.cumsum(np.bincount(owner[new], minlength=len(wanted))))
        total = np.append(np.uint64(0), np.cumsum(mixed(value[new] ^ np.uint64(0x5851F42D4C957F2D))))
        kind = mixed(total[at[1:]] - total[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)
        value = value[new]
        parts = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(value.view(np.int64)))
        if bits:
            parts = pa.array([_parity(value[a:b], bits) for a, b in zip(at[:-1], at[1:], strict=True)], pa.list_(pa.int64()))
        return {"class": pa.array(kind), "size": pa.array(np.diff(at), pa.int32()), "values": parts}

    ids = F.coalesce(F.col(key).cast("long"), F.lit(0)).alias("doc_id")
    return map_texts(docs.select(ids, F.col(text).alias("text")), "text", pick, "class long, size int, values array<long>")


def _links(docs: DataFrame, key: str, text: str, pairs: DataFrame, least: DataFrame) -> DataFrame:
    """Those of the pairs of classes (a, b) whose sets are similar."""

    def joined(rows: DataFrame, bits: int | None = None) -> DataFrame:
        ends = rows.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(least, "class")
        sets = _sets_of(docs, key, text, stored(ends, "compared"), bits)
        for end, mark in (("a", "x"), ("b", "y")):
            own = F.col("class").alias(end), F.col("size").alias(f"{mark}_size"), F.col("values").alias(mark)
            rows = rows.join(sets.select(*own), end)
        return rows

    # most pairs that aren't similar show it in a few bits for each shingle; only the rest need the sets
    maybe = joined(pairs, PAIR_BITS).where(9 * _least_difference("x", "y") <= F.col("x_size") + F.col("y_size"))
    both = joined(stored(maybe.select("a", "b").distinct(), "pairs"))
    return both.where(9 * F.size(F.array_intersect("x", "y")) >= 4 * (F.col("x_size") + F.col("y_size"))).select("a", "b")


def in_clusters(members: DataFrame) -> DataFrame:
    """`members` (key, class, n, root) of lists with several components, under one key where lists share a component.

    A set of many lists is then in one cluster. Lists whose cluster has more than CLUSTER_SETS sets keep their keys.
    """
    several = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    own = stored(members.join(several.select("key", "low"), "key"), "open")
    of_root = components(own.select(F.col("root").alias("a"), F.col("low").alias("b"))).select(F.col("node").alias("root"), F.col("root").alias("cluster"))
    own = own.join(of_root, "root")
    small = own.select("cluster", "class").distinct().groupBy("cluster").count().where(F.col("count") <= CLUSTER_SETS)
    own = own.join(small.select("cluster", F.col("cluster").alias("small")), "cluster", "left")
    return own.select(F.coalesce("small", "key").alias("key"), "class", "n", "root").distinct()


def sets_of_lists(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """The sets of `lists` (key, class, n, low) as members (key, class, n, root): once for each cluster of lists, not for each list.

    `low` is the least class of a list, or of a range of it that shares sets with the next one. Most lists of a group
    of near copies have the same few, so they tell which lists hang together in few rows. As in `in_clusters`, the
    lists of clusters with more than CLUSTER_SETS sets keep their keys.
    """
    held = lists.select("class", "n", "low").distinct().join(roots, "class", "left")
    held = stored(held.withColumn("root", F.coalesce("root", "class")), "members")
    of_root = components(held.select(F.col("root").alias("a"), F.col("low").alias("b"))).select(F.col("node").alias("root"), F.col("root").alias("cluster"))
    own = stored(held.select("class", "n", "root").distinct().join(of_root, "root"), "members")
    large = own.groupBy("cluster").count().where(F.col("count") > CLUSTER_SETS).select("cluster")
    whole = own.join(large, "cluster", "left_anti").select(F.col("cluster").alias("key"), "class", "n", "root")
    apart = lists.select("key", "class").join(own.join(large, "cluster", "left_semi"), "class")
    return whole.unionByName(apart.select("key", "class", "n", "root").distinct())


def in_tiles(members: DataFrame) -> DataFrame:
    """The sets of clusters with several components, dealt to tiles in which each pair that matters meets.

    `members` (key, class, n, root) are the sets of each cluster. All but those of its largest component
    search for links: each of them is in one tile with each other set of the cluster, on the sides `search`
    and `home`. Clusters of one component need no search and aren't returned.
    """
    weight = F.sum(F.col("n") + SET_WEIGHT)
    parts = members.groupBy("key", "root").agg(F.count("*").alias("sets"), weight.alias("weight"))
    parts = parts.groupBy("key").agg(F.max(F.struct("sets", "root", "weight")).alias("main"), F.sum("weight").alias("weight"), F.count("*").alias("roots"))
    ranges = lambda x: F.ceil(x / TILE_WEIGHT).cast("int")
    sides = {"homes": ranges(F.col("weight")), "searches": ranges(F.col("weight") - F.col("main.weight"))}
    own = members.join(parts.where("roots > 1").select("key", F.col("main.root").alias("main"), *[c.alias(n) for n, c in sides.items()]), "key")
    own = own.withColumns({"home": F.pmod(F.xxhash64("class"), "homes").cast("int"), "search": F.pmod(F.xxhash64("class", "key"), "searches").cast("int")})
    tile = lambda home, search: home * F.col("searches") + search
    across = lambda n, place: F.transform(F.sequence(F.lit(0), F.col(n) - 1), place)
    tiles = across("searches", lambda k: tile(F.col("home"), k))
    searching = F.col("root") != F.col("main")
    tiles = F.when(searching, F.array_union(tiles, across("homes", lambda k: tile(k, F.col("search"))))).otherwise(tiles)
    own = own.withColumn("tile", F.explode(tiles))
    is_home = F.floor(F.col("tile") / F.col("searches")) == F.col("home")
    return own.select("key", "tile", "class", "root", is_home.alias("home"), (searching & (F.col("tile") % F.col("searches") == F.col("search"))).alias("search"))


def possible_ends(root: np.ndarray, size: np.ndarray, home: np.ndarray, search: np.ndarray, at: np.ndarray, parity: np.ndarray) -> np.ndarray:
    """Which sets may be similar to one of another root, with one of the two in `search` and the other in `home`.

    Set k has `size[k]` shingles and the bits parity[at[k]:at[k + 1]]. Where two sets differ in a bit, one has
    a shingle that the other lacks, so no similar pair is missed.
    """
    parity = parity.view(np.uint64)  # of signed numbers, bitwise_count takes the absolute value
    width, found = np.diff(at), np.zeros(len(size), bool)
    for wide in np.unique(width):
        # similar sets have as many bits, or one has twice as many, whose halves are then folded
        own, longer = np.flatnonzero(width == wide), np.flatnonzero(width == 2 * wide)
        halves = parity[at[longer][:, None] + np.arange(2 * wide)].reshape(-1, 2, wide)
        bits = np.concatenate([parity[at[own][:, None] + np.arange(wide)], halves[:, 0] ^ halves[:, 1]])
        sets, folded = np.append(own, longer), np.arange(len(own) + len(longer)) >= len(own)
        x, y = np.flatnonzero(search[sets]), np.flatnonzero(home[sets])
        step = max(1, _WORDS_AT_ONCE // max(1, len(y) * int(wide)))
        for k in range(0, len(x), step):
            part = x[k : k + step]
            differ = np.bitwise_count(bits[part][:, None] ^ bits[y]).sum(axis=2, dtype=np.int64)
            i, j = sets[part], sets[y]
            near = (9 * differ <= size[i][:, None] + size[j]) & (root[i][:, None] != root[j]) & ~(folded[part][:, None] & folded[y])
            found[i] |= near.any(axis=1)
            found[j] |= near.any(axis=0)
    return found


def connecting_links(root: np.ndarray, home: np.ndarray, search: np.ndarray, at: np.ndarray, value: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar sets of different roots, one from `search` and one from `home`.

    Only links that connect something not yet connected are given. Set k holds value[at[k]:at[k + 1]].
    """
    size = np.diff(at)
    owner = np.repeat(np.arange(len(size)), size)
    _, column, times = np.unique(value, return_inverse=True, return_counts=True)
    often = times[column] > 1
    owner, column = owner[often], (np.cumsum(times > 1) - 1)[column[often]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    x, y = np.flatnonzero(search), np.flatnonzero(home)
    shared = np.zeros((len(x), len(y)), np.float32)
    wide = max(1, 8_000_000 // len(size))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        a, b = np.searchsorted(column, [first, first + wide])
        holds = np.zeros((len(size), min(wide, int(column[-1]) + 1 - first)), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        shared += holds[x] @ holds[y].T
    group, links = root.copy(), []
    for k, i in enumerate(x):
        near = y[9 * shared[k] >= 4 * (size[i] + size[y])]
        near = near[group[near] != group[i]]
        for j in near[np.unique(group[near], return_index=True)[1]]:
            links.append((i, j))
            group[group == group[j]] = group[i]
    return links


def _with_partners(docs: DataFrame, key: str, text: str, members: DataFrame, least: DataFrame) -> DataFrame:
    """Those `members` (key, class, n, root) of lists that may be similar to a set of another component in their list."""

    def pick(rows: pa.Table) -> pa.Table:
        root, home, search, size = (rows.column(c).to_numpy() for c in ("root", "home", "search", "size"))
        parity = rows.column("values").combine_chunks()
        at = np.append(0, np.cumsum(parity.value_lengths().to_numpy()))
        found = possible_ends(root, size.astype(np.int64), home, search, at, parity.flatten().to_numpy())
        return rows.select(["key", "class", "size", "root"]).filter(pa.array(found)).rename_columns(["key", "class", "n", "root"])

    tiles = stored(in_tiles(members), "lists")
    parities = _sets_of(docs, key, text, stored(tiles.select("class").distinct().join(least, "class"), "compared"), LIST_BITS)
    rows = tiles.join(parities.dropDuplicates(["class"]), "class")
    return rows.groupBy("key", "tile").applyInArrow(pick, "key long, class long, n int, root long").distinct()


def _connecting(docs: DataFrame, key: str, text: str, members: DataFrame, least: DataFrame) -> DataFrame:
    """Links (a, b) that join the components that meet in the lists of `members`, wherever similar sets do."""

    def compare(rows: pa.Table) -> pa.Table:
        root, home, search, kind = (rows.column(c).to_numpy() for c in ("root", "home", "search", "class"))
        values = rows.column("values").combine_chunks()
        at = np.append(0, np.cumsum(values.value_lengths().to_numpy()))
        links = connecting_links(root, home, search, at, values.flatten().to_numpy()) if search.any() else []
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": kind[ends[:, 0]], "b": kind[ends[:, 1]]})

    members = stored(_with_partners(docs, key, text, members, least), "partners")
    tiles = stored(in_tiles(stored(in_clusters(members), "clusters")), "tiles")
    sets = _sets_of(docs, key, text, stored(tiles.select("class").distinct().join(least, "class"), "compared"))
    return tiles.join(sets.select("class", "values"), "class").groupBy("key", "tile").applyInArrow(compare, "a long, b long")


def in_ranges(keys: DataFrame) -> DataFrame:
    """`keys` (key, at, class) with range and carried: lists of many sets are split by size and class.

    The ranges of a split list count from 1, and each also has the last sets of the range before it, marked
    as carried. Other lists are whole, in the range 0. `at` holds the size of the set above its 31 lowest bits.
    """
    # a long list has a row in the sample almost surely, whether its rows are copies or not
    drawn = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(RANGE_SETS)) == 0
    sampled = F.broadcast(stored(keys.where(drawn).select("key").distinct(), "sampled"))
    own = stored(keys.join(sampled, "key", "left_semi").distinct(), "sampled")
    place = F.shiftleft(F.shiftright("at", 31), 31) + F.shiftright("class", 33) + (1 << 30)
    own = own.withColumn("order", place)
    bound = F.when(F.pmod(F.xxhash64("key", "class"), F.lit(RANGE_SETS)) == 0, F.col("order"))
    bounds = own.groupBy("key").agg(F.count("*").alias("sets"), F.array_sort(F.collect_list(bound)).alias("bounds")).where(F.col("sets") > RANGE_SETS)
    some = F.filter("bounds", lambda _, k: k % F.ceil(F.size("bounds") / MOST_RANGES) == 0)
    own = own.join(F.broadcast(bounds.select("key", some.alias("bounds"))), "key", "left")
    before = F.size(F.filter("bounds", lambda b: b <= F.col("order")))
    own = own.withColumn("range", F.when(F.col("bounds").isNull(), 0).otherwise(before + 1))
    from_last = Window.partitionBy("key", "range").orderBy(F.desc("order"), F.desc("class"))
    last = own.where("range > 0").withColumn("nth", F.row_number().over(from_last)).where(F.col("nth") <= NEIGHBOURS)
    columns = "key", "at", "class"
    whole = keys.join(sampled, "key", "left_anti").select(*columns, F.lit(0).alias("range"), F.lit(False).alias("carried"))
    own = own.select(*columns, "range", F.lit(False).alias("carried"))
    return whole.unionByName(own).unionByName(last.select(*columns, (F.col("range") + 1).alias("range"), F.lit(True).alias("carried")))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles and component_id, the smallest id reachable by links.

    Two more columns serve to pick rows: the hash of the text, and a number of the group.

    Null, empty and blank texts have no shingles and link with nothing. A text of fewer than five
    words is one shingle. Rows that repeat an id or a text each give a row. A row without an id can
    join a group, whose component_id is then the smallest id that isn't null. Other columns are
    ignored. An empty table gives an empty result.
    """
    common, mean_texts = common_shingles(docs, text, COMMON_SHARE)
    sets = stored(filed(docs, key, text, common, boundary(mean_texts)), "filed")
    full = sets.where("n_shingles > 0")
    least = stored(full.groupBy("class").agg(F.coalesce(F.min("doc_id"), F.lit(0)).alias("doc_id")), "classes")

    # size and place share a column, as most rows of all are shuffled here, once
    keys = full.select("n_shingles", "class", F.explode(F.arrays_zip("keys", "places")).alias("k"))
    keys = keys.select(F.col("k.keys").alias("key"), (F.shiftleft("n_shingles", 31) + F.col("k.places")).alias("at"), "class")
    keys = spread_by(in_ranges(keys), "key", "range").distinct()
    size_and_place = F.shiftright("at", 31).cast("int").alias("n"), F.col("at").bitwiseAND((1 << 31) - 1).cast("int").alias("place")
    keys = keys.select("key", "range", "carried", "class", *size_and_place)
    row = F.struct("class", "n", "place")
    by_size = Window.partitionBy("key", "range").orderBy("n", "class")
    before = F.collect_list(row).over(by_size.rowsBetween(-NEIGHBOURS, -1))
    length = F.count("*").over(by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    split = F.col("range") > 0
    low = F.min("class").over(by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    lists = keys.select("key", "carried", split.alias("split"), row.alias("own"), before.alias("before"), length.alias("length"), low.alias("low"))
    lists = lists.where("split or length > 1")
    near = F.when(~F.col("carried"), F.transform(F.filter("before", lambda x: _may_link(x, F.col("own"))), lambda x: x["class"]))
    long = F.col("split") | (F.col("length") > NEIGHBOURS + 1)
    lists = stored(lists.select("key", "own", near.alias("near"), long.alias("long"), F.when(long, F.col("low")).alias("low")), "lists")

    met = lists.select(F.col("own.class").alias("own"), F.explode("near").alias("other"), "long")
    near = met.groupBy(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    near = near.agg(F.count("*").alias("lists"), F.every("long").alias("long"))
    closest = Window.partitionBy("b").orderBy(F.desc("lists"), "a")
    near = near.withColumn("nth", F.row_number().over(closest)).where((F.col("nth") <= FIRST_PARTNERS) | ~F.col("long"))
    near = stored(near.select("a", "b"), "pairs")
    links = stored(_links(docs, key, text, near, least), "links")
    roots = components(links).select(F.col("node").alias("class"), "root")

    members = stored(sets_of_lists(lists.where("long").select("key", "own.class", "own.n", "low"), roots), "members")
    # the components found so far are stars already, which takes fewer rounds than their links would
    stars = roots.select(F.col("class").alias("a"), F.col("root").alias("b"))
    links = stars.unionByName(_connecting(docs, key, text, members, least))
    roots = stored(components(links), "roots").select(F.col("node").alias("class"), "root")

    ids = full.groupBy("class").agg(F.min("doc_id").alias("doc_id")).join(roots, "class", "left")
    ids = ids.select("class", "doc_id", F.coalesce("root", "class").alias("root"))
    smallest = ids.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_class = ids.join(smallest, "root").select("class", "component_id", F.col("root").alias("group"))
    slim = sets.select("doc_id", "n_shingles", "class", "text_hash")
    columns = ["doc_id", "n_shingles", "component_id", "text_hash", "group"]
    alone = slim.where("n_shingles = 0").withColumns({"component_id": F.col("doc_id"), "group": F.lit(None).cast("long")})
    return slim.where("n_shingles > 0").join(of_class, "class").select(*columns).unionByName(alone.select(*columns))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without near copies: of each group of similar texts the row with the smallest id stays.

    Rows that are equal in id and text are one row. Texts without words all stay.
    """
    groups = stored(similar_groups(docs, key, text), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    kept = groups.where("group is not null").groupBy("group").agg(first).select("first.doc_id", "first.text_hash")
    kept = kept.unionByName(groups.where("group is null").select("doc_id", "text_hash"))
    marks = {"_row_mark": F.xxhash64(F.col(key).cast("long"), F.xxhash64(text)), "_text_mark": F.xxhash64(text)}
    kept = kept.select(F.xxhash64("doc_id", "text_hash").alias("_row_mark"), F.col("text_hash").alias("_text_mark"))
    rows = docs.withColumns(marks).join(kept, list(marks), "left_semi")
    return rows.dropDuplicates(list(marks)).drop(*marks)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: each document with the smallest id of its group."""
    return similar_groups(read_table(spark, sf_dir, "documents"))
