"""Placing rows in shards with a hierarchical weighted hash tree.

Shards sit in racks, racks in regions. A key goes down from the root: each region draws a number for it,
exponentially distributed with the region's weight (that of all its shards) as its rate, and the least draw wins; then the
racks of that region draw, and then the shards of that rack. So each subtree gets keys in proportion to its
weight. A subtree's draw depends on the key, its own number and its weight alone: when a weight changes, keys move
only into or out of the subtrees that hold it. So a new shard takes keys only into itself if it opens a region of
its own; in a rack with others, the whole rack gains.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelindex.llm.stored import read_table, stored

SHARDS = 24
#: Rows that one task numbers at once.
NUMBERED_ROWS = 200_000


class Shard(NamedTuple):
    number: int
    rack: int
    region: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 3) -> list[Shard]:
    """Shards of equal weight, filling rack after rack and region after region."""
    return [Shard(n, n // per_rack, n // (per_rack * racks_per_region)) for n in range(shards)]


def _drawn(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The number of the subtree that wins the key, in proportion to the weights."""

    def draw(number: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(number)), 11).cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / F.lit(weight)).alias("draw"), F.lit(number).alias("number"))

    return F.array_min(F.array(*[draw(n, w) for n, w in weights.items()]))["number"]


def placed(rows: DataFrame, key: str, tree: Iterable[Shard], name: str = "shard") -> DataFrame:
    """`rows` with the number of the shard that each key belongs to, in a column `name`.

    Numbers of racks and shards are unique in the whole tree. Shards without a positive weight get nothing. All
    rows with a null key belong together. A column called `name` is replaced.
    """
    regions: dict[int, dict[int, dict[int, float]]] = {}
    for s in tree:
        if s.weight > 0:
            regions.setdefault(s.region, {}).setdefault(s.rack, {})[s.number] = float(s.weight)
    if not regions:
        raise ValueError("no shard has a positive weight")
    racks = {rack: shards for own in regions.values() for rack, shards in own.items()}

    def within(place: Column, choices: dict[int, Column]) -> Column:
        """The choice of the subtree at `place`; only this one is evaluated."""
        (first, chosen), *others = choices.items()
        out = F.when(place == first, chosen)
        for number, choice in others:
            out = out.when(place == number, choice)
        return out

    total = lambda shards: sum(shards.values())
    k = F.col(f"`{key}`")
    out = rows.withColumn(name, _drawn(k, "region", {r: sum(map(total, own.values())) for r, own in regions.items()}))
    out = out.withColumn(name, within(F.col(name), {r: _drawn(k, "rack", {n: total(x) for n, x in own.items()}) for r, own in regions.items()}))
    return out.withColumn(name, within(F.col(name), {n: _drawn(k, "shard", shards) for n, shards in racks.items()}))


def numbered(rows: DataFrame, shard: str, name: str = "slot") -> DataFrame:
    """`rows` with their place in their shard, from 0 without gaps.

    A shard can hold more rows than one task should sort, so its rows are numbered in groups, and each
    group starts where the one before it ends. The rows are stored first: their numbers then hold even
    if a task runs again.
    """
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "placed")
    groups = max(1, -(-rows.count() // NUMBERED_ROWS))
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(shard, "_group").agg(F.count("*").alias("_n"))
    starts = sizes.select(shard, "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard, "_group").orderBy("_row")) - 1
    out = rows.withColumn("_within", within).join(starts, [shard, "_group"])
    return out.withColumn(name, F.col("_start") + F.col("_within")).drop("_row", "_group", "_within", "_start")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of each document, its slot there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = placed(placed(rows, "doc_id", even_tree(SHARDS)), "doc_id", even_tree(SHARDS + 1), "grown_shard")
    return numbered(rows, "shard").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
