"""Global positions, versioned tables and keyed upserts."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from panelindex.operators.ordering import global_position
from panelindex.sources.store import TableStore, new_run_dir


def test_global_position_matches_row_number(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 1.0, 2.0, 3.0, rnd.random()])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, score double").repartition(7)
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in global_position(df, order).collect()}
    want = {r["id"]: r["p"] for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_global_position_keeps_every_row_of_a_large_wide_table(spark):
    n = 200_000
    df = spark.range(n).select("id", F.concat(F.lit("place "), F.xxhash64("id")).alias("name"), F.repeat(F.lit("x"), 200).alias("wide"))
    got = global_position(df, [F.col("name"), F.col("id")])
    row = got.agg(F.count("*"), F.countDistinct("id"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(row) == (n, n, n, 1, n)


def test_upsert_keeps_other_rows_and_first_creation(spark):
    store = TableStore(spark, new_run_dir(spark, "test-upsert"))
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    schema = "k bigint, v double, created_at timestamp"
    store.replace("t", spark.createDataFrame([(1, 1.0, t0), (2, 2.0, t0)], schema))
    new = spark.createDataFrame([(2, 20.0, t1), (3, 30.0, t1)], schema)
    once = sorted(tuple(r) for r in store.upsert("t", new, ["k"], keep_first=("created_at",)).collect())
    assert once == [(1, 1.0, t0), (2, 20.0, t0), (3, 30.0, t1)]
    twice = sorted(tuple(r) for r in store.upsert("t", new, ["k"], keep_first=("created_at",)).collect())
    assert twice == once


def test_uncommitted_version_is_invisible(spark, tmp_path):
    root = str(tmp_path / "store")
    store = TableStore(spark, root)
    store.replace("t", spark.createDataFrame([(1,)], "k int"))
    # A version folder without a commit marker, as a failed job would leave it.
    (tmp_path / "store" / "t" / "v000002").mkdir()
    (tmp_path / "store" / "t" / "v000002" / "part-0.parquet").write_bytes(b"partial")
    assert [r["k"] for r in store.read("t").collect()] == [1]
    assert store.replace("t", spark.createDataFrame([(5,)], "k int")).first()["k"] == 5
