"""The ingest stream against one batch merge: equal results, restart safety and replays."""

from __future__ import annotations

import datetime as dt
import os

from panelindex.operators.merge import merge_source_columns
from panelindex.plans.ingest import reload_day
from panelindex.sources.daytable import DayTable
from panelindex.sources.store import new_run_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replacing_days_leaves_the_others(spark):
    schema = spark.createDataFrame([], "n long, day date").schema
    table = DayTable(spark, f"{new_run_dir(spark, 'test-days')}/t", "day", schema)
    rows = spark.range(6).selectExpr("id as n", "date_add(date'2026-01-01', cast(id % 3 as int)) as day")
    assert not table.exists() and table.read().count() == 0
    table.replace(rows)
    table.replace(table.read(["2026-01-02", "2026-01-03"]).where("n = 1"), ["2026-01-02", "2026-01-03", "2026-01-09"])
    assert sorted(r["n"] for r in table.read().collect()) == [0, 1, 3]
    assert table.days().count() == 4 and table.read(["2026-01-09"]).count() == 0
