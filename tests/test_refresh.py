"""The daily refresh: a failing step, and a second run for the same day."""

from __future__ import annotations

from panelindex.operators import features
from panelindex.plans import refresh
from panelindex.sources.store import new_run_dir
from panelindex.tables import read_facts, read_table


def test_a_failed_step_is_reported_and_a_second_run_changes_nothing(spark, sf0001, monkeypatch):
    def fail(scores):
        raise ValueError("no forecasts today")

    monkeypatch.setattr(refresh.forecasting, "forecast_runs", fail)
    root = new_run_dir(spark, "warehouse")
    wh = refresh.Warehouse(spark, root)
    wh.seed_facts(read_facts(spark, sf0001))
    landings, places = read_table(spark, sf0001, "landings"), read_table(spark, sf0001, "places")
    first = refresh.run_daily_refresh(spark, root, landings, places)
    tables = {name: wh.tables.read(name) for name in ("features", "rankings", "tiers", "quality_findings")}
    assert tables["features"].exceptAll(features.build_features(wh.current_facts())).count() == 0 < tables["features"].count()
    status = {r["step"]: (r["state"], r["message"]) for r in wh.tables.read("run_status").collect()}
    assert status.pop("forecasts") == ("failed", "ValueError: no forecasts today")
    assert {state for state, _ in status.values()} == {"ok"} and not wh.tables.exists("forecasts")

    again = refresh.run_daily_refresh(spark, root, landings, places)
    assert again.count() == first.count() and again.exceptAll(first).count() == 0
    for name, rows in tables.items():
        now = wh.tables.read(name)
        assert now.count() == rows.count() and now.exceptAll(rows).count() == 0, name
