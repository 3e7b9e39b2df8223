"""Operators over score tables through time: spells of stress, weekly moves, and how good forecasts were."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelindex.operators.forecasting import ARIMA, SEASONAL, forecast_runs, forecasts_only
from panelindex.spec import COMPONENT_DISPLAY, DATE, ENTITY

HIGH_LABELS = ("High", "Critical")


def stress_episodes(scores: DataFrame, labels=HIGH_LABELS) -> DataFrame:
    """Unbroken runs of days with one of the labels: one row for each run, with its peak and mean.

    A day without a row, or with another label, ends a run. Among consecutive days, the date less the row number
    stays the same, which names the run. `is_ongoing` tells whether it lasts to the latest day of all scores.
    """
    latest = F.broadcast(scores.agg(F.max(DATE).alias("latest")))  # one row
    high = scores.where(F.col("stress_label").isin(*labels)).select(ENTITY, DATE, "total_stress_score")
    nth = F.row_number().over(Window.partitionBy(ENTITY).orderBy(DATE))
    peak = F.max(F.struct("total_stress_score", (-F.unix_date(DATE)).alias("early"))).alias("peak")
    runs = high.withColumn("run", F.date_sub(F.col(DATE), nth)).groupBy(ENTITY, "run").agg(
        F.min(DATE).alias("start_date"), F.max(DATE).alias("end_date"), F.count("*").alias("n_days"), peak, F.avg("total_stress_score").alias("mean_score")
    )
    return runs.join(latest).select(
        ENTITY,
        "start_date",
        "end_date",
        "n_days",
        F.col("peak.total_stress_score").alias("peak_score"),
        F.date_from_unix_date(-F.col("peak.early")).alias("peak_date"),
        "mean_score",
        (F.col("end_date") == F.col("latest")).alias("is_ongoing"),
    )


def weekly_movers(contributed: DataFrame) -> DataFrame:
    """Each place's mean score by week (from Monday), its change in percent, and what moved it most.

    `contributed` has the totals and the contribution of each component. The change is against the calendar week
    before, so a week without rows has no successor with a change. Components without a value in one of the two
    weeks are passed over; differences are compared at 6 decimals, and ties go to the earlier component.
    """
    names = {c: f"{c}_contribution" for c in COMPONENT_DISPLAY}
    week = F.date_trunc("week", F.col(DATE)).cast("date").alias("week_start")
    means = [F.avg(c).alias(c) for c in names.values()]
    weeks = contributed.groupBy(ENTITY, week).agg(F.count("*").alias("n_days"), F.avg("total_stress_score").alias("avg_score"), *means)
    by_week = Window.partitionBy(ENTITY).orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    before = lambda c: F.when(follows, F.lag(c).over(by_week))
    weeks = weeks.withColumns({f"{c}_before": before(c) for c in ("avg_score", *names.values())})

    def moved(place: int, component: str) -> Column:
        change = F.round(F.abs(F.col(names[component]) - F.col(f"{names[component]}_before")), 6)
        return F.when(change > 0, F.struct(change.alias("change"), F.lit(-place).alias("place"), F.lit(COMPONENT_DISPLAY[component]).alias("name")))

    most = F.array_max(F.array(*[moved(k, c) for k, c in enumerate(COMPONENT_DISPLAY)]))
    was = F.col("avg_score_before")
    change = F.when(was != 0, 100 * (F.col("avg_score") - was) / was)
    return weeks.select(ENTITY, "week_start", "n_days", "avg_score", change.alias("pct_change"), most["name"].alias("biggest_mover"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """How a later version of a score table differs from an earlier one: new, restated or unchanged rows."""
    old = before.select(ENTITY, DATE, F.col("total_stress_score").alias("old_score"), F.lit(True).alias("known"))
    same = F.col("old_score").eqNullSafe(F.col("new_score"))
    status = F.when(F.col("known").isNull(), "new").when(same, "unchanged").otherwise("restated")
    new = after.select(ENTITY, DATE, F.col("total_stress_score").alias("new_score"), "stress_label")
    return new.join(old, [ENTITY, DATE], "left").select(ENTITY, DATE, "old_score", "new_score", "stress_label", status.alias("status"))


def forecast_backtest(scores: DataFrame, days: int = 30, min_rows: int = 60) -> DataFrame:
    """Both forecasters on each place's last `days` days, which they haven't seen, beside a naive forecast.

    The models learn from the totals dated at least `days` days before a place's last one. The naive forecast
    repeats the last of these. A failed fit has no error and leaves the other model and other places alone.
    """
    totals = scores.where(F.col("total_stress_score").isNotNull()).select(ENTITY, DATE, "total_stress_score")
    past = F.col(DATE) <= F.date_sub(F.max(DATE).over(Window.partitionBy(ENTITY)), days)
    totals = totals.withColumn("past", past)
    train = totals.where("past").drop("past")
    last = train.groupBy(ENTITY).agg(F.count("*").alias("n_train"), F.max(F.struct(DATE, "total_stress_score")).alias("last"))
    last = last.where(F.col("n_train") >= min_rows)
    test = totals.where("not past").join(last, ENTITY).where(F.col(DATE) <= F.date_add("last.obs_date", days))
    models = F.explode(F.array(F.lit(ARIMA), F.lit(SEASONAL))).alias("model")
    test = test.select(ENTITY, F.col(DATE).alias("forecast_date"), "total_stress_score", "n_train", F.col("last.total_stress_score").alias("naive"), models)
    predicted = forecasts_only(forecast_runs(train, steps=days, min_rows=min_rows)).select(ENTITY, "forecast_date", "model", "predicted_score")
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("total_stress_score")))
    out = test.join(predicted, [ENTITY, "forecast_date", "model"], "left").groupBy(ENTITY, "model").agg(
        F.first("n_train").alias("n_train"), F.count("*").alias("n_test"), error("predicted_score").alias("mae"), error("naive").alias("naive_mae")
    )
    best = F.row_number().over(Window.partitionBy(ENTITY).orderBy(F.col("mae").asc_nulls_last(), F.col("model") != ARIMA)) == 1
    return out.withColumn("is_best", best & F.col("mae").isNotNull())


def forecast_accuracy(forecasts: DataFrame, scores: DataFrame) -> DataFrame:
    """Errors of published forecasts whose day has been observed since, for each place and model.

    `coverage` is the share of those with both bounds whose actual score lies between them.
    """
    actual = scores.where(F.col("total_stress_score").isNotNull()).select(ENTITY, F.col(DATE).alias("forecast_date"), F.col("total_stress_score").alias("actual"))
    error = F.col("predicted_score") - F.col("actual")
    within = F.when(F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull(), F.col("actual").between(F.col("lower_bound"), F.col("upper_bound")).cast("int"))
    return forecasts.join(actual, [ENTITY, "forecast_date"]).groupBy(ENTITY, "model").agg(
        F.count("*").alias("n_scored"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"),
        F.avg(within).alias("coverage"),
    )
