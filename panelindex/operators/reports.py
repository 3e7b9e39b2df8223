"""Aggregations over score, feature and anomaly tables.

All of these are partial + final hash aggregations, so a hot place or a hot label is combined
map-side before the shuffle. Exact percentiles hold one place's values at a time, which is bounded
by its series length; the approximate form is for very long series or very many rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelindex.functions import round_half_up, season
from panelindex.operators.ordering import global_position
from panelindex.spec import DATE, ENTITY

CORRELATED = (
    "traffic_score",
    "air_quality_score",
    "weather_score",
    "safety_score",
    "cost_score",
    "total_stress_score",
)


def entity_summary(features: DataFrame) -> DataFrame:
    """Per place: mean, min, max of the feature composite (1 dp) and the label of its latest row."""
    x = F.col("composite_stress_score")
    out = features.groupBy(ENTITY).agg(
        round_half_up(F.avg(x), 1).alias("avg_stress"),
        round_half_up(F.min(x), 1).alias("min_stress"),
        round_half_up(F.max(x), 1).alias("max_stress"),
        F.max_by("stress_label", DATE).alias("current_label"),
    )
    return out


def label_distribution(scores: DataFrame) -> DataFrame:
    """Rows per label, and how many of them carry a total."""
    return scores.groupBy("stress_label").agg(
        F.count("total_stress_score").alias("n_scores"), F.count(F.lit(1)).alias("n_rows")
    )


def seasonal_profile(scores: DataFrame) -> DataFrame:
    """Per place and season, years pooled: mean, max, min (2 dp) and count of totals."""
    x = F.col("total_stress_score")
    return scores.groupBy(ENTITY, season(DATE).alias("season")).agg(
        round_half_up(F.avg(x)).alias("mean_score"),
        round_half_up(F.max(x)).alias("max_score"),
        round_half_up(F.min(x)).alias("min_score"),
        F.count(x).alias("n_scores"),
    )


def monthly_average(scores: DataFrame) -> DataFrame:
    """Mean total per place and `yyyy-MM` month, unrounded, with the number of rows."""
    return scores.groupBy(ENTITY, F.date_format(DATE, "yyyy-MM").alias("month")).agg(
        F.avg("total_stress_score").alias("avg_score"), F.count(F.lit(1)).alias("n_days")
    )


def correlation_matrix(scores: DataFrame, columns=CORRELATED) -> DataFrame:
    """Pearson r (3 dp) for every ordered pair of columns over pairwise-complete rows, in one pass.

    `regr_*` aggregates skip rows where either side is NULL, which is exactly pairwise deletion;
    a constant column gives a zero sum of squares and so a NULL r.
    """
    aggs = []
    for a in columns:
        for b in columns:
            y, x = F.col(b), F.col(a)
            r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
            aggs.append(F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"),
                                 round_half_up(r, 3).alias("r"), F.regr_count(y, x).alias("n_pairs")))
    one_row = scores.agg(F.array(*aggs).alias("_pairs"))
    return one_row.select(F.inline("_pairs"))


def entity_profile(scores: DataFrame) -> DataFrame:
    """Per place: means of the total and the five component scores, 2 dp."""
    pairs = (
        ("avg_stress_score", "total_stress_score"),
        ("avg_traffic", "traffic_score"),
        ("avg_air_quality", "air_quality_score"),
        ("avg_weather", "weather_score"),
        ("avg_safety", "safety_score"),
        ("avg_cost", "cost_score"),
    )
    return scores.groupBy(ENTITY).agg(*[round_half_up(F.avg(src)).alias(name) for name, src in pairs])


def score_distribution(scores: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Per place: quartiles (linear interpolation), IQR, whiskers and the outlier count.

    The quartiles come from one aggregation; the whiskers need the fences, so the values are
    joined to their place's quartiles and aggregated again. Both sides are grouped by place.
    """
    x = F.col("total_stress_score")
    vals = scores.select(ENTITY, x.alias("v")).where(F.col("v").isNotNull())
    q = vals.groupBy(ENTITY).agg(
        F.count("v").alias("n"), F.percentile("v", [0.25, 0.5, 0.75]).alias("_q")
    ).select(ENTITY, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - F.lit(whisker) * F.col("iqr")
    hi = F.col("q3") + F.lit(whisker) * F.col("iqr")
    joined = vals.join(q, ENTITY)
    return joined.groupBy(ENTITY, "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("n_outliers"),
    )


def approx_score_distribution(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per place: approximate quartiles (GK sketch, rank error about 1 / accuracy) and exact n."""
    x = F.col("total_stress_score")
    out = scores.where(x.isNotNull()).groupBy(ENTITY).agg(
        F.count(x).alias("n"), F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return out.select(ENTITY, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Flagged findings per metric, plus an 'all' row; forest findings are neither spike nor drop."""
    flagged = anomalies.where(F.col("is_anomaly") == 1)
    aggs = [
        F.count(F.lit(1)).alias("n_flagged"),
        F.count_if(F.col("anomaly_type") == "spike").alias("n_spikes"),
        F.count_if(F.col("anomaly_type") == "drop").alias("n_drops"),
    ]
    per_metric = flagged.groupBy("metric").agg(*aggs)
    overall = flagged.agg(*aggs).select(F.lit("all").alias("metric"), "n_flagged", "n_spikes", "n_drops")
    return per_metric.unionByName(overall)


def coverage_counts(facts: DataFrame) -> DataFrame:
    """Rows and date span per place, with table totals on every row (scalar subqueries)."""
    per_place = facts.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date")
    )
    total_rows = facts.select(F.count(F.lit(1))).scalar()
    n_places = facts.select(F.count_distinct(ENTITY)).scalar()
    return per_place.select("*", total_rows.alias("total_rows"), n_places.alias("n_places"))


def position_within(df: DataFrame, group: str, order: list[Column], name: str = "position") -> DataFrame:
    """1-based position inside each group by `order`, computed without one task per group.

    A global position over (group, order) minus the first position of the group; the per-group
    minimum is one row per group.
    """
    ranked = global_position(df, [F.col(group).asc()] + order, "_gpos")
    firsts = ranked.groupBy(group).agg(F.min("_gpos").alias("_first"))
    out = ranked.join(firsts, group)
    return out.withColumn(name, (F.col("_gpos") - F.col("_first") + F.lit(1)).cast("int")).drop("_gpos", "_first")
