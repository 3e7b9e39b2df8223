"""Daily ranks and rank movement.

Ranking needs two partitionings: by (date, score) to rank places against each other, then by
place to compare a place's rank with its own rank seven rows earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelindex.functions import band_label
from panelindex.operators import scoring
from panelindex.operators.features import by_place
from panelindex.spec import DATE, IndexSpec


def daily_rank(scores: DataFrame, score_col: str = "total_stress_score") -> DataFrame:
    """Add `rank`: dense rank of the score within its date, highest first; NULL scores get NULL.

    A dense rank depends only on the distinct scores of the day, so the ranking runs on the
    distinct (date, score) pairs, pre-aggregated map-side, and is joined back. No task ever sorts a
    whole day of places, and a score shared by many places is one row of the ranking.
    """
    levels = scores.where(F.col(score_col).isNotNull()).select(DATE, score_col).distinct()
    w = Window.partitionBy(DATE).orderBy(F.col(score_col).desc())
    levels = levels.withColumn("rank", F.dense_rank().over(w).cast("int"))
    return scores.join(levels, [DATE, score_col], "left")


def rank_change(ranked: DataFrame, lag_rows: int = 7) -> DataFrame:
    """Add `rank_change`: rank `lag_rows` rows earlier minus rank now; 0 when either is missing."""
    prev = F.lag("rank", lag_rows).over(by_place())
    return ranked.withColumn("rank_change", F.coalesce(prev - F.col("rank"), F.lit(0)).cast("int"))


def custom_index(scored: DataFrame, spec: IndexSpec) -> DataFrame:
    """Scores, label and daily rank under the weights and ranges of `spec`, beside the rank of the standard score.

    `scored` has the raw measures and the standard `total_stress_score`. Measures are scaled by the ranges
    alone, not within their place. Weights need not add up to 1.
    """
    own = scored.withColumnRenamed("total_stress_score", "standard_score").transform(lambda d: scoring.scale_fixed_range(d, spec))
    own = own.withColumns({f"{c}_score": F.col(f"{c}_fixed") for c in spec.components})
    own = scoring.composite_reweighted(own, spec).withColumnRenamed("total_stress_score", "total_score")
    own = daily_rank(own, "total_score").withColumnRenamed("rank", "own_rank")
    own = daily_rank(own, "standard_score").withColumnRenamed("rank", "standard_rank")
    scores = [f"{c}_score" for c, _ in spec.headline_weights]
    return own.select("place_id", DATE, *scores, "total_score", band_label("total_score", closed=True).alias("label"), "own_rank", "standard_rank")


def build_rankings(scores: DataFrame) -> DataFrame:
    """The ranking table from score rows: rank, total, label and rank change per place and day."""
    out = rank_change(daily_rank(scores))
    return out.select("place_id", DATE, "rank", "total_stress_score", "stress_label", "rank_change")
