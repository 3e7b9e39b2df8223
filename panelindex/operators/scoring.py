"""The headline score: component scores, the reweighted composite, labels and contributions.

Scores are computed on the same rows as the features, so the score table needs no join back to
the facts: every column here is a projection over the per-place windows of `features`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelindex.functions import band_label, round_half_up, scale_fixed
from panelindex.operators.features import with_features
from panelindex.spec import COMPONENT_DISPLAY, DATE, DEFAULT_SPEC, ENTITY, IndexSpec

SCORE_COLUMNS = (
    "traffic_score",
    "air_quality_score",
    "weather_score",
    "cost_score",
    "safety_score",
    "total_stress_score",
    "stress_label",
)


def scale_fixed_range(facts: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Add `<component>_fixed`: raw value scaled by the configured range, comparable across places."""
    return facts.withColumns(
        {f"{comp}_fixed": scale_fixed(src, *spec.ranges[comp]) for comp, src in spec.sources.items()}
    )


def component_scores(df: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Add `<component>_score`: the per-place norm when present, else the fixed-range value."""
    return df.withColumns(
        {f"{comp}_score": F.coalesce(F.col(f"{comp}_norm"), F.col(f"{comp}_fixed")) for comp in spec.components}
    )


def composite_reweighted(df: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the headline total: weighted mean over the components present, 2 dp, and their count."""
    num = F.lit(0.0)
    den = F.lit(0.0)
    n = F.lit(0)
    for comp, weight in spec.headline_weights:
        x = F.col(f"{comp}_score")
        num = num + F.when(x.isNotNull(), x * F.lit(weight)).otherwise(F.lit(0.0))
        den = den + F.when(x.isNotNull(), F.lit(weight)).otherwise(F.lit(0.0))
        n = n + F.when(x.isNotNull(), F.lit(1)).otherwise(F.lit(0))
    total = F.when(den > F.lit(0.0), round_half_up(num / den))
    return df.withColumns({"total_stress_score": total, "n_components": n.cast("int")})


def contributions(df: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Add `<component>_contribution` = score x weight, 2 dp, not renormalised."""
    return df.withColumns(
        {f"{comp}_contribution": round_half_up(F.col(f"{comp}_score") * F.lit(w)) for comp, w in spec.headline_weights}
    )


def with_scores(facts: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Facts with features, component scores, the total and its label, in one pass.

    The feature composite's label is kept as `feature_label`; `stress_label` is the headline label.
    """
    out = with_features(facts, spec).withColumnRenamed("stress_label", "feature_label")
    out = scale_fixed_range(out, spec).transform(lambda d: component_scores(d, spec))
    out = composite_reweighted(out, spec)
    return out.withColumn("stress_label", band_label("total_stress_score", closed=True))


def build_scores(facts: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """The score table: one row per (place_id, obs_date)."""
    return with_scores(facts, spec).select(ENTITY, DATE, *SCORE_COLUMNS)


def explain_scores(scored: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Explain score rows: contributions (NULL as 0), drivers ranked, the biggest driver.

    `scored` carries component scores, the total, the label and the raw measures. Drivers are
    sorted by contribution descending; equal contributions keep the display order.
    """
    contrib = contributions(scored, spec)
    order = list(COMPONENT_DISPLAY)
    filled = {f"{c}_contribution": F.coalesce(F.col(f"{c}_contribution"), F.lit(0.0)) for c in order}
    contrib = contrib.withColumns(filled)
    entries = F.array(
        *[
            F.struct(
                (F.lit(0.0) - F.col(f"{c}_contribution")).alias("neg"),
                F.lit(i).alias("pos"),
                F.lit(COMPONENT_DISPLAY[c]).alias("name"),
            )
            for i, c in enumerate(order)
        ]
    )
    drivers = F.transform(F.array_sort(entries), lambda e: e["name"])
    return contrib.withColumns({"drivers": drivers}).withColumn("biggest_driver", F.element_at("drivers", 1))
