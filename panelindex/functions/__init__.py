"""Scalar rules as Column -> Column functions; they stay inside whole-stage codegen."""

from panelindex.functions.rules import (
    aqi_band,
    band_label,
    round_half_up,
    scale_fixed,
    season,
    weather_penalty,
    week_of_year_monday,
)

__all__ = [
    "aqi_band",
    "band_label",
    "round_half_up",
    "scale_fixed",
    "season",
    "weather_penalty",
    "week_of_year_monday",
]
