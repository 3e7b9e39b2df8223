"""Index definitions: which fact column feeds each component, how it is scaled and weighted.

A component is one stress dimension of the index (traffic, air quality, ...). The two composites
of the product use different weights, NULL rules and label edges, so both are kept as presets.
All values here become Column literals, so Catalyst folds them into the generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

KEY = ("place_id", "obs_date")
ENTITY = "place_id"
DATE = "obs_date"

# Components in display order, with the fact column that feeds each one.
COMPONENT_SOURCE = {
    "traffic": "congestion_index",
    "air_quality": "aqi_estimate",
    "weather": "weather_stress",
    "cost": "cost_index",
    "safety": "crime_score",
}

# Display names of the components, as shown in explanations and charts.
COMPONENT_DISPLAY = {
    "traffic": "Traffic",
    "air_quality": "Air Quality",
    "weather": "Weather",
    "safety": "Safety",
    "cost": "Cost",
}

# Fixed scaling ranges (min, max) of the raw component values.
FIXED_RANGES = {
    "traffic": (0.0, 100.0),
    "air_quality": (0.0, 300.0),
    "weather": (0.0, 100.0),
    "safety": (0.0, 100.0),
    "cost": (20.0, 120.0),
}

# Headline score weights, in the order they are summed.
HEADLINE_WEIGHTS = (
    ("traffic", 0.35),
    ("air_quality", 0.25),
    ("weather", 0.20),
    ("safety", 0.10),
    ("cost", 0.10),
)

# Feature composite weights, in the order they are summed.
FEATURE_WEIGHTS = (
    ("traffic", 0.25),
    ("air_quality", 0.25),
    ("weather", 0.20),
    ("cost", 0.15),
    ("safety", 0.15),
)

# Band edges of the stress labels and their names.
LABEL_EDGES = (25.0, 50.0, 75.0)
LABEL_NAMES = ("Low", "Moderate", "High", "Critical")
UNKNOWN_LABEL = "Unknown"

# Components that are smoothed and trended in the feature table.
ROLLING_COMPONENTS = ("traffic", "air_quality", "weather")

# Components whose missing values are filled with 0 instead of the entity median.
ZERO_FILLED = ("weather",)

# Metrics screened by the z-score detector, as (name, source column).
ANOMALY_METRICS = (
    "congestion_index",
    "aqi_estimate",
    "weather_stress",
    "crime_score",
    "total_stress_score",
)

# Fact columns loaded from each landed feed: feed -> ((target column, record field), ...).
FEED_COLUMNS = {
    "traffic": (
        ("congestion_index", "congestion_index"),
        ("current_speed_kmph", "current_speed_kmph"),
        ("free_flow_speed", "free_flow_speed_kmph"),
    ),
    "airquality": (
        ("avg_pm25", "avg_pm25"),
        ("avg_no2", "avg_no2"),
        ("aqi_estimate", "aqi_estimate"),
    ),
    "weather": (
        ("temp_c", "temp_c"),
        ("feels_like_c", "feels_like_c"),
        ("humidity_pct", "humidity_pct"),
        ("wind_speed_mps", "wind_speed_mps"),
        ("rain_1h_mm", "rain_1h_mm"),
        ("weather_stress", "weather_stress_score"),
    ),
    "cost": (
        ("cost_index", "cost_of_living_index"),
        ("rent_index", "rent_index"),
    ),
    "safety": (("crime_score", "crime_score"),),
}

# Measure columns of the fact panel, in table order.
FACT_MEASURES = (
    "congestion_index",
    "current_speed_kmph",
    "free_flow_speed",
    "avg_pm25",
    "avg_no2",
    "aqi_estimate",
    "temp_c",
    "feels_like_c",
    "humidity_pct",
    "wind_speed_mps",
    "rain_1h_mm",
    "weather_stress",
    "cost_index",
    "rent_index",
    "crime_score",
)


@dataclass(frozen=True)
class IndexSpec:
    """One composite index: component sources, scaling ranges, weights and label rule."""

    sources: dict = field(default_factory=lambda: dict(COMPONENT_SOURCE))
    ranges: dict = field(default_factory=lambda: dict(FIXED_RANGES))
    headline_weights: tuple = HEADLINE_WEIGHTS
    feature_weights: tuple = FEATURE_WEIGHTS
    zero_filled: tuple = ZERO_FILLED
    rolling: tuple = ROLLING_COMPONENTS

    @property
    def components(self) -> tuple:
        return tuple(self.sources)


DEFAULT_SPEC = IndexSpec()
