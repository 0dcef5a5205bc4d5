"""Column expressions shared by the operators: days, seasons, exact rounding, CSV text."""

from panelcast.functions.dates import valid_day
from panelcast.functions.exact import (
    exact_mean,
    has_nan,
    rounded_max,
    rounded_mean,
    rounded_min,
    rounded_sum,
)
from panelcast.functions.seasons import (
    SEASON_NAMES,
    heat_stress_type,
    season_of,
    season_order,
)

__all__ = [
    "SEASON_NAMES",
    "exact_mean",
    "has_nan",
    "heat_stress_type",
    "rounded_max",
    "rounded_mean",
    "rounded_min",
    "rounded_sum",
    "season_of",
    "season_order",
    "valid_day",
]
