"""Indian seasons and the heat-stress label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names in display order, each with its calendar months. December
# belongs to the winter of its own calendar year.
SEASONS = [
    ("Winter", [12, 1, 2]),
    ("Summer", [3, 4, 5, 6]),
    ("Monsoon", [7, 8, 9]),
    ("Post-Monsoon", [10, 11]),
]
SEASON_NAMES = [name for name, _ in SEASONS]


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def season_of(month) -> Column:
    """Season name of a month number; NULL for NULL or out-of-range months."""
    month = _col(month)
    expr = None
    for name, months in SEASONS:
        cond = month.isin(months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def season_order(season) -> Column:
    """Display position of a season: 1 Winter, 2 Summer, 3 Monsoon, 4 Post-Monsoon."""
    position = F.array_position(F.array(*[F.lit(n) for n in SEASON_NAMES]), _col(season))
    return F.when(position > 0, position.cast("int"))


def heat_stress_type(mean_gap) -> Column:
    """Label of the mean of (actual high - apparent high).

    Below zero is `cold`, above zero `heat`, zero or NULL `neutral`. The sign is
    actual minus apparent, so a place that feels hotter than it is reads `cold`.
    NaN compares above every number and reads `heat`.
    """
    mean_gap = _col(mean_gap)
    return (
        F.when(mean_gap < 0, F.lit("cold"))
        .when(mean_gap > 0, F.lit("heat"))
        .otherwise(F.lit("neutral"))
    )
