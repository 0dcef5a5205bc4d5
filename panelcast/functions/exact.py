"""Aggregates whose rounding is exact in decimal.

Summing doubles and rounding the binary result gets ties wrong: the mean of
1.1, 1.0, 1.0 and 1.0 is exactly 1.025, which rounds half away from zero to
1.03, but the double mean is 1.02499999... Here each finite value is taken as
the decimal it prints as, and sums, means and rounding (half away from zero) use
decimal arithmetic with 17 places.

NaN and infinities have no decimal, nor have magnitudes from 1e19, which hold no
fraction. A group with one of them uses double arithmetic, whose IEEE rules are
the wanted ones there: NaN makes means and sums NaN.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(36,17)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _any(cond: Column) -> Column:
    return F.max(cond.cast("int")) == 1


def has_nan(c) -> Column:
    """True when the group holds a NaN (NULL when it holds no values)."""
    return _any(F.isnan(_col(c)))


def _exact_parts(a, b=None):
    """The value as a double and as a decimal, and whether it has no decimal."""
    parts = [_col(c) for c in (a, b) if c is not None]
    decimals = [c.try_cast(EXACT) for c in parts]
    double, decimal = (parts[0], decimals[0]) if b is None else (parts[0] - parts[1], decimals[0] - decimals[1])
    return double, decimal, double.isNotNull() & decimal.isNull()


def rounded_mean(a, b=None, places: int = 2) -> Column:
    """Mean of a (or of a - b), NULLs skipped, rounded half away from zero."""
    double, decimal, odd = _exact_parts(a, b)
    return F.when(_any(odd), F.round(F.avg(double), places)).otherwise(F.round(_mean(decimal), places).cast("double"))


def exact_mean(a, b=None) -> Column:
    """Unrounded mean of a (or of a - b), summed exactly, as a double."""
    double, decimal, odd = _exact_parts(a, b)
    return F.when(_any(odd), F.avg(double)).otherwise(_mean(decimal).cast("double"))


def _mean(decimal: Column) -> Column:
    return F.try_divide(F.try_sum(decimal), F.count(decimal).cast("decimal(20,0)"))


def rounded_sum(a, places: int = 2) -> Column:
    """Sum of a, NULLs skipped, rounded half away from zero; NULL for no values."""
    double, decimal, odd = _exact_parts(a)
    exact = F.round(F.try_sum(decimal), places).cast("double")
    return F.when(_any(odd), F.round(F.sum(double), places)).otherwise(exact)


def rounded_max(a, places: int = 2) -> Column:
    """Largest value rounded half away from zero; NaN is the largest value."""
    return F.round(F.max(_col(a)), places)


def rounded_min(a, places: int = 2) -> Column:
    """Smallest value rounded half away from zero; a NaN in the group wins."""
    a = _col(a)
    return F.when(has_nan(a), F.lit(float("nan"))).otherwise(F.round(F.min(a), places))
