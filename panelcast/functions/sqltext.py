"""SQL text stating the panel's rules, for the reference queries kept beside each job.

The reference queries are plain SQL over the raw tables, registered as views
under their table names, written for DuckDB. They state what a job returns
independently of how Spark computes it, and the tests compare the two.
"""

from panelcast.schema import HISTORY_COLUMNS


def valid_day(c: str) -> str:
    """Trimmed yyyy-M-d text as a real date, else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_strptime(trim({c}), '%Y-%m-%d')::DATE END"
    )


def _fixed_units(x: str) -> str:
    # Exact value in millionths as an integer; NaN and huge values are left out.
    return f"(CASE WHEN NOT isnan({x}) AND abs({x}) < 1e9 THEN {x} END)::DECIMAL(18,6)"


def _odd(x: str) -> str:
    return f"bool_or(isnan({x}) OR abs({x}) >= 1e9)"


def rounded_mean(a: str, b: str | None = None) -> str:
    """Mean of a (or a - b) exact in decimal, rounded half away from zero to 2 places."""
    if b is None:
        units, odd, dbl = _fixed_units(a), _odd(a), a
    else:
        units = f"({_fixed_units(a)} - {_fixed_units(b)})"
        odd, dbl = f"({_odd(a)} OR {_odd(b)})", f"({a} - {b})"
    s = f"(sum({units}) * 1000000)::HUGEINT"
    n = f"count({units})"
    exact = f"(sign({s}) * ((2 * abs({s}) + 10000 * {n}) // (20000 * {n}))) / 100.0"
    return f"(CASE WHEN {odd} THEN round(avg({dbl}), 2) WHEN {n} = 0 THEN NULL ELSE {exact} END)"


def exact_mean(a: str, b: str) -> str:
    """Unrounded mean of a - b, summed exactly."""
    units = f"({_fixed_units(a)} - {_fixed_units(b)})"
    odd = f"({_odd(a)} OR {_odd(b)})"
    return (
        f"(CASE WHEN {odd} THEN avg({a} - {b}) WHEN count({units}) = 0 THEN NULL "
        f"ELSE sum({units})::DOUBLE / count({units}) END)"
    )


def rounded_sum(x: str) -> str:
    s = f"(sum({_fixed_units(x)}) * 1000000)::HUGEINT"
    exact = f"(sign({s}) * ((2 * abs({s}) + 10000) // 20000)) / 100.0"
    return f"(CASE WHEN {_odd(x)} THEN round(sum({x}), 2) ELSE {exact} END)"


def rounded_max(x: str) -> str:
    return f"round(max({x}), 2)"


def rounded_min(x: str) -> str:
    return f"(CASE WHEN bool_or(isnan({x})) THEN 'nan'::DOUBLE ELSE round(min({x}), 2) END)"


def heat_stress_type(mean: str) -> str:
    return f"(CASE WHEN {mean} < 0 THEN 'cold' WHEN {mean} > 0 THEN 'heat' ELSE 'neutral' END)"


def season_of(month: str) -> str:
    return (
        f"(CASE WHEN {month} IN (12, 1, 2) THEN 'Winter' WHEN {month} IN (3, 4, 5, 6) THEN 'Summer' "
        f"WHEN {month} IN (7, 8, 9) THEN 'Monsoon' WHEN {month} IN (10, 11) THEN 'Post-Monsoon' END)"
    )


def _history_order() -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in HISTORY_COLUMNS if c != "loaded_at")


# The current history as a CTE named `current_rows`: one row per
# (location_id, valid day), latest loaded_at, ties to the least row with
# NULLs last; `date` is the valid day.
CURRENT_ROWS_CTE = f"""
parsed AS (
  SELECT *, {valid_day('date')} AS day FROM observations
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY location_id, day ORDER BY loaded_at DESC, {_history_order()}
  ) AS rn
  FROM parsed WHERE day IS NOT NULL
),
current_rows AS (
  SELECT {', '.join('day AS date' if c == 'date' else c for c in HISTORY_COLUMNS)}
  FROM ranked WHERE rn = 1
)"""
