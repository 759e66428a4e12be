"""Builders for the DuckDB reference SQL that the test suite checks each query against.

DuckDB divides decimals in double precision, so the reference SQL rounds means with integer
arithmetic instead: for an exact integer numerator ``s`` (in units of ``10^-scale``) and a
count ``n``, the mean rounded half away from zero to ``p`` places is
``sign(s) * ((2*|s|*10^p + n*10^scale) // (2*n*10^scale))`` units of ``10^-p``.
"""

from __future__ import annotations


def int_ratio(num: str, den: str, places: int, scale: int = 0, width: int = 38) -> str:
    """SQL for ``num / den`` rounded half away from zero; ``num`` holds ``scale`` decimals."""
    n = f"CAST(({num}) * {10**scale} AS HUGEINT)" if scale else f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT) * {10**scale}" if scale else f"CAST(({den}) AS HUGEINT)"
    rounded = f"(sign({n}) * ((2 * abs({n}) * {10**places} + {d}) // (2 * {d})))"
    unit = f"CAST(1 AS DECIMAL({places + 1},{places}))" if places == 0 else (
        f"CAST(0.{'0' * (places - 1)}1 AS DECIMAL({places + 1},{places}))"
    )
    return f"(CASE WHEN ({den}) > 0 THEN CAST({rounded} AS DECIMAL(38,0)) * {unit} END)"


def mean(expr: str, places: int, scale: int = 0) -> str:
    """SQL aggregate: exact mean of the non-NULL values of ``expr``."""
    return int_ratio(f"sum({expr})", f"count({expr})", places, scale)


def share(cond: str, over: str, places: int = 4) -> str:
    """SQL aggregate: rows where ``cond`` holds among rows where ``over`` is not NULL."""
    return int_ratio(f"count(*) FILTER (WHERE {cond})", f"count({over})", places)


def whole_days(later: str, earlier: str) -> str:
    """SQL: elapsed 24-hour periods, truncated toward zero."""
    return f"CAST(extract(day FROM ({later}) - ({earlier})) AS INTEGER)"
