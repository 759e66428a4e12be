"""Column expressions shared by the views and reports.

All of them are built-in Spark functions, so they stay inside whole-stage code generation.

Exact means and ratios. Spark's decimal ``avg`` keeps only four extra digits and can round
twice, and any finite-precision division can land on the wrong side of a rounding boundary.
The helpers here therefore round with integer arithmetic: each value is scaled to an exact
integer (``decimal(38,0)``) before it is summed, and the rounded quotient is
``(2|a| + |b|) div (2|b|)`` in units of the last kept digit, which is exact whenever that
result fits in a long (every output type here is far below that).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed 24-hour periods from ``earlier`` to ``later``, truncated toward zero.

    Taken from the day field of the day-time interval, so -36 h gives -1 and +47 h gives 1,
    unlike ``datediff`` which counts calendar-date boundaries. NULL if either side is NULL.
    """
    return F.extract(F.lit("DAY"), col(later) - col(earlier)).cast("int")


def month_label(ts: str | Column) -> Column:
    """Purchase month as ``yyyy-MM``."""
    return F.date_format(col(ts), "yyyy-MM")


_INT = DecimalType(38, 0)


def _pow10(n: int) -> Column:
    return F.lit(Decimal(10) ** n)


def unscaled(c: Column, scale: int) -> Column:
    """``c * 10^scale`` as an integer-valued ``decimal(38,0)``; exact for ``decimal(p, scale)``
    inputs with ``p + scale <= 36``, which covers money, sizes and coordinates."""
    return (c * _pow10(scale)).cast(_INT) if scale else c.cast(_INT)


def rounded_quotient(a: Column, b: Column, places: int, shift: int = 0) -> Column:
    """``a * 10^shift / b`` rounded half away from zero to ``places`` decimals.

    ``a`` and ``b`` are exact integers (any integral or ``decimal(_, 0)`` type). NULL when
    ``b`` is 0 or NULL. The result is ``decimal(38, places)``.
    """
    a, b = a.cast(_INT), b.cast(_INT)
    e = shift + places
    if e > 0:
        a = (a * _pow10(e)).cast(_INT)
    elif e < 0:
        b = (b * _pow10(-e)).cast(_INT)
    abs_a, abs_b = F.abs(a), F.abs(b)
    magnitude = F.call_function("div", abs_a * 2 + abs_b, abs_b * 2)
    negative = (a < 0) != (b < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    value = signed.cast(DecimalType(20, 0)) * F.lit(Decimal(1).scaleb(-places))
    return F.when(b != 0, value.cast(DecimalType(38, places)))


def exact_ratio(numerator: Column, denominator: Column, places: int, in_scale: int = 0, den_scale: int = 0) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals.

    ``numerator`` has ``in_scale`` decimals and ``denominator`` ``den_scale`` (0 for counts);
    both are exact. NULL when the denominator is 0 or NULL.
    """
    a = unscaled(numerator, in_scale)
    b = unscaled(denominator, den_scale)
    return rounded_quotient(a, b, places, shift=den_scale - in_scale)


def exact_mean(c: str | Column, places: int, in_scale: int = 0) -> Column:
    """Aggregate: exact mean of the non-NULL values of ``c``, rounded half away from zero.

    ``in_scale`` is the number of decimals of ``c`` (0 for integer columns). Each value is
    scaled to an integer before the sum, so no digit is lost. NULL when there is no value.
    """
    x = col(c)
    # Integers sum exactly as longs inside generated code (ANSI mode raises on overflow);
    # decimals are summed as unscaled integers so no digit is lost.
    total = F.sum(x.cast("long")) if in_scale == 0 else F.sum(unscaled(x, in_scale))
    return rounded_quotient(total, F.count(x), places, shift=-in_scale)


def exact_share(flag: Column, places: int = 4) -> Column:
    """Aggregate: share of rows where the boolean ``flag`` is true among rows where it is not NULL."""
    return rounded_quotient(F.count_if(flag), F.count(flag), places)
