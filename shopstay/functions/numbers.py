"""Exact rounding of ratios.

Reports print rounded percentages and means. Rounding a binary double can turn an
exact tie (1.005) into the wrong side, so ratios of exact quantities (counts or
decimals) are rounded with integer arithmetic: half away from zero, computed as
``floor((2 * |num| * 10^p + |den|) / (2 * |den|))`` on decimal(38, 0) values. All of
it is built-in Column arithmetic, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num, den, places: int, factor: int = 1, scale: int = 0) -> Column:
    """``num * factor / den`` rounded half away from zero to ``places`` decimals, as double.

    ``num`` and ``den`` must be exact: integers, or decimals with at most ``scale``
    fraction digits. The result is null when either side is null or ``den`` is 0.
    """
    num, den = _as_col(num), _as_col(den)
    mult = 10 ** scale
    n = (num * F.lit(mult)).cast(_INT) if scale else num.cast(_INT)
    d = (den * F.lit(mult)).cast(_INT) if scale else den.cast(_INT)
    big = F.lit(factor * 10 ** places).cast(_INT)
    absn, absd = F.abs(n), F.abs(d)
    two = F.lit(2).cast(_INT)
    # integral division truncates, which is floor here because both sides are >= 0
    quotient = F.call_function("div", two * absn * big + absd, two * absd)
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    value = signed.cast("double") / F.lit(float(10 ** places))
    return F.when(d != 0, value)


def percent(part, whole, places: int, scale: int = 0) -> Column:
    """``part * 100 / whole`` rounded half away from zero; null when ``whole`` is 0."""
    return round_ratio(part, whole, places, factor=100, scale=scale)


def round_double(c, places: int) -> Column:
    """Half-up rounding of a double through its shortest decimal form (Spark's ``round``)."""
    return F.round(_as_col(c), places)


_DIGITS = 10 ** 18


def ratio_sort_keys(num, den) -> list[Column]:
    """Integer keys that order ``num / den`` exactly (``num >= 0``, ``den > 0``): the first 18
    and the next 18 decimal digits of the ratio. Sorting on both, in the same direction,
    orders ratios exactly whenever the product of two denominators is below 1e36."""
    n, d = _as_col(num).cast(_INT), _as_col(den).cast(_INT)
    scale = F.lit(_DIGITS).cast(_INT)
    first = F.call_function("div", n * scale, d)
    rest = F.call_function("div", (n * scale - first.cast(_INT) * d) * scale, d)
    return [first, rest]
