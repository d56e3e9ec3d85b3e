"""Column expressions with semantics of their own.

Everything here returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Population is stored in thousands, so total GDP is rate * size * 1000.
POPULATION_UNIT = 1000

# The one country name the staging layer rewrites, and what it becomes.
RECODED_COUNTRY_FROM = "Taiwan, Province of China"
RECODED_COUNTRY_TO = "Taiwan"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-NULL number that is neither NaN nor infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: str | Column) -> Column:
    """NaN and infinities become NULL; other values pass through."""
    c = col(c)
    return F.when(is_finite(c), c)


def round_half_away(c: str | Column, digits: int = 0) -> Column:
    """Round a double to ``digits`` places, halves away from zero.

    Scaling first makes the decision on the double that is actually stored
    (1.005 is slightly below the half and rounds down), which is what a
    decimal-text based rounding would get wrong.
    """
    c = col(c).cast("double")
    if digits == 0:
        return F.round(c, 0)
    scale = float(10**digits)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def to_int64(c: str | Column) -> Column:
    """Nearest 64-bit integer, halves away from zero; NaN and infinities become NULL."""
    return F.round(finite_or_null(c), 0).cast("long")


def recode_value(c: str | Column, old: str, new: str) -> Column:
    """Exact-match recode: ``old`` becomes ``new``; every other value, NULL included, passes."""
    c = col(c)
    return F.when(c == F.lit(old), F.lit(new)).otherwise(c)


def year_to_date(year: str | Column) -> Column:
    """1 January of an integer year as a date; NULL stays NULL."""
    return F.make_date(col(year).cast("int"), F.lit(1), F.lit(1))


def format_year(year: str | Column) -> Column:
    """ISO text of 1 January of an integer year, zero-padded to four digits; NULL stays NULL."""
    y = col(year)
    return F.when(y.isNotNull(), F.format_string("%04d-01-01", y.cast("int")))


def year_diff(end: str | Column, start: str | Column) -> Column:
    """Difference in calendar years between two dates."""
    return F.year(col(end)) - F.year(col(start))


def scaled_product(rate: str | Column, size: str | Column, scale: int = POPULATION_UNIT) -> Column:
    """Total GDP in 64-bit integer arithmetic; with ANSI mode an overflow raises."""
    return col(rate).cast("long") * col(size).cast("long") * F.lit(scale).cast("long")


def double_product(rate: str | Column, size: str | Column, scale: int = POPULATION_UNIT) -> Column:
    """Total GDP in double arithmetic; a non-finite product becomes NULL."""
    p = col(rate).cast("double") * col(size).cast("double") * F.lit(float(scale))
    return finite_or_null(p)


def percent_of(part: str | Column, total: str | Column, digits: int = 2) -> Column:
    """``part / total * 100`` in double, rounded half away from zero; NULL when total is 0."""
    part, total = col(part), col(total)
    pct = part.cast("double") / total.cast("double") * F.lit(100.0)
    return F.when(total != 0, round_half_away(pct, digits))


def lerp(x: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Straight line through (x0, y0) and (x1, y1) at x, multiplying before dividing."""
    y0d, y1d = y0.cast("double"), y1.cast("double")
    span = (x1 - x0).cast("double")
    return F.when(span != 0, y0d + (y1d - y0d) * (x - x0).cast("double") / span).otherwise(y0d)


def has_fraction(c: str | Column) -> Column:
    """True when a non-NULL value is not a whole number; NaN and infinities count as fractional."""
    c = col(c)
    return c.isNotNull() & ~(is_finite(c) & (c == F.rint(c)))


def full_match(c: str | Column, regex: str) -> Column:
    """True when the whole value matches ``regex`` (a trailing newline does not slip through)."""
    return col(c).rlike(r"\A(?:" + regex + r")\z")
