"""Scalar and aggregate column expressions.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. The null rules of the scorecards:

* ``strict(f, x)``: the aggregate is null as soon as one input is null.
* ``sum0(x)``: nulls are skipped and an empty or all-null sum is 0.
* Divisions by zero give null instead of an error.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_SHAPE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict(agg: Callable[[Column], Column], x: str | Column) -> Column:
    """``agg(x)`` over the group, or null if any value of ``x`` in the group is null."""
    x = col(x)
    return F.when(F.count(x) == F.count(F.lit(1)), agg(x))


def sum0(x: str | Column) -> Column:
    """Sum skipping nulls; 0 when the group has no non-null value."""
    x = col(x)
    return F.coalesce(F.sum(x), F.lit(0).cast("int"))


def parse_timestamp(c: str | Column) -> Column:
    """Wall-clock timestamp of text that is exactly ``yyyy-MM-dd HH:mm:ss``, else null.

    Unpadded fields, fractions, other layouts, surrounding spaces and impossible
    dates (such as 30 February) all give null.
    """
    c = col(c)
    part = [F.regexp_extract(c, _TIMESTAMP_SHAPE, i).cast("int") for i in range(1, 7)]
    return F.when(
        c.rlike(_TIMESTAMP_SHAPE),
        F.try_make_timestamp_ntz(*part[:5], part[5].cast("decimal(8,6)")),
    )


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, signed; null if either is null."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Signed fractional hours from ``start`` to ``end`` on the wall clock."""
    return seconds_between(start, end) / F.lit(3600.0)


def minus_years(ts: str | Column, years: int = 1) -> Column:
    """Calendar subtraction keeping the time of day; 29 February becomes 28 February."""
    return col(ts) - F.make_ym_interval(F.lit(years), F.lit(0))


def ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double; null when ``b`` is zero or either side is null."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def differs(a: str | Column, b: str | Column) -> Column:
    """1 if the two texts differ exactly, 0 if equal, null if either is null."""
    return (col(a) != col(b)).cast("int")


def comment_length(c: str | Column, null_length: int = 1) -> Column:
    """Length in Unicode characters; a null comment counts as ``null_length``."""
    return F.coalesce(F.char_length(col(c)), F.lit(null_length))


def trim_whitespace(c: str | Column) -> Column:
    """Strip Unicode white space at both ends (``trim`` strips only spaces)."""
    return F.regexp_replace(F.regexp_replace(col(c), r"(?U)^\s+", ""), r"(?U)\s+$", "")


def has_visible_text(c: str | Column) -> Column:
    """True when the text holds a character that is not Unicode white space."""
    return F.coalesce(col(c).rlike(r"(?U)\S"), F.lit(False))


# Legal company-size bands by annual revenue, upper edges inclusive:
# band number, label, upper edge (None = no upper edge).
REVENUE_BANDS = (
    (1, "MEI - até 81k", "80999.99"),
    (2, "ME - até 360k", "359999.99"),
    (3, "EPP - até 3.6kk", "3599999.99"),
    (4, "Acima", None),
)


def revenue_band_no(c: str | Column, bands=REVENUE_BANDS) -> Column:
    """Band number of a revenue, intervals closed on the right; null stays null."""
    c = col(c)
    expr = None
    for no, _, edge in bands:
        cond = c.isNotNull() if edge is None else (c <= F.lit(edge).cast("decimal(22,2)"))
        expr = F.when(cond, F.lit(no)) if expr is None else expr.when(cond, F.lit(no))
    return expr


def revenue_band_label(band_no: str | Column, bands=REVENUE_BANDS) -> Column:
    band_no = col(band_no)
    expr = None
    for no, label, _ in bands:
        expr = (F.when(band_no == no, F.lit(label)) if expr is None
                else expr.when(band_no == no, F.lit(label)))
    return expr


def log_revenue(c: str | Column) -> Column:
    """Base-10 logarithm; null for zero, negative or null revenue."""
    c = col(c)
    return F.when(c > 0, F.log10(c.cast("double")))


def percent_label(share: str | Column) -> Column:
    """A share printed as a percentage with one decimal, such as ``12.3%``."""
    share = col(share)
    return F.when(share.isNotNull(),
                  F.format_string("%.1f%%", F.round(share * F.lit(100.0), 1)))
