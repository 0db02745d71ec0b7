"""Scalar and array Column helpers.

Every helper returns a native Spark ``Column`` so expressions stay inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date encodings found in the raw tables, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "yyyyMMdd")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pad_code(col, width: int = 6) -> Column:
    """Numeric stock code -> text zero-padded to ``width`` digits.

    The value is rounded to a whole number first; longer codes are never
    truncated (``1234567.0`` stays ``'1234567'``) and NULL stays NULL.
    """
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string(f"%0{width}d", F.bround(c, 0).cast("long")))


def parse_date(col, formats: Iterable[str] = DATE_FORMATS) -> Column:
    """Text in any of ``formats`` -> date; NULL when nothing parses."""
    c = _c(col)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def quarter_end(col) -> Column:
    """Last day of the calendar quarter that contains the date."""
    return F.last_day(F.add_months(F.trunc(_c(col), "quarter"), 2))


def quarter_ends_between(start, end) -> Column:
    """Array of quarter ends q with quarter_end(start) <= q <= end.

    Steps over quarter *starts* (stepping over month ends drifts from
    30 June to 30 September to 30 December) and yields an empty array when
    start lies after end or either bound is NULL.
    """
    s, e = _c(start), _c(end)
    first, last = F.trunc(s, "quarter"), F.trunc(e, "quarter")
    starts = F.sequence(first, last, F.expr("INTERVAL 3 MONTHS"))
    ends = F.transform(starts, lambda d: F.last_day(F.add_months(d, 2)))
    return F.when(s.isNull() | e.isNull() | (first > last),
                  F.array().cast("array<date>")).otherwise(
        F.filter(ends, lambda q: q <= e))


def years_between(end, start) -> Column:
    """Whole days between the dates divided by 365 (no leap adjustment)."""
    return F.datediff(_c(end), _c(start)) / F.lit(365.0)


def split_holders(col, sep: str = ";") -> Column:
    """Split a holder list on ``sep`` without trimming; drop empty pieces."""
    return F.filter(F.split(_c(col), sep), lambda x: x != F.lit(""))


def row_sum(cols: Iterable) -> Column:
    """Sum across columns skipping NULLs; all NULL gives 0."""
    arr = F.array(*[_c(c).cast("double") for c in cols])
    return F.aggregate(arr, F.lit(0.0),
                       lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def safe_ratio(a, b, default: float = 0.0) -> Column:
    """a / b where 0 / 0 gives ``default`` and x / 0 (x != 0) gives NULL."""
    a, b = _c(a), _c(b)
    return F.when((a == 0) & (b == 0), F.lit(default)).otherwise(
        F.try_divide(a.cast("double"), b.cast("double")))


def stars(p) -> Column:
    """Significance stars: '***' below 0.01, '**' below 0.05, '*' below 0.10."""
    p = _c(p)
    return (F.when(p < 0.01, "***").when(p < 0.05, "**")
            .when(p < 0.10, "*").otherwise(""))


def fixed3(x) -> Column:
    """Round half away from zero to three decimals and print three decimals."""
    return F.format_string("%.3f", F.round(_c(x), 3))
