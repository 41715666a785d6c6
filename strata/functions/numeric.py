"""Sums of measured quantities that lose nothing and don't depend on the order of addition.

Summing doubles gives results that depend on the order partial sums are
merged, so a republished table can change in its last digits and equal
totals can rank differently between runs.  Values that a decimal with a fixed
number of fractional digits holds exactly are therefore summed as decimals.
The few others (finer, huge or NaN) are summed as doubles beside them, and
both sums are added for output.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Fractional digits kept when summing quantities: far below any metered unit.
SUM_SCALE = 10
SUM_TYPE = f"decimal(38,{SUM_SCALE})"
# Larger values are summed as doubles, so that decimal sums can't overflow.
_DECIMAL_BELOW = 1e17


def _sums(exact: Column, rest: Column, counted: Column, over: WindowSpec | None) -> Column:
    aggregates = [F.sum(exact), F.sum(rest), F.count(counted)]
    total, others, values = [a.over(over) for a in aggregates] if over is not None else aggregates
    parts = F.struct(F.coalesce(total, F.lit(0).cast(SUM_TYPE)).alias("exact"), F.coalesce(others, F.lit(0.0)).alias("rest"))
    return F.when(values > 0, parts)


def exact_sum(c: str | Column) -> Column:
    """Sum of a numeric column as a decimal and a double part (see :func:`to_double`); NULL when every value is NULL."""
    value = (F.col(c) if isinstance(c, str) else c).cast("double")
    decimal = F.when(F.abs(value) < _DECIMAL_BELOW, value).try_cast(SUM_TYPE)
    fits = F.coalesce(decimal.cast("double") == value, F.lit(False))
    return _sums(F.when(fits, decimal), F.when(~fits, value), value, None)


def add_sums(c: str, over: WindowSpec | None = None) -> Column:
    """Sum of sums made by :func:`exact_sum`, in groups or over a window."""
    return _sums(F.col(c)["exact"], F.col(c)["rest"], F.col(c), over)


def to_double(c: str | Column) -> Column:
    """The value of a sum made by :func:`exact_sum` or :func:`add_sums`."""
    col = F.col(c) if isinstance(c, str) else c
    return col["exact"].cast("double") + col["rest"]
