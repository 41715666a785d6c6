"""Text normalisation used when comparing or grouping dirty values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalized_metric(c: str | Column = "metric") -> Column:
    """Metric names are compared trimmed and lower-cased: ' API_CALLS ' is 'api_calls'."""
    return F.lower(F.trim(_col(c)))


def normalized_email(c: str | Column = "email") -> Column:
    """E-mail addresses compared without surrounding white space and case."""
    return F.lower(strip_whitespace(c))
