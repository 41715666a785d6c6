"""Zone-free conversions between zoneless times and instants.

Layer times carry no zone (``TIMESTAMP_NTZ``).  Some Spark features, such as
event-time watermarks, need zoned ``TIMESTAMP`` values.  Going through
microseconds since the epoch maps one to the other exactly, whatever the
session time zone, so daylight-saving changes can never shift an hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zoneless time."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts_ntz)


def to_instant(ts_ntz: Column) -> Column:
    """The instant whose UTC wall-clock time is ``ts_ntz``."""
    return F.timestamp_micros(micros(ts_ntz))


def from_instant(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as a zoneless time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())
