"""Validation of landing lines: one JSON object per line.

A line is *blank* when it is empty or white space only; blank lines are
skipped.  Otherwise it is *valid* when it is a complete JSON object whose
``id`` is a JSON integer (not null, not quoted) and whose ``updated_at`` is
absent, null, or a real date-time written ``YYYY-MM-DD``, then ``T`` or one
space, then ``HH:MM:SS`` with an optional fraction of up to six digits.
Everything else is quarantined.  Missing fields read as null, extra fields are
ignored and strings are kept exactly.

Everything here is a built-in expression: ``from_json`` with a typed schema
(and single quotes disallowed) rejects quoted, fractional, null and
overflowing ids by itself; wrapping the line in brackets and asking for an
array of exactly one element rejects trailing content after the object; a
range-checked pattern plus ``try_cast`` rejects impossible date-times such as
month 13, February 30 or hour 24.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields read from each JSON line; updated_at is read as text and checked before conversion.
PAYLOAD_FIELDS = "id BIGINT, name STRING, email STRING, country STRING, updated_at STRING"

# Accepted date-time text: date, 'T' or one space, time, optional fraction of 1 to 6 digits;
# months 01-12, days 01-31, hours 00-23, minutes and seconds 00-59 (real calendar days are checked by a cast).
DATETIME_TEXT = (
    r"^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)
# Strict JSON: the library's default parser options would accept single-quoted strings.
STRICT_JSON = {"allowSingleQuotes": "false"}


def is_blank(payload: Column) -> Column:
    return F.coalesce(payload.rlike(r"^\s*$"), F.lit(True))


def _is_complete_object(payload: Column) -> Column:
    """Whether the line is exactly one JSON value, and that value an object."""
    one_value = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    # Text that closes the array itself and goes on would pass as one value, but not as one member too.
    one_member = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), payload, F.lit("}")))) == 1
    return F.json_object_keys(payload).isNotNull() & F.coalesce(one_value & one_member, F.lit(False))


def _time_of(parsed: Column) -> tuple[Column, Column]:
    """The ``updated_at`` of a parsed line, and whether it is valid or absent."""
    text = parsed.getField("updated_at")
    value = F.regexp_replace(text, " ", "T").try_cast("timestamp_ntz")
    return value, text.isNull() | (text.rlike(DATETIME_TEXT) & value.isNotNull())


def _fields(parsed: Column) -> list[Column]:
    return [parsed.getField(c).alias(c) for c in ("name", "email", "country")]


def parse_payload(payload: Column) -> Column:
    """Struct ``(blank, valid, id, name, email, country, updated_at)`` for one landing line."""
    parsed = F.from_json(payload, PAYLOAD_FIELDS, STRICT_JSON)
    time, time_ok = _time_of(parsed)
    blank = is_blank(payload)
    valid = ~blank & _is_complete_object(payload) & parsed.getField("id").isNotNull() & time_ok
    return F.struct(
        blank.alias("blank"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        parsed.getField("id").alias("id"),
        *_fields(parsed),
        time.alias("updated_at"),
    )


def parse_repairable(payload: Column) -> Column:
    """Struct ``(repairable, id, name, email, country, updated_at)`` for a line that is not valid.

    A complete object can be repaired when its time is valid or absent and its id is absent, null or quoted digits;
    id and time are null where a default has to fill them.
    """
    parsed = F.from_json(payload, PAYLOAD_FIELDS.replace("id BIGINT", "id STRING"), STRICT_JSON)
    time, time_ok = _time_of(parsed)
    text = parsed.getField("id")
    number = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    repairable = _is_complete_object(payload) & time_ok & (text.isNull() | number.isNotNull())
    return F.struct(F.coalesce(repairable, F.lit(False)).alias("repairable"), number.alias("id"), *_fields(parsed), time.alias("updated_at"))
