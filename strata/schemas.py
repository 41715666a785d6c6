"""Declared schemas of the layer tables.

Reading with a declared schema instead of inferring it keeps types stable
across runs and makes a drifted file fail loudly at read time.  Times carry no
zone (``TIMESTAMP_NTZ``), as in the source database.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def nullable_schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The operational source table, as a database read returns it.
SOURCE_ACCOUNTS = nullable_schema(
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("updated_at", TimestampNTZType()),
)

# Bronze history: every source change that was landed, with its change number and ingest batch.
BRONZE_VERSIONS = nullable_schema(
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("updated_at", TimestampNTZType()),
    ("change_seq", LongType()),
    ("batch_id", LongType()),
)

# Distinct account versions with the states they open (see strata.operators.history).
ACCOUNT_STATES = nullable_schema(
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("updated_at", TimestampNTZType()),
    ("change_seq", LongType()),
    ("opens", BooleanType()),
    ("valid_to", TimestampNTZType()),
    ("is_current", BooleanType()),
)

# Rows an id-cursor ingest appends to bronze: source columns plus the batch that landed them.
BRONZE_INGESTED = nullable_schema(
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("updated_at", TimestampNTZType()),
    ("batch_id", LongType()),
)

# Control table: one row per committed ingest run.
CONTROL = nullable_schema(
    ("batch_id", LongType()),
    ("last_offset", LongType()),
    ("committed_at", TimestampNTZType()),
)

# How far the ingest of changed rows has come: one row per committed run.
CHANGE_CURSOR = nullable_schema(
    ("batch_id", LongType()),
    ("cursor", TimestampNTZType()),
    ("committed_at", TimestampNTZType()),
)

# Rows appended by each run of that ingest.
CHANGE_LOG = nullable_schema(
    ("ts", TimestampNTZType()),
    ("row_count", LongType()),
    ("batch_id", LongType()),
)

# Audit log as stored by older runs: the time is ISO-8601 text.
INGEST_LOG_TEXT = nullable_schema(
    ("ts", StringType()),
    ("batch_id", LongType()),
    ("start_offset", LongType()),
    ("end_offset", LongType()),
    ("row_count", LongType()),
)

# Audit log as this library writes it.
INGEST_LOG = nullable_schema(
    ("ts", TimestampNTZType()),
    ("batch_id", LongType()),
    ("start_offset", LongType()),
    ("end_offset", LongType()),
    ("row_count", LongType()),
)

VIOLATION_LOG = nullable_schema(
    ("check", StringType()),
    ("count", LongType()),
    ("batch_id", LongType()),
)

GOLD_COUNTRY = nullable_schema(("country", StringType()), ("customers", LongType()))

# Customers who joined, moved between countries or left with one batch, and how many there were after it.
CUSTOMER_FLOWS = nullable_schema(
    ("batch_id", LongType()),
    ("country", StringType()),
    ("joined", LongType()),
    ("moved_in", LongType()),
    ("moved_out", LongType()),
    ("closed", LongType()),
    ("customers", LongType()),
)

# The latest event of each account, and what it was before the batch that changed it last.
ACCOUNT_LATEST = nullable_schema(
    ("id", LongType()),
    ("at", TimestampNTZType()),
    ("change_seq", LongType()),
    ("deleted", BooleanType()),
    ("country", StringType()),
)

SIGNUP_ATTEMPTS = nullable_schema(
    ("attempt_id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("attempted_at", TimestampNTZType()),
)

# Sign-up attempts that were inserted, with the ids they got.
SEEDED_ACCOUNTS = StructType([StructField("attempt_id", LongType()), *SOURCE_ACCOUNTS.fields])

LANDING_LINES = nullable_schema(
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("landed_at", TimestampNTZType()),
    ("payload", StringType()),
)

LANDED_ACCOUNTS = nullable_schema(
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("updated_at", TimestampNTZType()),
    ("file_name", StringType()),
    ("line_no", IntegerType()),
)

LANDING_QUARANTINE = nullable_schema(
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("payload", StringType()),
)

# Repaired landing lines with the payload they came from; ``serial`` marks ids that the repair gave out.
REPAIRED_LINES = StructType([*LANDED_ACCOUNTS.fields, StructField("payload", StringType()), StructField("serial", BooleanType())])

# Delete markers of the source: which account was closed, and when.
ACCOUNT_DELETIONS = nullable_schema(
    ("change_seq", LongType()),
    ("id", LongType()),
    ("deleted_at", TimestampNTZType()),
    ("batch_id", LongType()),
)

ACCOUNT_USAGE = nullable_schema(
    ("usage_id", LongType()),
    ("account_id", LongType()),
    ("used_at", TimestampNTZType()),
    ("metric", StringType()),
    ("quantity", DoubleType()),
    ("ingested_at", TimestampNTZType()),
)

COUNTRY_CODES = nullable_schema(
    ("code", StringType()),
    ("country_name", StringType()),
    ("region_name", StringType()),
)

# Target of schema conformance for bronze: the order and types downstream jobs expect.
CONFORMED_VERSIONS = nullable_schema(
    ("batch_id", LongType()),
    ("change_seq", LongType()),
    ("id", LongType()),
    ("updated_at", TimestampNTZType()),
    ("name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("source", StringType()),
)
