"""Landing-line queries: per-file validity and the latest landed row per account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.landing import parse_payload
from strata.operators.joins import small_side
from strata.operators.versions import latest_per_key
from strata.plans.replay import read_repaired, replay_quarantine
from strata.queries.common import accounts, landing_records
from strata.session import scratch_path
from strata.sources.sinks import append_table
from strata.sources.tables import read_table

# Validity of a landing line in SQL, as the landing stream applies it.  DuckDB's JSON parser
# accepts a trailing comma before a closing brace or bracket, which strict JSON does not.
LANDING_OBJECT_SQL = r"""
  json_valid(payload) AND json_type(payload) = 'OBJECT' AND regexp_replace(payload, '\s+$', '') LIKE '%}'
  AND NOT regexp_matches(payload, ',\s*[}\]]')
"""
LANDING_TIME_SQL = r"""
  (json_type(payload, '$.updated_at') IS NULL OR json_type(payload, '$.updated_at') = 'NULL'
   OR (json_type(payload, '$.updated_at') = 'VARCHAR'
       AND regexp_full_match(json_extract_string(payload, '$.updated_at'),
                             '\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
       AND try_cast(replace(json_extract_string(payload, '$.updated_at'), 'T', ' ') AS TIMESTAMP) IS NOT NULL))
"""
LANDING_VALID_SQL = f"""
  CASE WHEN {LANDING_OBJECT_SQL} THEN
    json_type(payload, '$.id') IN ('BIGINT', 'UBIGINT')
    AND try_cast(json_extract_string(payload, '$.id') AS BIGINT) IS NOT NULL AND {LANDING_TIME_SQL}
  ELSE false END
"""
LANDING_BLANK_SQL = r"regexp_full_match(payload, '\s*')"


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Landing lines with their parse result in column ``p`` (see :mod:`strata.functions.landing`)."""
    return lines.withColumn("p", parse_payload(F.col("payload")))


LANDING_FILE_STATS_SQL = f"""
WITH l AS (
  SELECT file_name, landed_at, {LANDING_BLANK_SQL} AS blank,
         NOT {LANDING_BLANK_SQL} AND coalesce({LANDING_VALID_SQL}, false) AS valid
  FROM landing_records
)
SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE NOT valid AND NOT blank) AS invalid,
       count(*) FILTER (WHERE blank) AS blank
FROM l GROUP BY file_name
"""


def landing_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: arrival time and how many lines are valid, quarantined or blank."""
    p = F.col("p")
    lines = parsed_lines(landing_records(spark, tables_dir))
    return lines.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(p.valid).alias("valid"),
        F.count_if(~p.valid & ~p.blank).alias("invalid"),
        F.count_if(p.blank).alias("blank"),
    )


LANDING_LATEST_PER_ACCOUNT_SQL = f"""
WITH ok AS (
  SELECT * FROM landing_records WHERE NOT {LANDING_BLANK_SQL} AND coalesce({LANDING_VALID_SQL}, false)
),
v AS (
  SELECT CAST(json_extract(payload, '$.id') AS BIGINT) AS id,
         json_extract_string(payload, '$.name') AS name,
         json_extract_string(payload, '$.email') AS email,
         json_extract_string(payload, '$.country') AS country,
         CAST(replace(json_extract_string(payload, '$.updated_at'), 'T', ' ') AS TIMESTAMP) AS updated_at,
         file_name, line_no, landed_at
  FROM ok
)
SELECT id, name, email, country, updated_at, file_name, line_no FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, landed_at DESC, file_name DESC, line_no DESC) AS rn
  FROM v
) WHERE rn = 1
"""

LANDED_ORDER = ("updated_at", "landed_at", "file_name", "line_no")


def landing_latest_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid landed row per account id: a silver built from landing files.

    Ties on ``updated_at`` go to the later arrival, then the greater file name
    and line, so a redelivered copy is the one reported.
    """
    lines = parsed_lines(landing_records(spark, tables_dir)).where(F.col("p.valid"))
    rows = lines.select(
        F.col("p.id").alias("id"), F.col("p.name").alias("name"), F.col("p.email").alias("email"),
        F.col("p.country").alias("country"), F.col("p.updated_at").alias("updated_at"),
        "file_name", "line_no", "landed_at",
    )
    latest = latest_per_key(rows, ["id"], LANDED_ORDER)
    return latest.select("id", "name", "email", "country", "updated_at", "file_name", "line_no")


# The time of the replay run, which fills missing times.
REPLAY_TIME = dt.datetime(2026, 2, 1)
QUARANTINE_REPLAY_SQL = f"""
WITH q AS MATERIALIZED (
  SELECT file_name, line_no, landed_at, CASE WHEN {LANDING_OBJECT_SQL} THEN payload END AS payload FROM landing_records
  WHERE NOT {LANDING_BLANK_SQL} AND NOT coalesce({LANDING_VALID_SQL}, false)
),
r AS (
  SELECT * FROM (SELECT *, json_extract_string(payload, '$.id') AS own FROM q WHERE payload IS NOT NULL) WHERE {LANDING_TIME_SQL} AND (
    own IS NULL OR (json_type(payload, '$.id') = 'VARCHAR' AND regexp_full_match(own, '[0-9]+') AND try_cast(own AS BIGINT) IS NOT NULL))
),
f AS (
  SELECT payload, row_number() OVER (ORDER BY landed_at, file_name, line_no) AS k FROM (
    SELECT *, row_number() OVER (PARTITION BY payload ORDER BY landed_at, file_name, line_no) AS n FROM r WHERE own IS NULL
  ) WHERE n = 1
)
SELECT r.file_name, r.line_no,
       CASE WHEN own IS NULL THEN (SELECT coalesce(max(id), 0) FROM customer_accounts) + f.k ELSE CAST(own AS BIGINT) END AS id,
       json_extract_string(r.payload, '$.name') AS name,
       json_extract_string(r.payload, '$.email') AS email,
       json_extract_string(r.payload, '$.country') AS country,
       coalesce(CAST(replace(json_extract_string(r.payload, '$.updated_at'), 'T', ' ') AS TIMESTAMP), TIMESTAMP '{REPLAY_TIME}') AS updated_at
FROM r LEFT JOIN f ON f.payload = r.payload
"""


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined landing lines that column defaults can complete, repaired and moved into bronze."""
    lines = parsed_lines(landing_records(spark, tables_dir))
    root = scratch_path(spark, "replay")
    append_table(lines.where(~F.col("p.valid") & ~F.col("p.blank")).select("file_name", "line_no", "payload"), f"{root}/quarantine")
    quarantined = read_table(spark, f"{root}/quarantine", schemas.LANDING_QUARANTINE)
    arrivals = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    largest = accounts(spark, tables_dir).agg(F.max("id")).first()[0] or 0
    replay_quarantine(quarantined, arrivals, f"{root}/repaired", largest, REPLAY_TIME)
    return read_repaired(spark, f"{root}/repaired").select("file_name", "line_no", "id", "name", "email", "country", "updated_at")


LANDING_REDELIVERIES_SQL = r"""
WITH f AS (
  SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines FROM landing_records GROUP BY file_name
),
r AS (
  SELECT file_name, regexp_replace(file_name, '\.r[0-9]+\.json$', '.json') AS original_file, landed_at, lines
  FROM f WHERE regexp_matches(file_name, '\.r[0-9]+\.json$')
),
m AS (
  SELECT r.file_name, count(*) AS matching_lines
  FROM r JOIN landing_records a ON a.file_name = r.file_name
  JOIN landing_records o ON o.file_name = r.original_file AND o.line_no = a.line_no AND o.payload = a.payload
  GROUP BY r.file_name
)
SELECT r.file_name, r.original_file, r.landed_at, o.landed_at AS original_landed_at,
       r.lines, o.lines AS original_lines, coalesce(m.matching_lines, 0) AS matching_lines,
       coalesce(o.lines = r.lines AND m.matching_lines = r.lines, false) AS identical
FROM r LEFT JOIN f o ON o.file_name = r.original_file LEFT JOIN m ON m.file_name = r.file_name
"""

# Redelivered copies carry a ".r<N>" suffix before ".json".
REDELIVERY_SUFFIX = r"\.r[0-9]+\.json$"


def landing_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per redelivered landing file: its original, both line counts and whether every line matches.

    Deduplication downstream assumes a redelivery repeats its original
    exactly; this shows where that holds.  Lines are matched on (file, line
    number), unique keys, so the join is evenly spread.
    """
    lines = landing_records(spark, tables_dir)
    files = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"))
    copies = files.where(F.col("file_name").rlike(REDELIVERY_SUFFIX)).withColumn(
        "original_file", F.regexp_replace("file_name", REDELIVERY_SUFFIX, ".json")
    )
    # One row per redelivered file, broadcast after a size check so a huge file's lines never meet in one task.
    copy_names = small_side(copies.select("file_name", "original_file"))
    copy_lines = lines.select("file_name", "line_no", "payload").join(copy_names, "file_name")
    original_lines = lines.select(
        F.col("file_name").alias("original_file"), "line_no", F.col("payload").alias("original_payload")
    )
    matching = (
        copy_lines.join(original_lines, ["original_file", "line_no"])
        .where(F.col("payload") == F.col("original_payload"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("matching_lines"))
    )
    originals = files.select(
        F.col("file_name").alias("original_file"),
        F.col("landed_at").alias("original_landed_at"),
        F.col("lines").alias("original_lines"),
    )
    out = copies.join(originals, "original_file", "left").join(matching, "file_name", "left")
    matched = F.coalesce(F.col("matching_lines"), F.lit(0).cast("long"))
    identical = F.coalesce((F.col("original_lines") == F.col("lines")) & (matched == F.col("lines")), F.lit(False))
    return out.select(
        "file_name", "original_file", "landed_at", "original_landed_at", "lines", "original_lines",
        matched.alias("matching_lines"), identical.alias("identical"),
    )


# Fields the landing schema declares; any other key in a line is drift.
DECLARED_FIELDS = ("id", "name", "email", "country", "updated_at")

LANDING_SCHEMA_DRIFT_SQL = """
WITH k AS (
  SELECT file_name,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN list_filter(json_keys(payload), lambda x: x NOT IN ('id', 'name', 'email', 'country', 'updated_at'))
         END AS extra
  FROM landing_records
),
f AS (SELECT file_name, count(*) FILTER (WHERE len(extra) > 0) AS lines_with_extra_fields FROM k GROUP BY file_name),
e AS (SELECT file_name, list_sort(list(DISTINCT x)) AS extra_fields FROM (SELECT file_name, unnest(extra) AS x FROM k) GROUP BY file_name)
SELECT f.file_name, f.lines_with_extra_fields, e.extra_fields
FROM f JOIN e ON e.file_name = f.file_name
WHERE f.lines_with_extra_fields > 0
"""


def landing_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines carrying fields beyond the declared ones, and which fields those are.

    The landing stream ignores extra fields; this shows where producers have
    started sending them.  Fields are exploded and de-duplicated per file
    before collecting, so each list holds distinct names only.
    """
    lines = landing_records(spark, tables_dir)
    extra = F.filter(F.json_object_keys("payload"), lambda k: ~k.isin(*DECLARED_FIELDS))
    per_line = lines.select("file_name", extra.alias("extra"))
    counts = per_line.groupBy("file_name").agg(F.count_if(F.size("extra") > 0).alias("lines_with_extra_fields"))
    names = (
        per_line.select("file_name", F.explode("extra").alias("field"))
        .distinct()
        .groupBy("file_name")
        .agg(F.array_sort(F.collect_list("field")).alias("extra_fields"))
    )
    return counts.join(names, "file_name").where(F.col("lines_with_extra_fields") > 0)
