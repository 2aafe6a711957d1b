"""Jobs over a keyed event topic.

A record is ``topic, partition, offset, key, value, ts``; ``(topic,
partition, offset)`` names it, and a record delivered twice counts once.  The
log is a keyed table, where a second delivery replaces the first.  For the
counters Spark remembers the ids it has seen, so a record counts once however
late it or its copy arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from quire import storage
from quire.operators import keyed
from quire.streaming.sinks import run_to_completion, start_table, upsert_batches
from quire.sources.readers import read_table
from quire.streaming.sources import replay

RECORD_ID = ["topic", "partition", "offset"]
RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("ts", TimestampType()),
    ]
)
# Size of the user sketches: 2**14 registers estimate within about 1 %.
SKETCH_BITS = 14
# The user of a record: the value of its first ``user=`` field.
USER_FIELD = "(?:^|;)[ \\t]*user=([^;]*)"


def record_user(value: F.Column) -> F.Column:
    """Text after ``user=`` up to ``;`` with spaces trimmed; null if empty or absent."""
    user = F.trim(F.regexp_extract(value, USER_FIELD, 1))
    return F.when(user != "", user)


def run_event_log(records: DataFrame, space: keyed.Keyspace, checkpoint: str) -> str:
    """Keep every record once in table ``event_log`` keyed by record id."""
    table = start_table(space, "event_log", RECORD_SCHEMA, checkpoint, ["topic", "partition"], ["offset"])
    run_to_completion(records, upsert_batches(table), checkpoint, output_mode="append")
    return table


def run_event_counters(records: DataFrame, space: keyed.Keyspace, checkpoint: str) -> str:
    """Running count of records per event key in table ``event_counters``."""
    schema = StructType([StructField("key", StringType()), StructField("events", LongType())])
    table = start_table(space, "event_counters", schema, checkpoint, ["key"])
    counts = records.dropDuplicates(RECORD_ID).groupBy("key").agg(F.count(F.lit(1)).alias("events"))
    run_to_completion(counts, upsert_batches(table, allow_null_keys=True, unique=True), checkpoint)
    return table


def run_event_window_counts(records: DataFrame, space: keyed.Keyspace, checkpoint: str, length: str = "1 minute") -> str:
    """Records per key and tumbling event-time window in table ``event_windows``."""
    schema = StructType(
        [StructField("window_start", TimestampType()), StructField("key", StringType()), StructField("events", LongType())]
    )
    table = start_table(space, "event_windows", schema, checkpoint, ["window_start"], ["key"])
    grouped = records.dropDuplicates(RECORD_ID).groupBy(F.window("ts", length), "key").agg(F.count(F.lit(1)).alias("events"))
    counts = grouped.select(F.col("window.start").alias("window_start"), "key", "events")
    run_to_completion(counts, upsert_batches(table, allow_null_keys=True, unique=True), checkpoint)
    return table


def run_users_per_window(records: DataFrame, space: keyed.Keyspace, checkpoint: str, length: str = "10 minutes") -> str:
    """A HyperLogLog sketch of the users of each tumbling window, in table ``window_users``.

    A user counts once in a sketch, so repeated deliveries need no care.
    """
    schema = StructType([StructField("window_start", TimestampType()), StructField("users", BinaryType())])
    table = start_table(space, "window_users", schema, checkpoint, ["window_start"])
    users = records.withColumn("user", record_user(F.col("value"))).where(F.col("user").isNotNull())
    grouped = users.groupBy(F.window("ts", length)).agg(F.hll_sketch_agg("user", SKETCH_BITS).alias("users"))
    sketches = grouped.select(F.col("window.start").alias("window_start"), "users")
    run_to_completion(sketches, upsert_batches(table, unique=True), checkpoint)
    return table


def payload_fields(value: F.Column) -> F.Column:
    """Distinct field names of a ``name=value;...`` payload, spaces trimmed.

    Empty fields and fields without ``=`` carry no name and are ignored.
    """
    fields = F.split(value, ";")
    names = F.transform(
        F.filter(fields, lambda f: F.instr(f, "=") > 0), lambda f: F.trim(F.substring_index(f, "=", 1))
    )
    return F.array_distinct(F.filter(names, lambda n: n != F.lit("")))


def field_usage(records: DataFrame) -> DataFrame:
    """Per event key and payload field name, the records carrying that field."""
    once = records.dropDuplicates(RECORD_ID)
    fields = once.select("key", F.explode(payload_fields(F.col("value"))).alias("field"))
    return fields.groupBy("key", "field").agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------------------
# Jobs over (spark, folder)
# ---------------------------------------------------------------------------


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder, "event_feed").select(*RECORD_SCHEMA.fieldNames())


def _run(spark: SparkSession, folder: str, job, label: str) -> DataFrame:
    space = keyed.Keyspace.fresh(spark, "events")
    table = job(_feed(spark, folder), space, storage.fresh_folder(spark, label))
    return keyed.table_scan(spark, table)


def event_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, run_event_log, "event-log-checkpoint")


def event_counters_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, run_event_counters, "event-counters-checkpoint")


def event_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, run_event_window_counts, "event-windows-checkpoint")


def approx_users_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users of each ten-minute window."""
    sketches = _run(spark, folder, run_users_per_window, "users-checkpoint")
    return sketches.select("window_start", F.hll_sketch_estimate("users").cast("double").alias("users"))


def event_payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Which payload fields each event kind carries, over the recorded topic."""
    return field_usage(read_table(spark, folder, "event_feed"))


# ---------------------------------------------------------------------------
# Expected final state of each event job as DuckDB SQL.
# ---------------------------------------------------------------------------

_ONCE_CTE = """
once AS (SELECT DISTINCT topic, "partition", "offset", key, value, ts FROM event_feed)"""

EVENT_LOG_SQL = "WITH" + _ONCE_CTE + "\nSELECT * FROM once"

EVENT_COUNTERS_SQL = "WITH" + _ONCE_CTE + "\nSELECT key, count(*) AS events FROM once GROUP BY key"

EVENT_WINDOW_COUNTS_SQL = (
    "WITH"
    + _ONCE_CTE
    + "\nSELECT make_timestamptz((epoch_us(ts) // 60000000) * 60000000) AS window_start, key, count(*) AS events"
    + "\nFROM once GROUP BY 1, 2"
)

PAYLOAD_FIELDS_SQL = (
    "WITH"
    + _ONCE_CTE
    + """,
fields AS (
  SELECT key, list_distinct(list_filter(
           list_transform(list_filter(string_split(value, ';'), lambda f: strpos(f, '=') > 0),
                          lambda f: trim(split_part(f, '=', 1))),
           lambda n: n <> '')) AS names
  FROM once
)
SELECT key, field, count(*) AS records FROM (SELECT key, unnest(names) AS field FROM fields) GROUP BY key, field"""
)

USERS_PER_WINDOW_SQL = (
    "WITH"
    + _ONCE_CTE
    + r""",
users AS (
  SELECT ts, nullif(trim(regexp_extract(value, '(?:^|;)[ \t]*user=([^;]*)', 1)), '') AS user FROM once
)
SELECT make_timestamptz((epoch_us(ts) // 600000000) * 600000000) AS window_start,
       CAST(count(DISTINCT user) AS DOUBLE) AS users
FROM users WHERE user IS NOT NULL GROUP BY 1"""
)
