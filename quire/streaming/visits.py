"""What single users do on the event topic: their sessions, and searches that lead to an order.

A late record can join two sessions or turn a search into a converted one.
Spark drops repeated deliveries as it reads the topic, and each micro-batch then
changes only what its records touch: its sessions are joined to the stored ones
of the same users, and searches are judged anew within reach of its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from quire import storage
from quire.operators import keyed
from quire.streaming.events import RECORD_ID, RECORD_SCHEMA
from quire.streaming.sinks import run_to_completion, start_table, upsert_batches
from quire.streaming.sources import replay

PAUSE_MINUTES = 30
ORDER_WITHIN_MINUTES = 30


def payload_value(value: Column, name: str) -> Column:
    """Value of the first field ``name`` in a ``name=value;...`` payload, spaces trimmed; null if empty or absent."""
    found = F.trim(F.regexp_extract(value, f"(?:^|;) *{name} *=([^;]*)", 1))
    return F.when(found != "", found)


def event_kind(key: Column) -> Column:
    return F.lower(F.trim(key))


def sessions(records: DataFrame) -> DataFrame:
    """``user_id, session_start, session_end, events, orders`` with each record as a session of its own."""
    ordered = F.when(event_kind(F.col("key")) == "order", 1).otherwise(0).cast("long")
    return records.select(
        "user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(1).cast("long").alias("events"), ordered.alias("orders")
    )


def joined_sessions(parts: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Sessions put together wherever the pause between them is no longer than given.

    They are joined within each hour first, so of a user with very many records
    a few sessions an hour meet in one task.
    """
    hourly = parts.withColumn("_hour", F.date_trunc("hour", "session_start"))
    return _joined(_joined(hourly, ["user_id", "_hour"], pause_minutes), ["user_id"], pause_minutes)


def _joined(parts: DataFrame, group: list[str], pause_minutes: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("session_start") - F.unix_micros(before)
    begins = F.when(pause <= pause_minutes * 60_000_000, 0).otherwise(1)
    numbered = parts.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.groupBy(*group, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("orders").alias("orders"),
        )
        .drop("_session", "_hour")
    )


def _of_users(records: DataFrame) -> DataFrame:
    """Each record once, with its ``user_id``; records without one are left out."""
    user = payload_value(F.col("value"), "user").alias("user_id")
    return records.dropDuplicates(RECORD_ID).select("*", user).where("user_id IS NOT NULL")


def run_sessions(records: DataFrame, space: keyed.Keyspace, checkpoint: str) -> str:
    """Keep the sessions of each user in table ``user_sessions``: ``user_id, rows``, one array per user."""
    empty = sessions(space.spark.createDataFrame([], RECORD_SCHEMA).withColumn("user_id", F.lit("")))
    figures = [c for c in empty.columns if c != "user_id"]
    packed = lambda rows: rows.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct(*figures))).alias("rows"))
    storage.ensure_checkpoint_dir(space.spark)
    table = start_table(space, "user_sessions", packed(empty).schema, checkpoint, ["user_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        new = joined_sessions(sessions(batch))
        # Only batches before this one, in case it is repeated after a failure.
        earlier = [load for load, _ in keyed.partitions(batch.sparkSession, table) if load <= batch_id]
        stored = keyed.table_scan(batch.sparkSession, table, loads=earlier).join(new.select("user_id").distinct(), "user_id", "left_semi")
        parts = new.unionByName(stored.select("user_id", F.inline("rows")))
        # Spark writes no table that the same plan reads.
        upsert_batches(table, unique=True)(packed(joined_sessions(parts)).checkpoint(), batch_id)

    run_to_completion(_of_users(records), write, checkpoint, "append")
    return table


STEP_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("at", TimestampType()),
        *RECORD_SCHEMA.fields[:3],
        StructField("ordered", BooleanType()),
        StructField("term", StringType()),
        StructField("converts", BooleanType()),
    ]
)


def judged(steps: DataFrame, within_minutes: int = ORDER_WITHIN_MINUTES) -> DataFrame:
    """Searches and orders with ``converts``: whether the user orders within the time given after that step."""
    later = Window.partitionBy("user_id").orderBy(F.unix_micros("at")).rangeBetween(1, within_minutes * 60_000_000)
    return steps.withColumn("converts", F.coalesce(F.max("ordered").over(later), F.lit(False)))


def run_conversions(
    records: DataFrame, space: keyed.Keyspace, checkpoint: str, within_minutes: int = ORDER_WITHIN_MINUTES
) -> str:
    """Keep every search and order in table ``search_steps``, with whether an order followed."""
    storage.ensure_checkpoint_dir(space.spark)
    table = start_table(space, "search_steps", STEP_SCHEMA, checkpoint, ["user_id"], ["at", *RECORD_ID])
    reach = within_minutes * 60_000_000

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first, last = batch.agg(F.unix_micros(F.min("at")), F.unix_micros(F.max("at"))).first()
        if first is None:
            return
        moment = lambda micros: F.timestamp_micros(F.lit(micros))
        # A step's time is part of its key, so only files with steps within reach are read.
        near = F.col("at").between(moment(first - reach), moment(last + reach))
        stored = keyed.table_scan(spark, table).where(near).drop("converts")
        stored = stored.join(batch.select("user_id").distinct(), "user_id", "left_semi")
        steps = batch.unionByName(stored).dropDuplicates(["user_id", "at", *RECORD_ID])
        # Orders after later steps may lie beyond reach, and nothing changed for those.
        changed = judged(steps, within_minutes).where(F.col("at") <= moment(last))
        upsert_batches(table, unique=True)(changed.checkpoint(), batch_id)

    kind = event_kind(F.col("key"))
    term = F.lower(payload_value(F.col("value"), "q"))
    steps = _of_users(records.where(kind.isin("search", "order"))).select(
        "user_id", F.col("ts").alias("at"), *RECORD_ID, (kind == "order").alias("ordered"), term.alias("term")
    )
    run_to_completion(steps, write, checkpoint, "append")
    return table


def _run(spark: SparkSession, folder: str, job, label: str) -> DataFrame:
    feed = replay(spark, folder, "event_feed").select(*RECORD_SCHEMA.fieldNames())
    table = job(feed, keyed.Keyspace.fresh(spark, "visits"), storage.fresh_folder(spark, f"{label}-checkpoint"))
    return keyed.table_scan(spark, table)


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's sessions, with their events and orders."""
    return _run(spark, folder, run_sessions, "sessions").select("user_id", F.inline("rows"))


def search_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Per search term: searches, those followed by an order of the same user, and their share."""
    searches = _run(spark, folder, run_conversions, "conversions").where("NOT ordered AND term IS NOT NULL")
    totals = searches.groupBy("term").agg(F.count(F.lit(1)).alias("searches"), F.count_if("converts").alias("converted"))
    return totals.withColumn("rate", F.col("converted") / F.col("searches"))


_RECORDS_CTE = """
records AS (
  SELECT DISTINCT topic, "partition", "offset", lower(trim(key)) AS kind, ts,
         nullif(trim(regexp_extract(value, '(?:^|;) *user *=([^;]*)', 1)), '') AS user_id,
         nullif(lower(trim(regexp_extract(value, '(?:^|;) *q *=([^;]*)', 1))), '') AS term
  FROM event_feed
)"""

USER_SESSIONS_SQL = (
    "WITH"
    + _RECORDS_CTE
    + """,
begun AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS begins
  FROM records WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts, begins DESC ROWS UNBOUNDED PRECEDING) AS n FROM begun)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (kind = 'order') AS orders
FROM numbered GROUP BY user_id, n"""
)

SEARCH_CONVERSIONS_SQL = (
    "WITH"
    + _RECORDS_CTE
    + """,
searched AS (
  SELECT s.term, EXISTS (
    SELECT 1 FROM records o WHERE o.kind = 'order' AND o.user_id = s.user_id
      AND o.ts > s.ts AND o.ts <= s.ts + INTERVAL 30 MINUTE) AS converts
  FROM records s WHERE s.kind = 'search' AND s.user_id IS NOT NULL AND s.term IS NOT NULL
)
SELECT term, count(*) AS searches, count(*) FILTER (converts) AS converted,
       count(*) FILTER (converts) / count(*) AS rate FROM searched GROUP BY term"""
)
