"""How long events take: median and 95th percentile of their duration per kind and hour.

A record's duration is the field ``ms`` of its payload.  Spark keeps a count of
each duration; a table holds these counts, and another one the figures.  Each
micro-batch computes anew the figures of the hours and kinds that it changed,
so late records correct them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quire import storage
from quire.operators import keyed
from quire.streaming.events import RECORD_ID, RECORD_SCHEMA
from quire.streaming.sinks import run_to_completion, start_table, upsert_batches
from quire.streaming.sources import replay
from quire.streaming.visits import event_kind, payload_value

GROUP = [StructField("hour", TimestampType()), StructField("kind", StringType())]
COUNT_SCHEMA = StructType([*GROUP, StructField("ms", LongType()), StructField("records", LongType())])
FIGURE_SCHEMA = StructType([*GROUP, *(StructField(n, LongType()) for n in ("events", "median_ms", "p95_ms"))])


def duration_counts(records: DataFrame) -> DataFrame:
    """``hour, kind, ms, records``; records without a duration of 1 to 18 digits are left out."""
    once = records.dropDuplicates(RECORD_ID)
    text = payload_value(F.col("value"), "ms")
    timed = once.select("ts", event_kind(F.col("key")).alias("kind"), F.when(text.rlike(r"\A[0-9]{1,18}\z"), text).cast("long").alias("ms"))
    counts = timed.where("ms IS NOT NULL").groupBy(F.window("ts", "1 hour"), "kind", "ms").agg(F.count(F.lit(1)).alias("records"))
    return counts.select(F.col("window.start").alias("hour"), "kind", "ms", "records")


def figures(counts: DataFrame) -> DataFrame:
    """``hour, kind, events, median_ms, p95_ms``: the least durations that half and 95 % of the events don't exceed."""
    group = Window.partitionBy("hour", "kind")
    upto = F.sum("records").over(group.orderBy("ms"))
    shares = counts.withColumn("_upto", upto).withColumn("_all", F.sum("records").over(group))
    least = lambda percent: F.min(F.when(100 * F.col("_upto") >= percent * F.col("_all"), F.col("ms")))
    return shares.groupBy("hour", "kind").agg(
        F.sum("records").alias("events"), least(50).alias("median_ms"), least(95).alias("p95_ms")
    )


def run_response_times(records: DataFrame, space: keyed.Keyspace, checkpoint: str) -> str:
    """Keep the figures in table ``response_times``, one row per hour and kind."""
    counts = start_table(space, "duration_counts", COUNT_SCHEMA, checkpoint, ["hour"], ["kind", "ms"])
    table = start_table(space, "response_times", FIGURE_SCHEMA, checkpoint, ["hour"], ["kind"])

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batches(counts, allow_null_keys=True, unique=True)(batch, batch_id)
        # The hours of one batch; the scan skips files of all others.
        hours = [r["hour"] for r in batch.select(F.unix_micros("hour").alias("hour")).distinct().collect()]
        stored = keyed.table_scan(batch.sparkSession, counts)
        touched = stored.where(F.col("hour").isin([F.timestamp_micros(F.lit(h)) for h in hours]))
        upsert_batches(table, allow_null_keys=True, unique=True)(figures(touched), batch_id)

    run_to_completion(duration_counts(records), write, checkpoint)
    return table


def event_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Response times of the whole event topic."""
    feed = replay(spark, folder, "event_feed").select(*RECORD_SCHEMA.fieldNames())
    table = run_response_times(feed, keyed.Keyspace.fresh(spark, "times"), storage.fresh_folder(spark, "times-checkpoint"))
    return keyed.table_scan(spark, table)


RESPONSE_TIMES_SQL = r"""
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", lower(trim(key)) AS kind, ts,
         trim(regexp_extract(value, '(?:^|;) *ms *=([^;]*)', 1)) AS ms
  FROM event_feed
),
timed AS (
  SELECT make_timestamptz((epoch_us(ts) // 3600000000) * 3600000000) AS hour, kind, ms::BIGINT AS ms
  FROM records WHERE regexp_full_match(ms, '[0-9]{1,18}')
)
SELECT hour, kind, count(*) AS events, quantile_disc(ms, 0.5) AS median_ms, quantile_disc(ms, 0.95) AS p95_ms
FROM timed GROUP BY hour, kind"""
