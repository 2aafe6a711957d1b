"""Windowed word counts over a line stream.

A line stream has ``ts`` (arrival or event time), ``value`` (the line) and,
optionally, a series column such as the receiving connection.  Words are the
white-space separated pieces of the line, lower-cased.

Windows are ``length`` long every ``slide``, aligned to the epoch and named by
their end; with 30 s every 10 s each row falls in three windows.  Spark keeps
the running counts, and each micro-batch stores those that it changed.  So the
result doesn't depend on how rows fall into batches, and no row comes too late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quire import storage
from quire.functions.formatting import time_label
from quire.functions.text import split_words
from quire.operators import keyed
from quire.operators.ordering import top_k_per_group
from quire.streaming.sinks import run_to_completion, start_table, upsert_batches
from quire.streaming.sources import replay

WINDOW_LENGTH = "30 seconds"
WINDOW_SLIDE = "10 seconds"

COUNT_SCHEMA = StructType(
    [StructField("timewindow", TimestampType()), StructField("word", StringType()), StructField("count", LongType())]
)


def stream_words(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per lower-cased word: ``ts``, the ``keep`` columns and ``word``."""
    return lines.select("ts", *keep, F.explode(split_words("value", lowercase=True)).alias("word"))


def sliding_counts(
    lines: DataFrame,
    length: str = WINDOW_LENGTH,
    slide: str = WINDOW_SLIDE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Word counts per sliding window (named by its end) and ``by`` columns."""
    words = stream_words(lines, by)
    counts = words.groupBy(F.window("ts", length, slide), *by, "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("window.end").alias("timewindow"), *by, "word", "count")


def interval_counts(lines: DataFrame, interval: str = "1 second") -> DataFrame:
    """Word counts per tumbling interval, named by its start; nothing carries over."""
    words = stream_words(lines)
    counts = words.groupBy(F.window("ts", interval), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("window.start").alias("window_start"), "word", "count")


def run_window_word_counts(lines: DataFrame, space: keyed.Keyspace, checkpoint: str) -> str:
    """Stream sliding word counts into table ``window_words`` (window end, word)."""
    table = start_table(space, "window_words", COUNT_SCHEMA, checkpoint, ["timewindow"], ["word"])
    run_to_completion(sliding_counts(lines), upsert_batches(table, unique=True), checkpoint)
    return table


def run_interval_counts(lines: DataFrame, space: keyed.Keyspace, checkpoint: str) -> str:
    """Stream one-second word counts into table ``interval_words``."""
    schema = StructType(
        [StructField("window_start", TimestampType()), StructField("word", StringType()), StructField("count", LongType())]
    )
    table = start_table(space, "interval_words", schema, checkpoint, ["window_start"], ["word"])
    run_to_completion(interval_counts(lines), upsert_batches(table, unique=True), checkpoint)
    return table


def run_series_counts(lines: DataFrame, space: keyed.Keyspace, checkpoint: str, series: str = "conn") -> str:
    """Stream sliding word counts per series into table ``series_words``, newest window first."""
    schema = StructType([StructField("series", StringType())] + COUNT_SCHEMA.fields)
    table = start_table(
        space, "series_words", schema, checkpoint, ["series"], ["timewindow", "word"], descending=["timewindow"]
    )
    counts = sliding_counts(lines.withColumnRenamed(series, "series"), by=["series"])
    run_to_completion(counts, upsert_batches(table, allow_null_keys=True, unique=True), checkpoint)
    return table


def snapshots(counts: DataFrame) -> DataFrame:
    """Per series and window, a map from word to count: ``series, timewindow, quantities``."""
    pairs = F.array_sort(F.collect_list(F.struct("word", "count")))
    return counts.groupBy("series", "timewindow").agg(F.map_from_entries(pairs).alias("quantities"))


def latest_snapshots(counts: DataFrame, n: int) -> DataFrame:
    """Snapshots of the newest ``n`` windows of each series, with ``rank``; no other window's map is built."""
    windows = counts.select("series", "timewindow").distinct()
    newest = top_k_per_group(windows, ["series"], [F.desc("timewindow")], n)
    wanted = counts.join(newest.drop("rank"), ["series", "timewindow"], "left_semi")
    return snapshots(wanted).join(newest, ["series", "timewindow"])


# ---------------------------------------------------------------------------
# Jobs over (spark, folder)
# ---------------------------------------------------------------------------


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return replay(spark, folder, "word_feed").select("conn", "ts", "value")


def stream_window_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sliding word count over the word feed and read its table."""
    space = keyed.Keyspace.fresh(spark, "words")
    table = run_window_word_counts(_feed(spark, folder), space, storage.fresh_folder(spark, "window-counts-checkpoint"))
    return keyed.table_scan(spark, table)


def stream_batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Run the one-second word count over the word feed and read its table."""
    space = keyed.Keyspace.fresh(spark, "words")
    table = run_interval_counts(_feed(spark, folder), space, storage.fresh_folder(spark, "interval-checkpoint"))
    return keyed.table_scan(spark, table)


def _series_counts(spark: SparkSession, folder: str) -> DataFrame:
    space = keyed.Keyspace.fresh(spark, "words")
    table = run_series_counts(_feed(spark, folder), space, storage.fresh_folder(spark, "series-checkpoint"))
    return keyed.table_scan(spark, table)


def stream_word_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Run the per-series word count over the word feed and build a snapshot of every window."""
    return snapshots(_series_counts(spark, folder))


def series_latest_snapshots(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The newest ``n`` snapshots of each series with their size and total."""
    return latest_snapshots(_series_counts(spark, folder), n).select(
        "series",
        "rank",
        "timewindow",
        F.size("quantities").alias("words"),
        F.aggregate(F.map_values("quantities"), F.lit(0).cast("bigint"), lambda a, b: a + b).alias("total"),
    )


def window_time_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display label of every window end of the sliding word count."""
    ends = stream_window_word_counts(spark, folder).select("timewindow").distinct()
    return ends.select("timewindow", time_label(F.col("timewindow")).alias("label"))


def stream_top_words_per_window(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words of each sliding window."""
    counts = stream_window_word_counts(spark, folder)
    ranked = top_k_per_group(counts, ["timewindow"], [F.desc("count"), F.asc("word")], k)
    return ranked.select("timewindow", "rank", "word", "count")


def stream_distinct_words_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words and all word occurrences of each sliding window."""
    counts = stream_window_word_counts(spark, folder)
    return counts.groupBy("timewindow").agg(
        F.count(F.lit(1)).alias("distinct_words"), F.sum("count").cast("long").alias("words")
    )


# ---------------------------------------------------------------------------
# Expected final state of each word-stream job as DuckDB SQL; the
# tests compare the jobs with it.  Each row counts in the three windows whose
# end is one, two or three slides after its slide.
# ---------------------------------------------------------------------------

_STREAM_WORDS_CTE = r"""
words AS (
  SELECT conn, ts, unnest(list_filter(regexp_split_to_array(lower(value), '[ \t\n\x0B\f\r]+'), lambda w: w <> '')) AS word
  FROM word_feed
),
windowed AS (
  SELECT conn, word, make_timestamptz((epoch_us(ts) // 10000000 + i) * 10000000) AS timewindow
  FROM words, (VALUES (1), (2), (3)) t(i)
),
counts AS (SELECT timewindow, word, count(*) AS count FROM windowed GROUP BY timewindow, word)"""

SLIDING_COUNTS_SQL = "WITH" + _STREAM_WORDS_CTE + "\nSELECT * FROM counts"

INTERVAL_COUNTS_SQL = (
    "WITH"
    + _STREAM_WORDS_CTE
    + "\nSELECT make_timestamptz((epoch_us(ts) // 1000000) * 1000000) AS window_start, word, count(*) AS count"
    + "\nFROM words GROUP BY 1, 2"
)

SNAPSHOTS_SQL = (
    "WITH"
    + _STREAM_WORDS_CTE
    + """,
per_series AS (SELECT conn AS series, timewindow, word, count(*) AS count FROM windowed GROUP BY 1, 2, 3)
SELECT series, timewindow, map_from_entries(list((word, count))) AS quantities FROM per_series GROUP BY 1, 2"""
)

LATEST_SNAPSHOTS_SQL = (
    "WITH"
    + _STREAM_WORDS_CTE
    + """,
per_window AS (
  SELECT conn AS series, timewindow, count(DISTINCT word) AS words, count(*) AS total FROM windowed GROUP BY 1, 2
)
SELECT series, rank, timewindow, CAST(words AS INTEGER) AS words, total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY series ORDER BY timewindow DESC) AS INTEGER) AS rank FROM per_window)
WHERE rank <= 3"""
)

WINDOW_LABELS_SQL = (
    "WITH"
    + _STREAM_WORDS_CTE
    + """
SELECT DISTINCT timewindow,
       dayofyear(timewindow AT TIME ZONE 'UTC') || hour(timewindow AT TIME ZONE 'UTC')
       || minute(timewindow AT TIME ZONE 'UTC') || second(timewindow AT TIME ZONE 'UTC') AS label
FROM counts"""
)

TOP_WORDS_PER_WINDOW_SQL = (
    "WITH"
    + _STREAM_WORDS_CTE
    + """
SELECT timewindow, rank, word, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY timewindow ORDER BY count DESC, word) AS INTEGER) AS rank FROM counts)
WHERE rank <= 3"""
)

DISTINCT_WORDS_PER_WINDOW_SQL = (
    "WITH"
    + _STREAM_WORDS_CTE
    + "\nSELECT timewindow, count(*) AS distinct_words, sum(count)::BIGINT AS words FROM counts GROUP BY timewindow"
)
