"""Stream jobs: final state compared with SQL, restarts and replays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire import storage
from quire.operators import keyed
from quire.streaming import events, response_times, words
from tests.compare import assert_same, duck_rows

CASES = [
    (words.stream_window_word_counts, words.SLIDING_COUNTS_SQL),
    (words.stream_batch_word_count, words.INTERVAL_COUNTS_SQL),
    (words.stream_word_analytics, words.SNAPSHOTS_SQL),
    (words.series_latest_snapshots, words.LATEST_SNAPSHOTS_SQL),
    (words.window_time_labels, words.WINDOW_LABELS_SQL),
    (words.stream_top_words_per_window, words.TOP_WORDS_PER_WINDOW_SQL),
    (words.stream_distinct_words_per_window, words.DISTINCT_WORDS_PER_WINDOW_SQL),
    (events.event_log_stream, events.EVENT_LOG_SQL),
    (events.event_counters_stream, events.EVENT_COUNTERS_SQL),
    (events.event_window_counts, events.EVENT_WINDOW_COUNTS_SQL),
    (response_times.event_response_times, response_times.RESPONSE_TIMES_SQL),
    (events.event_payload_fields, events.PAYLOAD_FIELDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def test_users_per_window_within_five_percent(spark, sf001, duck001):
    exact = {r[0]: r[1] for r in duck_rows(duck001, events.USERS_PER_WINDOW_SQL)}
    got = {r["window_start"]: r["users"] for r in events.approx_users_per_window(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for w, n in exact.items():
        assert abs(got[w] - n) <= 0.05 * n


def _lines(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, value string")


def test_sliding_counts_survive_restart_and_replay(spark, tmp_path):
    """Three micro-batches across two runs give the same table as one batch.

    The three lines are made up for the test.
    """
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (t0 + dt.timedelta(seconds=1), "Ash elm ash"),
        (t0 + dt.timedelta(seconds=12), "elm"),
        (t0 + dt.timedelta(seconds=35), "ASH"),
    ]
    expected = {
        (10, "ash"): 2, (20, "ash"): 2, (30, "ash"): 2, (40, "ash"): 1, (50, "ash"): 1, (60, "ash"): 1,
        (10, "elm"): 1, (20, "elm"): 2, (30, "elm"): 2, (40, "elm"): 1,
    }
    feed = tmp_path / "feed"
    feed.mkdir()
    space = keyed.Keyspace.fresh(spark, "streamtest")
    checkpoint = storage.fresh_folder(spark, "streamtest-checkpoint")
    schema = "ts timestamp, value string"

    def run():
        stream = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true")
            .parquet(str(feed))
        )
        return words.run_window_word_counts(stream, space, checkpoint)

    _lines(spark, rows[:1]).write.parquet(str(feed / "b1"))
    table = run()
    _lines(spark, rows[1:2]).write.parquet(str(feed / "b2"))
    _lines(spark, rows[2:]).write.parquet(str(feed / "b3"))
    run()
    # Replaying the last committed batch rewrites its own load only.
    last = keyed.next_load(spark, table) - 1
    stored = spark.table(table).where(F.col(keyed.LOAD) == last).drop(*keyed.BOOKKEEPING)
    replayed = spark.createDataFrame(stored.collect(), stored.schema)
    keyed.upsert(replayed, table, F.lit(0).cast("bigint"), load=last)
    got = {
        (int((r["timewindow"] - t0.replace(tzinfo=None)).total_seconds()), r["word"]): r["count"]
        for r in keyed.table_scan(spark, table).collect()
    }
    assert got == expected
