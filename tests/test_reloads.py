"""Second loads, replays, late rows, restarts and tables stored as folders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire import storage
from quire.functions.formatting import utc_text
from quire.operators import keyed
from quire.plans import people, search, verses
from quire.plans.verse_files import import_files
from quire.sources.readers import read_table
from quire.streaming import events, response_times, visits, words
from quire.streaming.sources import replay


def rows(df):
    return sorted(map(str, df.collect()))


JOBS = [
    ("word_feed", words.run_window_word_counts),
    ("word_feed", words.run_interval_counts),
    ("word_feed", words.run_series_counts),
    ("event_feed", events.run_event_log),
    ("event_feed", events.run_event_counters),
    ("event_feed", events.run_event_window_counts),
    ("event_feed", response_times.run_response_times),
    ("event_feed", visits.run_sessions),
    ("event_feed", visits.run_conversions),
]


@pytest.mark.parametrize("table,job", JOBS, ids=[j.__name__ for _, j in JOBS])
def test_batches_in_any_order_and_restarts_give_the_same_table(spark, sf001, tmp_path, table, job):
    # The stored feed dealt out at random: most rows of a later file are hours late.
    feed = read_table(spark, sf001, table)
    feed = feed.where(F.col("ts") < "2026-03-02 06:00:00").withColumn("deal", F.floor(F.rand(5) * 3)).cache()
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    feed.drop("deal").coalesce(1).write.parquet(f"{whole}/{table}.parquet")
    once = job(replay(spark, whole, table), keyed.Keyspace.fresh(spark, "once"), storage.fresh_folder(spark, "once"))
    space, checkpoint = keyed.Keyspace.fresh(spark, "parts"), storage.fresh_folder(spark, "parts")
    for i in range(3):
        feed.where(F.col("deal") == i).drop("deal").coalesce(1).write.mode("append").parquet(f"{parts}/{table}.parquet")
        if i != 1:  # a run over one new file, then a restart over two
            result = job(replay(spark, parts, table, 1), space, checkpoint)
    assert rows(keyed.table_scan(spark, result)) == rows(keyed.table_scan(spark, once)) != []


def test_second_load_adds_and_replays_change_nothing(spark):
    # Invented lines of two files.
    lines = lambda file, *text: spark.createDataFrame([(file, i, t) for i, t in enumerate(text)], "file string, line_no long, line string")
    a, b = lines("a", "Abc|1|1|one", "Abc|1|2|two"), lines("b", "Abc|1|2|new", "Def|1|1|three")
    for load in (verses.load_verse_table, verses.load_chapter_table):
        space = keyed.Keyspace.fresh(spark, "reload")
        table = load(a, space).table
        load(b, space)
        after = rows(keyed.table_scan(spark, table))
        assert len(after) == (3 if load is verses.load_verse_table else 2) and "new" in str(after)
        load(a, space)
        assert rows(keyed.table_scan(spark, table)) == after


def test_imported_files_keep_their_place(spark, tmp_path):
    # Made-up text files: three kinds of line end, an opening mark, malformed lines.
    (tmp_path / "a.txt").write_bytes("\ufeffAbc|1|1|one\r\nAbc|1|2|two\rno verse\n\n".encode())
    (tmp_path / "b.txt").write_bytes(b"Abc|1|2|new\nAbc|1|1|one\nDef|1|1|three\n")
    (tmp_path / "0.txt").write_bytes(b"Def|1|1|last\n|\n")
    space = keyed.Keyspace.fresh(spark, "imports")
    run = lambda *names: {
        r["file"].rsplit("/", 1)[-1]: tuple(r)[1:]
        for r in import_files(spark, [str(tmp_path / n) for n in names], space).collect()
    }
    assert run("a.txt", "b.txt") == {"a.txt": (4, 2, 3, 2, 0, 0), "b.txt": (3, 0, None, 1, 1, 1)}
    # A later import wins, whatever its name.
    assert run("0.txt") == {"0.txt": (2, 1, 2, 0, 1, 0)}
    table = space.table("verses")
    after = rows(keyed.table_scan(spark, table))
    assert len(after) == 3 and "last" in str(after) and "new" in str(after)
    assert run("a.txt", "b.txt") == {"a.txt": (4, 2, 3, 0, 0, 2), "b.txt": (3, 0, None, 0, 0, 3)}
    assert rows(keyed.table_scan(spark, table)) == after
    bad = [(r["line_no"], r["line"]) for r in verses.malformed_lines(spark, table).collect()]
    assert sorted(bad) == [(2, "|"), (3, "no verse"), (4, "")]


def test_searches_filter_the_stored_table(spark, sf001):
    table = verses.load_verse_table(verses.read_verse_lines(spark, sf001), keyed.Keyspace.fresh(spark, "stored")).table
    found = search.search_and(spark, sf001, table=table)
    assert rows(found) == rows(search.search_and(spark, sf001))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(book," in plan and "Window" not in plan and plan.count("Scan parquet") == 1


def test_old_person_writes_do_not_come_back(spark):
    table = people.create_people_table(keyed.Keyspace.fresh(spark, "people"))
    writes = spark.createDataFrame([(1, 7, "Old", None), (2, 7, "New", None)], "write_no long, id long, name string, birth_date timestamp")
    people.upsert_people(writes, table)
    people.upsert_people(writes.where("write_no = 1"), table)
    assert [r["name"] for r in keyed.table_scan(spark, table).collect()] == ["New"]
    people.insert_values(spark, table, [(7, "Newest", None)])
    assert [r["name"] for r in keyed.table_scan(spark, table).collect()] == ["Newest"]


def test_working_data_is_removed_and_named_tables_stay(spark, sf001, tmp_path, monkeypatch):
    # Only what this test makes is on the list of things to remove.
    monkeypatch.setattr(storage, "_made_folders", [])
    monkeypatch.setattr(storage, "_made_databases", [])
    named = keyed.Keyspace(spark, storage.fresh_name("named"), str(tmp_path / "named.db"))
    table = verses.load_verse_table(verses.read_verse_lines(spark, sf001).limit(50), named).table
    made = keyed.Keyspace.fresh(spark, "made")
    people.create_people_table(made)
    folder, model = storage.fresh_folder(spark, "made"), storage.fresh_folder(spark, "model", lasting=True)
    for path in (folder, model):
        spark.range(3).write.parquet(path)
    storage.remove_working_data(spark)
    assert not spark.catalog.databaseExists(made.name) and not storage.exists(spark, folder)
    assert storage.exists(spark, model) and keyed.table_scan(spark, table).count() > 0


def test_times_are_in_utc_when_clocks_go_back(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.range(1).select(F.timestamp_seconds(F.lit(1793514600)).alias("t"))
        want = dt.datetime.fromtimestamp(1793514600, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        assert df.select(utc_text(F.col("t"))).first()[0] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
