"""Small hand-built cases: parsing edge cases, key shapes, words and windows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quire.functions.delimited import parse_verse_lines
from quire.functions.formatting import time_label
from quire.functions.text import search_tokens, split_words, wildcard_to_like
from quire.operators import keyed, search
from quire.operators.ordering import  with_position
from quire.plans import messages, starter, verses


def _parse(spark, lines, trimmed):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no long, line string")
    rows = parse_verse_lines(df, trimmed=trimmed).orderBy("line_no").collect()
    return [(r["status"], r["book"], r["chapter"], r["verse"], r["body"]) for r in rows]


def test_parse_edge_cases_first_loader(spark):
    lines = [" A | 1 | 2 | X ", "a|1|2|x|y", "|", "", "a|1|2|", "a|one|2|x", "a\t|+7|007|b  ", "﻿A|1|1|z", "a|1|2147483648|x"]
    assert _parse(spark, lines, trimmed=False) == [
        ("ok", " a", 1, 2, "x "),
        ("ok", "a", 1, 2, "x"),
        ("skip", None, None, None, None),
        ("bad", None, None, None, None),
        ("bad", None, None, None, None),
        ("bad", None, None, None, None),
        ("ok", "a", 7, 7, "b  "),
        ("ok", "﻿a", 1, 1, "z"),
        ("bad", None, None, None, None),
    ]


def test_parse_edge_cases_second_loader(spark):
    lines = [" A | 1 | 2 | X ", "a|1|2|x|y", " | | ", "   ", "a|-3|2|  body  "]
    assert _parse(spark, lines, trimmed=True) == [
        ("ok", "a", 1, 2, "x"),
        ("ok", "a", 1, 2, "x"),
        ("skip", None, None, None, None),
        ("bad", None, None, None, None),
        ("ok", "a", -3, 2, " body "),
    ]


def _verse_lines(spark):
    rows = [
        "Aaa|1|1| The miller was grinding corn.",
        "Aaa|1|2| Grind it, and grind it again.",
        "Aaa|2|1| The river ran dry.",
        "Bbb|1|1| They regrind the corn.",
        "Ccc|1|1| No corn here.",
    ]
    return spark.createDataFrame([("v.txt", i + 1, r) for i, r in enumerate(rows)], "file string, line_no long, line string")


def test_loaders_and_search(spark):
    lines = _verse_lines(spark)
    space = keyed.Keyspace.fresh(spark, "small")
    vt = verses.load_verse_table(lines, space)
    ct = verses.load_chapter_table(lines, space)
    assert keyed.table_scan(spark, vt.table).count() == 5
    chapters = {(r["book"], r["chapter"]): r["verse"] for r in keyed.table_scan(spark, ct.table).collect()}
    assert chapters == {("aaa", 1): 2, ("aaa", 2): 1, ("bbb", 1): 1, ("ccc", 1): 1}
    # Loading the same lines again under the same load number changes nothing.
    verses.load_verse_table(lines, space, load=vt.load)
    assert spark.table(vt.table).count() == 5
    current = keyed.table_scan(spark, vt.table)
    hits = search.search(current, search.wildcard("body", "*Grind*"))
    assert hits.count() == 3
    assert {r["book"]: r["hits"] for r in search.facet(hits, "book").collect()} == {"aaa": 2, "bbb": 1}
    assert search.search(current, search.term("body", "grind")).count() == 1
    both = search.search(current, search.wildcard("body", "*Grind*"), search.exact("book", "aaa"))
    assert sorted(r["n"] for r in both.select(F.size(split_words("body")).alias("n")).collect()) == [5, 6]


def test_wildcard_translation():
    assert wildcard_to_like("*Thr*") == "%thr%"
    assert wildcard_to_like("a?b_%\\") == "a_b\\_\\%\\\\"


def test_tokens(spark):
    df = spark.createDataFrame([("Don’t stop, U.S. friends_1!  it's",)], "t string")
    assert df.select(search_tokens("t")).first()[0] == ["don’t", "stop", "u.s", "friends_1", "it's"]


def test_message_key_shapes(spark):
    rows = [
        (1, 1, "m1", "20240302", "web", "1", "neg"),
        (1, 2, "m2", "20240301", "app", "1", "pos"),
        (1, 3, "m3", "20240302", "app", "2", "neg"),
        (1, 4, "m4", "20240303", "app", "1", "pos"),
        (1, 5, "m5", "20240303", "app", "3", "pos"),
    ]
    writes = spark.createDataFrame(rows, messages.MESSAGE_SCHEMA)
    space = keyed.Keyspace.fresh(spark, "small")
    tables = messages.fanout_write(writes, space, load=1)
    messages.fanout_write(writes, space, load=1)
    survivors = {s: sorted(r["seq"] for r in keyed.table_scan(spark, t).collect()) for s, t in tables.items()}
    assert survivors == {1: [2, 3, 5], 2: [1, 2, 3, 5], 3: [1, 2, 3, 5], 4: [1, 2, 3, 4, 5], 5: [1, 2, 3, 4, 5]}
    # A load stores only its latest write per key, even when loaded twice.
    assert spark.table(tables[1]).where(F.col(keyed.ACCEPTED)).count() == 3
    app = keyed.partition_scan(spark, tables[4], {"ch": "app"})
    ordered = [r["seq"] for r in with_position(app, ["cu", "dt"]).orderBy("pos").collect()]
    assert ordered == [2, 4, 3, 5]


def test_null_keys_are_quarantined(spark):
    rows = [(1, 1, "a", None, "app", "1", "pos"), (1, 2, "b", "20240101", "app", "1", "neg")]
    writes = spark.createDataFrame(rows, messages.MESSAGE_SCHEMA)
    space = keyed.Keyspace.fresh(spark, "small")
    table = messages.load_message_table(writes, space, ["ch", "cu", "dt"])
    assert [r["seq"] for r in keyed.table_scan(spark, table).collect()] == [2]
    assert [r["seq"] for r in keyed.rejected_writes(spark, table).collect()] == [1]


def test_starter_steps(spark):
    df = spark.createDataFrame([(x,) for x in range(1, 13)], "x long")
    r = starter.starter_steps(df, "x").first()
    assert (r["input_rows"], int(r["input_sum"]), int(r["mapped_sum"])) == (12, 78, 702)
    assert (r["flat_rows"], int(r["flat_sum"]), r["distinct_rows"], int(r["distinct_sum"])) == (36, 4212, 24, 3186)
    empty = starter.starter_steps(df.where("x < 0"), "x").first()
    assert empty["input_rows"] == 0 and empty["input_sum"] is None and empty["distinct_sum"] is None


def test_time_label(spark):
    ts = dt.datetime(2026, 3, 2, 1, 2, 10, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(time_label(F.col("t"))).first()[0] == "611210"


def test_positions_follow_order_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    got = with_position(df, ["v"]).select("pos", "v").collect()
    assert sorted((r["pos"], r["v"]) for r in got) == [(i + 1, i) for i in range(5000)]


def test_compacting_loads_keeps_current_rows(spark):
    space = keyed.Keyspace.fresh(spark, "small")
    table = space.table("kv")
    keyed.create_keyed_table(spark, table, spark.createDataFrame([], "k string, v long").schema, ["k"])
    for load, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3), (None, 9)], [("b", 4)]], start=1):
        keyed.upsert(spark.createDataFrame(rows, "k string, v long"), table, F.col("v"), load=load)
    before = sorted(tuple(r) for r in keyed.table_scan(spark, table).collect())
    assert before == [("a", 2), ("b", 4), ("c", 3)]
    target = keyed.compact_loads(spark, table, before=4)
    assert target is not None and target < 0
    accepted = sorted(load for load, ok in keyed.partitions(spark, table) if ok)
    assert accepted == [target, 4]
    assert sorted(tuple(r) for r in keyed.table_scan(spark, table).collect()) == before
    assert [r["v"] for r in keyed.rejected_writes(spark, table).collect()] == [9]
    # A later load still wins over folded rows, and folding again changes nothing.
    keyed.upsert(spark.createDataFrame([("a", 5)], "k string, v long"), table, F.col("v"), load=5)
    keyed.compact_loads(spark, table, before=6)
    assert sorted(tuple(r) for r in keyed.table_scan(spark, table).collect()) == [("a", 5), ("b", 4), ("c", 3)]


def test_search_clauses_ignore_case_of_text_and_pattern(spark):
    df = spark.createDataFrame([("The Thrush sang",), ("no match here",), ("THRONE room",)], "body string")
    assert sorted(r["body"] for r in search.search(df, search.wildcard("body", "*THR*")).collect()) == [
        "THRONE room",
        "The Thrush sang",
    ]
    assert [r["body"] for r in search.search(df, search.term("body", "Thrush")).collect()] == ["The Thrush sang"]
    assert search.search(df, search.term("body", "thrush sang")).count() == 0
