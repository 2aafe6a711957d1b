"""User functions checked against plain Python over the same rows."""

from __future__ import annotations

import functools

from quire.operators.user_functions import flat_map_rows, map_rows, reduce_values
from quire.plans import user_jobs
from quire.sources.readers import read_table


def _lines(spark, folder):
    return [r.asDict() for r in read_table(spark, folder, "novel_lines").select("filename", "line_no", "line").collect()]


def test_map_function_matches_python(spark, sf001):
    want = {(r["filename"], r["line_no"]): user_jobs.line_shape(r["line"]) for r in _lines(spark, sf001)}
    got = {
        (r["filename"], r["line_no"]): {"chars": r["chars"], "words": r["words"], "capitalized": r["capitalized"]}
        for r in user_jobs.user_map_function(spark, sf001).collect()
    }
    assert got == want


def test_flat_map_function_matches_python(spark, sf001):
    want = sorted(tuple(d.values()) for r in _lines(spark, sf001) for d in user_jobs.sentences(r))
    got = sorted(tuple(r) for r in user_jobs.user_flat_map_function(spark, sf001).collect())
    assert got == want


def test_reduce_function_matches_python(spark, sf001):
    rows = _lines(spark, sf001)
    words, longest = {}, {}
    for r in rows:
        words[r["filename"]] = words.get(r["filename"], 0) + user_jobs.line_shape(r["line"])["words"]
        longest[r["filename"]] = max(longest.get(r["filename"], 0), len(r["line"]))
    got = {r["filename"]: (r["words"], r["longest_line"]) for r in user_jobs.user_reduce_function(spark, sf001).collect()}
    assert got == {f: (words[f], longest[f]) for f in words}


def test_reduce_global_and_with_nulls(spark):
    df = spark.createDataFrame([(1, 5), (1, None), (2, 7), (None, 3), (2, 11)], "k int, v long").repartition(3)
    per_key = {r["k"]: r["result"] for r in reduce_values(df, "v", lambda a, b: a * b, "long", key=["k"]).collect()}
    assert per_key == {1: 5, 2: 77, None: 3}
    total = reduce_values(df, "v", lambda a, b: a + b, "long").collect()
    assert [r["result"] for r in total] == [26]


def test_map_and_flat_map_on_small_rows(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x long")
    mapped = {r["x"]: r["value"] for r in map_rows(df, "x", lambda v: v * 3, "long").collect()}
    assert mapped == {None: None, 1: 3, 3: 9}
    flat = flat_map_rows(
        df.where("x is not null"), lambda r: ({"y": r["x"] * k} for k in (1, 2, 3)), "y long"
    ).collect()
    assert sorted(r["y"] for r in flat) == [1, 2, 3, 3, 6, 9]
    assert functools.reduce(lambda a, b: a + b, [r["y"] for r in flat]) == 24


def test_large_integers_keep_their_digits_beside_nulls(spark, monkeypatch):
    big = 2**53 + 1
    df = spark.createDataFrame([(big, big), (big - 1, None), (big - 1, 1), (None, None)], "k long, v long").coalesce(1)
    assert {r["value"] for r in map_rows(df, "v", lambda v: v, "long").collect()} == {big, 1, None}
    assert {r["v"] for r in flat_map_rows(df, lambda r: [{"v": r["v"]}], "v long").collect()} == {big, 1, None}
    folded = reduce_values(df, "v", lambda a, b: a + b, "long", key=["k"]).collect()
    assert {(r["k"], r["result"]) for r in folded} == {(big, big), (big - 1, 1)}


def test_many_keys_are_handed_on_in_parts(spark, monkeypatch):
    monkeypatch.setattr("quire.operators.user_functions.FOLDED_KEYS", 50)
    df = spark.range(30_000).selectExpr("id % 1000 as k", "id as v")
    got = {r["k"]: r["result"] for r in reduce_values(df, "v", max, "long", key=["k"]).collect()}
    assert got == {k: 29_000 + k for k in range(1000)}
