"""Sessions, conversions, searches with OR and the sentiment trend, compared with SQL; late records correct them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.plans import messages, search
from quire.streaming import visits
from tests.compare import assert_same

CASES = [
    (visits.user_sessions, visits.USER_SESSIONS_SQL),
    (visits.search_conversions, visits.SEARCH_CONVERSIONS_SQL),
    (search.search_or, search.ANY_CLAUSE_HITS_SQL),
    (messages.channel_sentiment_trend, messages.SENTIMENT_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def test_a_pause_of_exactly_the_limit_keeps_the_session(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    second, more = dt.timedelta(seconds=1800), dt.timedelta(microseconds=1)
    rows = [("u", start, "view"), ("u", start + second, "order"), ("u", start + 2 * second + more, "view")]
    df = visits.sessions(spark.createDataFrame(rows, "user_id string, ts timestamp, key string"))
    assert sorted((r["events"], r["orders"]) for r in visits.joined_sessions(df).collect()) == [(1, 0), (2, 1)]


def test_no_clause_finds_nothing(spark):
    df = spark.createDataFrame([("abc", 1, 2, "in the house")], "book string, chapter int, verse int, body string")
    found = lambda *clauses: search.search.any_of(df, clauses).count()
    assert (found(), found("body:hou"), found("body:hou*"), found("chapter:1"), found("verse:x", "book:ABC")) == (0, 0, 1, 1, 1)
