"""Concordance, keywords, collocations and ranked search compared with SQL."""

from __future__ import annotations

import pytest

from quire.plans import text_mining as mining
from tests.compare import assert_same

CASES = [
    (mining.verse_concordance, mining.CONCORDANCE_SQL),
    (mining.book_keywords, mining.BOOK_KEYWORDS_SQL),
    (mining.ranked_search, mining.RANKED_SEARCH_SQL),
    (mining.novel_collocations, mining.COLLOCATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def test_pairs_cross_line_breaks_but_not_blank_lines(spark):
    lines = [("a", 1, "One two"), ("a", 3, "three"), ("a", 4, " "), ("a", 9, "four"), ("b", 1, "five five")]
    df = spark.createDataFrame(lines, "filename string, line_no long, line string")
    got = sorted(tuple(r) for r in mining.word_pairs(df).collect())
    assert got == [("five", "five"), ("one", "two"), ("two", "three")]


def test_a_question_without_words_finds_nothing(spark, sf001):
    assert mining.ranked_search(spark, sf001, "?!").count() == 0
