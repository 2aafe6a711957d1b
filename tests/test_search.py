"""Search jobs compared with independent SQL at sf0.01."""

from __future__ import annotations

import pytest

from quire.plans import search
from tests.compare import assert_same

CASES = [
    (search.wildcard_search, search.WILDCARD_HITS_SQL),
    (search.term_search, search.TERM_HITS_SQL),
    (search.search_and, search.BOOK_WILDCARD_HITS_SQL),
    (search.search_facet, search.HITS_PER_BOOK_SQL),
    (search.facet_by_name, search.HITS_PER_BOOK_NAME_SQL),
    (search.search_word_count, search.HIT_WORD_COUNTS_SQL),
    (search.row_lengths, search.HIT_LENGTHS_SQL),
    (search.top_words, search.TOP_HIT_WORDS_SQL),
    (search.verse_tokens, search.VERSE_TOKENS_SQL),
    (search.book_word_frequencies, search.BOOK_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)
