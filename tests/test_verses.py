"""Verse parsing and loading compared with independent SQL at sf0.01."""

from __future__ import annotations

import pytest

from quire.plans import verses
from tests.compare import assert_same

CASES = [
    (verses.parse_lines, verses.PARSED_LINES_SQL),
    (verses.parse_lines_trimmed, verses.TRIMMED_PARSED_LINES_SQL),
    (verses.count_lines, verses.LINES_PER_FILE_SQL),
    (verses.load_report, verses.LOAD_REPORT_SQL),
    (verses.load_verses, verses.CURRENT_VERSES_SQL),
    (verses.load_chapters, verses.CHAPTER_TABLE_SQL),
    (verses.key_conflicts, verses.KEY_CONFLICTS_SQL),
    (verses.chapter_losses, verses.CHAPTER_LOSSES_SQL),
    (verses.unmatched_codes, verses.UNMATCHED_CODES_SQL),
    (verses.with_book_names, verses.VERSES_WITH_NAMES_SQL),
    (verses.first_verses, verses.FIRST_VERSES_SQL),
    (verses.chapter_summary, verses.CHAPTER_SUMMARY_SQL),
    (verses.chapter_lists, verses.CHAPTER_LISTS_SQL),
    (verses.quarantine, verses.QUARANTINED_LINES_SQL),
    (verses.first_chapters, verses.FIRST_CHAPTERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def test_load_reports_and_quarantines(spark, sf001, duck001):
    from quire.operators import keyed

    lines = verses.read_verse_lines(spark, sf001)
    space = keyed.Keyspace.fresh(spark, "verses")
    first = verses.load_verse_table(lines, space)
    second = verses.load_chapter_table(lines, space)
    total = duck001.execute("SELECT count(*) FROM verse_lines").fetchone()[0]
    statuses = dict(duck001.execute("WITH" + verses.PARSED_VERSE_LINES_CTE + " SELECT status, count(*) FROM parsed GROUP BY 1").fetchall())
    assert first.input_lines == second.input_lines == total
    assert first.quarantined == statuses.get("bad", 0) + statuses.get("skip", 0)
    assert second.quarantined == statuses.get("bad", 0)
    assert verses.malformed_lines(spark, first.table).count() == first.quarantined
    assert verses.malformed_lines(spark, second.table).count() == second.quarantined
    # Loading the same lines again under the same number changes nothing.
    again = verses.load_verse_table(lines, space)
    assert again.input_lines == total
    assert verses.malformed_lines(spark, first.table).count() == first.quarantined
    assert keyed.table_scan(spark, first.table).count() == duck001.execute(
        "SELECT count(*) FROM (" + verses.CURRENT_VERSES_SQL + ")"
    ).fetchone()[0]
