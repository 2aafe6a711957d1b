"""Search and word analytics over the loaded verses.

Verses are the current rows of the verse table (``book, chapter, verse,
body``, text lower-cased by the loader).  A search combines a wildcard clause
on ``body`` with an exact clause on ``book``; its hits can be faceted, counted
word by word, measured, or reduced to the most frequent non-stop words.

When no book is given, the default is the book with the most verses (ties to
the smaller code).  It is found first, with one aggregate returning one row,
and then applied as a literal filter.

Every search takes the name of a loaded verse ``table``.  If its words are
indexed (:func:`quire.plans.verse_index.index_verses`), the hits are found in
the index, and no verse is split into tokens.  Without a table, a search works
on the verse files in the input folder: one that reads the verses once
parses them on the way, and one that reads them twice loads a table first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import word_count
from quire.operators import derived, keyed, search
from quire.operators.ordering import top_k
from quire.operators.words import count_words, explode_words, remove_stop_words
from quire.plans import verse_index
from quire.plans import verses as verses_sql
from quire.plans.verses import book_names, current_verses, load_verse_table, read_book_codes, read_verse_lines
from quire.sources.readers import read_table

DEFAULT_PATTERN = "*Thr*"
DEFAULT_TERM = "the"
VERSE_COLUMNS = ["book", "chapter", "verse", "body"]


def busiest_book(verses: DataFrame) -> DataFrame:
    """One row: the book with the most verses, ties to the smaller code."""
    per_book = verses.groupBy("book").agg(F.count(F.lit(1)).alias("_n"))
    return per_book.orderBy(F.desc("_n"), F.asc("book")).limit(1).select("book")


def restrict_to_book(hits: DataFrame, verses: DataFrame, book: str | None) -> DataFrame:
    """Hits of ``book``; ``None`` selects the :func:`busiest_book` of ``verses``.

    The default is resolved first, with one aggregate that returns one row,
    so the search then filters on a literal book: the filter sits on the
    deduplication key and is applied before the shuffle.
    """
    if book is None:
        first = busiest_book(verses).first()
        if first is None:
            return hits.limit(0)
        book = first["book"]
    return hits.where(search.exact("book", book))


def wildcard_hits(verses: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return search.search(verses, search.wildcard("body", pattern))


# ---------------------------------------------------------------------------
# Jobs over (spark, folder)
# ---------------------------------------------------------------------------


def _verses(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    return keyed.table_scan(spark, table) if table else current_verses(read_verse_lines(spark, folder))


def _hits(spark: SparkSession, verses: DataFrame, pattern: str, table: str | None) -> DataFrame:
    """Those of ``verses`` that match, found through the index of ``table`` if it has one."""
    if not verse_index.is_indexed(spark, table):
        return wildcard_hits(verses, pattern)
    return derived.rows_found(spark, table, verse_index.with_token_like(spark, table, pattern))


def _book_hits(spark: SparkSession, folder: str, pattern: str, book: str | None, table: str | None) -> DataFrame:
    """Verses of one book with a token matching ``pattern``."""
    verses = _stored_verses(spark, folder, table)
    return restrict_to_book(_hits(spark, verses, pattern, table), verses, book)


def _stored_verses(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Verses of ``table``, or of a new table, so that the files are parsed only once."""
    if table is None:
        table = load_verse_table(read_verse_lines(spark, folder), keyed.Keyspace.fresh(spark, "search")).table
    return keyed.table_scan(spark, table)


def wildcard_search(
    spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN, table: str | None = None
) -> DataFrame:
    """Verses in which some body token matches the wildcard."""
    return _hits(spark, _verses(spark, folder, table), pattern, table).select(*VERSE_COLUMNS)


def term_search(
    spark: SparkSession, folder: str, term: str = DEFAULT_TERM, book: str | None = None, table: str | None = None
) -> DataFrame:
    """Verses of one book whose body has ``term`` as a token."""
    verses = _stored_verses(spark, folder, table)
    if verse_index.is_indexed(spark, table):
        hits = derived.rows_found(spark, table, verse_index.with_token(spark, table, term))
    else:
        hits = search.search(verses, search.term("body", term))
    return restrict_to_book(hits, verses, book).select(*VERSE_COLUMNS)


def search_and(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_PATTERN,
    book: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Conjunction of the wildcard clause on body and the exact clause on book."""
    return _book_hits(spark, folder, pattern, book, table).select(*VERSE_COLUMNS)


def search_or(
    spark: SparkSession, folder: str, clauses: Sequence[str] | None = None, table: str | None = None
) -> DataFrame:
    """Stored verses that meet any of the ``field:value`` clauses, with the number of hits in their book.

    Without clauses given, it looks for two words anywhere and for the book
    with the most verses.
    """
    stored = _stored_verses(spark, folder, table)
    if clauses is None:
        first = busiest_book(stored).first()
        clauses = [f"body:{DEFAULT_PATTERN}", "body:house", *([f"book:{first['book']}"] if first else [])]
    if verse_index.is_indexed(spark, table):
        hits = _any_of_indexed(spark, stored, clauses, table).select(*VERSE_COLUMNS)
    else:
        hits = search.any_of(stored, clauses).select(*VERSE_COLUMNS)
    return hits.join(search.facet(hits, "book", "book_hits"), "book").select(*VERSE_COLUMNS, "book_hits")


def _any_of_indexed(spark: SparkSession, stored: DataFrame, clauses: Sequence[str], table: str) -> DataFrame:
    """Verses that meet any clause; those on ``body`` are answered by the index."""
    exact = [c for c in clauses if not c.startswith("body:")]
    found = search.any_of(stored, exact).select(*verses_sql.VERSE_KEY)
    for clause in set(clauses) - set(exact):
        value = clause.removeprefix("body:")
        look_up = verse_index.with_token_like if "*" in value or "?" in value else verse_index.with_token
        found = found.union(look_up(spark, table, value).select(*verses_sql.VERSE_KEY))
    return derived.rows_found(spark, table, found)


def search_facet(
    spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN, table: str | None = None
) -> DataFrame:
    """Matching verses counted per book."""
    return search.facet(_hits(spark, _verses(spark, folder, table), pattern, table), "book")


def facet_by_name(
    spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN, table: str | None = None
) -> DataFrame:
    """Matching verses counted per full book name (null for unknown codes)."""
    per_book = search.facet(_hits(spark, _verses(spark, folder, table), pattern, table), "book")
    names = book_names(read_book_codes(spark, folder))
    named = per_book.join(names, "book", "left")
    return named.groupBy("name").agg(F.sum("hits").alias("hits"))


def search_word_count(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_PATTERN,
    book: str | None = None,
    space: keyed.Keyspace | None = None,
    table: str | None = None,
) -> DataFrame:
    """Word frequencies of the matching bodies, stored in a word-count table.

    The table is keyed by word and emptied before each run, so it always holds
    the counts of the latest search only.
    """
    hits = _book_hits(spark, folder, pattern, book, table)
    counts = count_words(explode_words(hits, "body", []))
    space = space or keyed.Keyspace.fresh(spark, "search")
    counted = space.table("search_word_count")
    keyed.create_keyed_table(spark, counted, counts.schema, ["word"])
    keyed.truncate_table(spark, counted)
    keyed.upsert(counts, counted, F.lit(0).cast("bigint"), load=1)
    return keyed.table_scan(spark, counted)


def row_lengths(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_PATTERN,
    book: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Number of white-space separated words of each matching verse."""
    hits = _book_hits(spark, folder, pattern, book, table)
    return hits.select("book", "chapter", "verse", word_count("body").alias("words"))


def top_words(
    spark: SparkSession,
    folder: str,
    pattern: str = DEFAULT_PATTERN,
    book: str | None = None,
    k: int = 20,
    table: str | None = None,
) -> DataFrame:
    """The ``k`` most frequent non-stop words of the matching verses of a book."""
    hits = _book_hits(spark, folder, pattern, book, table)
    counts = remove_stop_words(count_words(explode_words(hits, "body", [])), read_table(spark, folder, "stop_words"))
    return top_k(counts, [F.desc("count"), F.asc("word")], k).select("pos", "word", "count")


def verse_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Search tokens of every current verse body, in order."""
    return search.tokens_of(_verses(spark, folder), "body", ["book", "chapter", "verse"])


def book_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each white-space separated word per book."""
    return count_words(explode_words(_verses(spark, folder), "body", ["book"]), ["book"])


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL for the default parameters; the tests compare each
# job with it.
# ---------------------------------------------------------------------------

_VERSE_CTE = verses_sql.CURRENT_VERSES_CTE + r""",
tokenized AS (
  SELECT *, regexp_extract_all(body, '[\p{L}\p{N}_]+(?:[''’.][\p{L}\p{N}_]+)*') AS tokens
  FROM current_verses
),
hits AS (
  SELECT book, chapter, verse, body FROM tokenized
  WHERE len(list_filter(tokens, lambda t: t LIKE '%thr%')) > 0
),
busiest AS (
  SELECT book FROM current_verses GROUP BY book ORDER BY count(*) DESC, book LIMIT 1
),
book_hits AS (
  SELECT * FROM hits WHERE book IN (SELECT book FROM busiest)
),
hit_words AS (
  SELECT unnest(list_filter(regexp_split_to_array(body, '[ \t\n\x0B\f\r]+'), lambda w: w <> '')) AS word
  FROM book_hits
)"""

WILDCARD_HITS_SQL = "WITH" + _VERSE_CTE + "\nSELECT * FROM hits"

TERM_HITS_SQL = (
    "WITH"
    + _VERSE_CTE
    + """
SELECT book, chapter, verse, body FROM tokenized
WHERE list_contains(tokens, 'the') AND book IN (SELECT book FROM busiest)"""
)

BOOK_WILDCARD_HITS_SQL = "WITH" + _VERSE_CTE + "\nSELECT * FROM book_hits"

ANY_CLAUSE_HITS_SQL = (
    "WITH"
    + _VERSE_CTE
    + """,
found AS (
  SELECT book, chapter, verse, body FROM tokenized
  WHERE list_contains(tokens, 'house') OR book IN (SELECT book FROM busiest)
  UNION SELECT book, chapter, verse, body FROM hits
)
SELECT *, count(*) OVER (PARTITION BY book) AS book_hits FROM found"""
)

HITS_PER_BOOK_SQL = "WITH" + _VERSE_CTE + "\nSELECT book, count(*) AS hits FROM hits GROUP BY book"

HITS_PER_BOOK_NAME_SQL = (
    "WITH"
    + _VERSE_CTE
    + r"""
SELECT regexp_replace(c.name, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS name, count(*) AS hits
FROM hits h LEFT JOIN book_codes c ON lower(c.code) = h.book
GROUP BY 1"""
)

HIT_WORD_COUNTS_SQL = "WITH" + _VERSE_CTE + "\nSELECT word, count(*) AS count FROM hit_words GROUP BY word"

HIT_LENGTHS_SQL = (
    "WITH"
    + _VERSE_CTE
    + r"""
SELECT book, chapter, verse,
       CAST(len(list_filter(regexp_split_to_array(body, '[ \t\n\x0B\f\r]+'), lambda w: w <> '')) AS INTEGER) AS words
FROM book_hits"""
)

TOP_HIT_WORDS_SQL = (
    "WITH"
    + _VERSE_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS pos, word, count(*) AS count
FROM hit_words WHERE lower(word) NOT IN (SELECT word FROM stop_words)
GROUP BY word ORDER BY count(*) DESC, word LIMIT 20"""
)

VERSE_TOKENS_SQL = (
    "WITH"
    + _VERSE_CTE
    + "\nSELECT book, chapter, verse, tokens, CAST(len(tokens) AS INTEGER) AS token_count FROM tokenized"
)

BOOK_WORD_COUNTS_SQL = (
    "WITH"
    + _VERSE_CTE
    + r""",
words AS (
  SELECT book, unnest(list_filter(regexp_split_to_array(body, '[ \t\n\x0B\f\r]+'), lambda w: w <> '')) AS word
  FROM current_verses
)
SELECT book, word, count(*) AS count FROM words GROUP BY book, word"""
)
