"""An index of the words of the stored verses.

The index of verse table ``t`` is the table ``t_tokens``: one row per verse and
distinct token in it, with the token's places in the verse.  Once
:func:`index_verses` has made it, every load into the verse table brings it up
to date, and the searches of :mod:`quire.plans.search` find their verses by it:
only rows of matching tokens are read, and no body is split into tokens again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import wildcard_to_like
from quire.operators import derived, keyed
from quire.plans import verses

#: Matching tokens that are looked up by name; more are looked for by the pattern.
NAMED_TOKENS = 1000


def index_verses(spark: SparkSession, table: str) -> str:
    """Index the verses of ``table``, or bring their index up to date; returns the index's name."""
    index = verses.token_index(table)
    derived.create_index(spark, table, index, "word", verses.token_entries)
    return index


def is_indexed(spark: SparkSession, table: str | None) -> bool:
    return table is not None and spark.catalog.tableExists(verses.token_index(table))


def with_token(spark: SparkSession, table: str, token: str) -> DataFrame:
    """Index rows of one token; a value that is no single token has none."""
    return derived.index_scan(spark, verses.token_index(table)).where(F.col("word") == token.lower())


def with_token_like(spark: SparkSession, table: str, pattern: str) -> DataFrame:
    """Index rows of the tokens that match a wildcard pattern.

    The tokens are looked for first, in their column alone.  A few are then
    read by name, which lets the scan skip all files without them.
    """
    entries = derived.index_scan(spark, verses.token_index(table))
    matches: Column = F.col("word").like(wildcard_to_like(pattern))
    # Tokens that no verse holds any more do no harm here.
    named = spark.table(verses.token_index(table)).where(matches).select("word").distinct().limit(NAMED_TOKENS + 1).collect()
    if len(named) <= NAMED_TOKENS:
        matches = F.col("word").isin([r["word"] for r in named])
    return entries.where(matches)


def verse_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Load the verse files, index their words and read the index."""
    space = keyed.Keyspace.fresh(spark, "verses")
    loaded = verses.load_verse_table(verses.read_verse_lines(spark, folder), space)
    return derived.index_scan(spark, index_verses(spark, loaded.table)).withColumnRenamed("word", "token")


VERSE_INDEX_SQL = (
    "WITH"
    + verses.CURRENT_VERSES_CTE
    + r""",
tokens AS (
  SELECT book, chapter, verse, unnest(found) AS token, generate_subscripts(found, 1)::INT AS place
  FROM (SELECT *, regexp_extract_all(body, '[\p{L}\p{N}_]+(?:[''’.][\p{L}\p{N}_]+)*') AS found FROM current_verses)
)
SELECT token, book, chapter, verse, list(place ORDER BY place) AS positions FROM tokens GROUP BY ALL"""
)
