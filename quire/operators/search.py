"""Search over text rows: token clauses, exact clauses and facets.

A text field is searched through its analyzed tokens
(:func:`quire.functions.text.search_tokens`); a string field is matched as a
whole value.  Clauses are plain ``Column`` predicates, combined with ``&``, so
a search is one filtered scan: exact clauses on stored columns reach the
Parquet scan as pushed filters, token clauses run on the executors, and no
shuffle is needed until a facet groups the hits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import any_token_like, search_tokens, text_may_match


def wildcard(field: str, pattern: str) -> Column:
    """Some token of text ``field`` matches ``pattern`` (``*`` any run, ``?`` one)."""
    return text_may_match(F.col(field), pattern) & any_token_like(search_tokens(field), pattern)


def term(field: str, value: str) -> Column:
    """Some token of text ``field`` equals ``value`` (lower-cased).

    A value that is not a single token under the analyzer matches nothing.
    """
    value = value.lower()
    # A token never holds characters outside the token rule, so such a value
    # cannot equal one; the substring test only skips tokenizing.
    return F.lower(F.col(field)).contains(value) & F.array_contains(search_tokens(field), value)


def exact(field: str, value: object) -> Column:
    """String or number ``field`` equals ``value`` as a whole."""
    return F.col(field) == F.lit(value)


def search(df: DataFrame, *clauses: Column) -> DataFrame:
    """Rows of ``df`` satisfying every clause."""
    cond = F.lit(True)
    for c in clauses:
        cond = cond & c
    return df.where(cond)


def clause(text: str) -> Column:
    """A clause written as ``field:value``.

    On ``body`` it asks for a token, in which ``*`` stands for any run of
    characters and ``?`` for one; on any other field for exactly that value.
    """
    field, _, value = text.partition(":")
    value = value.lower()
    if field != "body":
        return F.col(field).cast("string") == value
    return wildcard(field, value) if "*" in value or "?" in value else term(field, value)


def any_of(df: DataFrame, clauses: Sequence[str]) -> DataFrame:
    """Rows of ``df`` that meet at least one ``field:value`` clause; none for no clauses."""
    cond = F.lit(False)
    for text in clauses:
        cond = cond | F.coalesce(clause(text), F.lit(False))
    return df.where(cond)


def facet(hits: DataFrame, field: str, name: str = "hits") -> DataFrame:
    """Number of hit rows per value of ``field``; values without hits are absent."""
    return hits.groupBy(field).agg(F.count(F.lit(1)).alias(name))


def tokens_of(df: DataFrame, field: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the token array of ``field`` and its length."""
    return df.select(*keep, search_tokens(field).alias("tokens")).withColumn("token_count", F.size("tokens"))
