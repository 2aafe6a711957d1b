"""What the words of a text collection say: concordance, keywords, collocations and ranked search."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import storage
from quire.functions.text import search_tokens
from quire.operators import keyed
from quire.operators.ordering import top_k, top_k_per_group, with_position
from quire.plans.novels import read_novel_lines, read_stop_words
from quire.plans.verses import CURRENT_VERSES_CTE, current_verses, load_verse_table, read_verse_lines

PLACE = ["book", "chapter", "verse", "pos"]
QUESTION = "Great house night"


def concordance(verses: DataFrame, stop: DataFrame, context: int = 4) -> DataFrame:
    """``word, book, chapter, verse, pos, before, after`` for every token that is no stop word.

    ``before`` and ``after`` hold up to ``context`` neighbouring tokens.
    """

    def placed(tokens):
        return F.transform(
            tokens,
            lambda word, i: F.struct(
                word.alias("word"),
                (i + 1).alias("pos"),
                F.array_join(F.slice(tokens, F.greatest(i + 1 - context, F.lit(1)), F.least(i, F.lit(context))), " ").alias("before"),
                F.array_join(F.slice(tokens, i + 2, context), " ").alias("after"),
            ),
        )

    # The inner array binds the tokens, so a body is split once and not for every word.
    found = F.transform(F.array(search_tokens("body")), placed)[0]
    rows = verses.select("book", "chapter", "verse", F.inline(found))
    rows = rows.join(stop.select("word").distinct(), "word", "left_anti")
    return rows.select("word", *PLACE, "before", "after")


def verse_concordance(spark: SparkSession, folder: str, context: int = 4) -> DataFrame:
    """Store the concordance of the current verses, keyed by word, and read it back."""
    rows = concordance(current_verses(read_verse_lines(spark, folder)), read_stop_words(spark, folder), context)
    table = keyed.Keyspace.fresh(spark, "concordance").table("words")
    keyed.create_keyed_table(spark, table, rows.schema, ["word"], PLACE)
    keyed.upsert(rows, table, F.lit(0).cast("bigint"), unique=True)
    return keyed.table_scan(spark, table)


def book_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each book's ``k`` words with the highest ``count * ln(books / books with the word)``.

    Byte-order marks and control characters around a book code don't make
    another book.
    """
    book = F.regexp_replace("book", r"^[﻿\x00-\x20]+|[\x00-\x20]+$", "")
    words = current_verses(read_verse_lines(spark, folder)).select(book.alias("book"), F.explode(search_tokens("body")).alias("word"))
    counts = words.groupBy("book", "word").count()
    total = counts.select("book").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books")).where(F.col("books") < total)
    score = F.round(F.col("count") * F.log(F.lit(float(total)) / F.col("books")), 6)
    scored = counts.join(spread, "word").withColumn("score", score)
    ranked = top_k_per_group(scored, ["book"], [F.desc("score"), F.asc("word")], k)
    return ranked.select("book", "rank", "word", "count", "books", "score")


def ranked_search(
    spark: SparkSession, folder: str, question: str = QUESTION, k: int = 20, table: str | None = None
) -> DataFrame:
    """The ``k`` stored verses most relevant to a free-text question, by the BM25 formula.

    They come from a loaded verse ``table``, or from the verse files in ``folder``.
    """
    table = table or load_verse_table(read_verse_lines(spark, folder), keyed.Keyspace.fresh(spark, "search")).table
    asked = spark.range(1).select(search_tokens(F.lit(question)).alias("t")).first()["t"]
    terms = sorted(set(asked))
    verses = keyed.table_scan(spark, table).withColumn("tokens", search_tokens("body"))
    held = [F.size(F.filter("tokens", F.lit(term).__eq__)).alias(f"f{i}") for i, term in enumerate(terms)]
    counted = verses.select("book", "chapter", "verse", "body", F.size("tokens").alias("length"), *held)
    holding = [F.count_if(F.col(f"f{i}") > 0).alias(f"n{i}") for i in range(len(terms))]
    stats = counted.agg(F.count(F.lit(1)).alias("all"), F.avg("length").alias("mean"), *holding).first()
    score, found = F.lit(0.0), F.lit(False)
    for i in range(len(terms)):
        weight = math.log(1 + (stats["all"] - stats[f"n{i}"] + 0.5) / (stats[f"n{i}"] + 0.5))
        often = F.col(f"f{i}")
        score = score + weight * 2.2 * often / (often + 0.3 + 0.9 * F.col("length") / F.lit(stats["mean"] or 1.0))
        found = found | (often > 0)
    hits = counted.where(found).withColumn("score", F.round(score, 6))
    best = top_k(hits, [F.desc("score"), F.asc("book"), F.asc("chapter"), F.asc("verse")], k)
    return best.select("pos", "book", "chapter", "verse", "body", "score")


def word_pairs(lines: DataFrame) -> DataFrame:
    """``first_word, second_word`` for words that follow each other in a file, across line breaks but not blank lines."""
    words = lines.select("filename", "line_no", search_tokens("line").alias("words"))
    inside = F.transform(
        F.array("words"),
        lambda w: F.transform(
            F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
            lambda second, i: F.struct(F.get(w, i).alias("first_word"), second.alias("second_word")),
        ),
    )[0]
    # Lines are numbered over all files, so a long file is not sorted in one task.
    ends = words.select("filename", "line_no", F.get("words", 0).alias("first"), F.try_element_at("words", F.lit(-1)).alias("last"))
    ends = with_position(ends, ["filename", "line_no"])
    above = ends.select((F.col("pos") + 1).alias("pos"), "filename", F.col("last").alias("first_word"))
    across = ends.join(above, ["pos", "filename"]).select("first_word", F.col("first").alias("second_word"))
    return words.select(F.inline(inside)).union(across.where("first_word IS NOT NULL AND second_word IS NOT NULL"))


def novel_collocations(spark: SparkSession, folder: str, least: int = 5) -> DataFrame:
    """Word pairs found at least ``least`` times and more often than chance, with their log-likelihood ratio per pair."""
    counts = word_pairs(read_novel_lines(spark, folder)).groupBy("first_word", "second_word").count()
    storage.ensure_checkpoint_dir(spark)
    counts = counts.checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    firsts = counts.groupBy("first_word").agg(F.sum("count").alias("first_count"))
    seconds = counts.groupBy("second_word").agg(F.sum("count").alias("second_count"))
    often = counts.where(F.col("count") >= least).join(firsts, "first_word").join(seconds, "second_word")
    ratio = F.col("count") * F.lit(float(total)) / (F.col("first_count").cast("double") * F.col("second_count"))
    return often.where(ratio > 1).select(
        "first_word", "second_word", "count", "first_count", "second_count", F.log(ratio).alias("score")
    )


_TOKENS = "'[\\p{L}\\p{N}_]+(?:[''’.][\\p{L}\\p{N}_]+)*'"
_TOKENS_CTE = "WITH" + CURRENT_VERSES_CTE + f""",
tokenized AS (SELECT *, regexp_extract_all(body, {_TOKENS}) AS tokens FROM current_verses)"""

CONCORDANCE_SQL = _TOKENS_CTE + """,
placed AS (SELECT *, unnest(range(1, len(tokens) + 1)) AS n_th FROM tokenized)
SELECT tokens[n_th] AS word, book, chapter, verse, CAST(n_th AS INTEGER) AS pos,
       array_to_string(tokens[greatest(n_th - 4, 1):n_th - 1], ' ') AS before, array_to_string(tokens[n_th + 1:n_th + 4], ' ') AS after
FROM placed WHERE tokens[n_th] NOT IN (SELECT word FROM stop_words)"""

BOOK_KEYWORDS_SQL = _TOKENS_CTE + """,
counts AS (
  SELECT book, word, count(*) AS count
  FROM (SELECT trim(ltrim(book, chr(65279) || ' ')) AS book, unnest(tokens) AS word FROM tokenized) GROUP BY ALL
),
spread AS (SELECT word, count(*) AS books FROM counts GROUP BY word),
total AS (SELECT count(DISTINCT book) AS b FROM counts),
scored AS (
  SELECT book, word, count, books, round(count * ln(b / books), 6) AS score FROM counts JOIN spread USING (word), total WHERE books < b
)
SELECT book, rank, word, count, books, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY book ORDER BY score DESC, word) AS INTEGER) AS rank FROM scored)
WHERE rank <= 10"""

RANKED_SEARCH_SQL = _TOKENS_CTE + """,
terms AS (SELECT unnest(['great', 'house', 'night']) AS term),
held AS (
  SELECT book, chapter, verse, body, len(tokens) AS d, term, len(list_filter(tokens, lambda t: t = term)) AS f FROM tokenized, terms
),
term_counts AS (SELECT term, count(*) FILTER (f > 0) AS n FROM held GROUP BY term),
verse_counts AS (SELECT count(*) AS total, avg(len(tokens)) AS mean FROM tokenized),
scored AS (
  SELECT book, chapter, verse, body,
         round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * d / mean)), 6) AS score
  FROM held JOIN term_counts USING (term), verse_counts WHERE f > 0 GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, book, chapter, verse) AS INTEGER) AS pos, * FROM scored ORDER BY pos LIMIT 20"""

COLLOCATIONS_SQL = f"""
WITH lines AS (
  SELECT filename, line_no, regexp_extract_all(lower(line), {_TOKENS}) AS words FROM novel_lines
),
paragraphs AS (
  SELECT *, count(*) FILTER (len(words) = 0) OVER (PARTITION BY filename ORDER BY line_no) AS paragraph FROM lines
),
placed AS (SELECT filename, paragraph, line_no, unnest(words) AS word, unnest(range(len(words))) AS n_th FROM paragraphs),
pairs AS (
  SELECT word AS first_word, lead(word) OVER (PARTITION BY filename, paragraph ORDER BY line_no, n_th) AS second_word FROM placed
),
counts AS (SELECT first_word, second_word, count(*) AS count FROM pairs WHERE second_word IS NOT NULL GROUP BY ALL),
sums AS (
  SELECT *, sum(count) OVER (PARTITION BY first_word)::BIGINT AS first_count,
         sum(count) OVER (PARTITION BY second_word)::BIGINT AS second_count, sum(count) OVER () AS n
  FROM counts
)
SELECT first_word, second_word, count, first_count, second_count, ln(count * n / (first_count::DOUBLE * second_count)) AS score
FROM sums WHERE count >= 5 AND count * n > first_count * second_count"""
