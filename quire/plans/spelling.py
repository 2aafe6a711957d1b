"""Suggestions for searched words that no verse holds: the closest known word, at most two edits away.

Comparing every searched word with every known one would take the product of
both.  Instead each word is turned into a few keys such that two words within
two edits share one, and an equality join on the keys finds the candidates:

* words of up to ``SHORT`` characters: what is left after taking out none, one
  or two characters;
* longer words: two edits leave one of the known word's three parts untouched,
  and move it by two places at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import storage
from quire.functions.text import search_tokens
from quire.operators import keyed
from quire.operators.ordering import top_k_per_group
from quire.plans.verses import current_verses, read_verse_lines
from quire.sources.readers import read_table
from quire.streaming.events import RECORD_ID
from quire.streaming.visits import event_kind, payload_value

EDITS = 2
#: Searched words of up to this many characters are found by what is left of them after deletions.
SHORT = 16


def _one_less(word: Column) -> Column:
    """``word`` without its first, its second, ... its last character."""
    places = F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def _remainders(word: Column) -> Column:
    once = F.array_distinct(_one_less(word))
    return F.array_distinct(F.concat(F.array(word), once, F.flatten(F.transform(once, _one_less))))


def _parts(word: Column) -> Column:
    """The three parts of a known word, each with its number and the word's length."""
    size = F.length(word)

    def part(n: int) -> Column:
        start = F.floor(size * n / 3)
        return F.concat_ws(" ", F.lit(n), size, F.substring(word, (start + 1).cast("int"), (F.floor(size * (n + 1) / 3) - start).cast("int")))

    return F.array(*[part(n) for n in range(3)])


def _possible_parts(word: Column) -> Column:
    """Every part that a known word within reach may have in common with ``word``."""
    found = []
    for more in range(-EDITS, EDITS + 1):
        size = F.length(word) + more
        for n in range(3):
            start = F.floor(size * n / 3)
            length = (F.floor(size * (n + 1) / 3) - start).cast("int")
            for shift in range(-EDITS, EDITS + 1):
                at = (start + 1 + shift).cast("int")
                found.append(F.when(at > 0, F.concat_ws(" ", F.lit(n), size, F.substring(word, at, length))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def closest_words(words: DataFrame, known: DataFrame) -> DataFrame:
    """``word, suggestion, edits`` for each of ``words`` that has a known word within two edits.

    ``known`` holds ``word, count``.  The fewest edits win, then the more
    frequent word, then the smaller one in binary order.  An edit inserts,
    deletes or replaces one character.
    """
    known = known.select(F.col("word").alias("suggestion"), F.col("count").alias("_count"))
    size, known_size = F.length("word"), F.length("suggestion")
    asked = words.select("word").distinct()
    short = known.where(known_size <= SHORT + EDITS).select("*", F.explode(_remainders(F.col("suggestion"))).alias("_key"))
    # Words of one or two characters all share the empty key. Where they share nothing else, the most frequent one of a length is the best.
    nothing_left = top_k_per_group(
        short.where("_key = ''").withColumn("_size", known_size), ["_size"], [F.desc("_count"), F.asc("suggestion")], 1
    ).drop("_size", "rank")
    candidates = (
        asked.where(size <= SHORT)
        .select("word", F.explode(_remainders(F.col("word"))).alias("_key"))
        .join(short.where("_key != ''").unionByName(nothing_left), "_key")
    ).unionByName(
        asked.where(size > SHORT)
        .select("word", F.explode(_possible_parts(F.col("word"))).alias("_key"))
        .join(known.where(known_size > SHORT - EDITS).select("*", F.explode(_parts(F.col("suggestion"))).alias("_key")), "_key")
    )
    edits = F.levenshtein("word", "suggestion", EDITS)
    best = F.min(F.struct(F.col("edits"), (-F.col("_count")).alias("_rare"), F.col("suggestion"))).alias("_best")
    ranked = candidates.withColumn("edits", edits).where(F.col("edits") >= 0).groupBy("word").agg(best)
    return ranked.select("word", "_best.suggestion", "_best.edits")


def searched_words(records: DataFrame) -> DataFrame:
    """``word, searches``: in how many searches of the event topic each word occurs; repeated deliveries count once."""
    searches = records.where(event_kind(F.col("key")) == "search").dropDuplicates(RECORD_ID)
    words = searches.select(F.explode(F.array_distinct(search_tokens(payload_value(F.col("value"), "q")))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("searches"))


def search_suggestions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """``word, searches, suggestion, edits`` for every searched word that no verse holds.

    The verses come from a loaded verse ``table``, or from the verse files in
    ``folder``.  Words without a close known word keep nulls.
    """
    verses = keyed.table_scan(spark, table) if table else current_verses(read_verse_lines(spark, folder))
    storage.ensure_checkpoint_dir(spark)
    # Both are read several times below.
    known = verses.select(F.explode(search_tokens("body")).alias("word")).groupBy("word").count().checkpoint()
    unknown = searched_words(read_table(spark, folder, "event_feed")).join(known, "word", "left_anti").checkpoint()
    return unknown.join(closest_words(unknown, known), "word", "left").select("word", "searches", "suggestion", "edits")
