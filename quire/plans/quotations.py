"""Passages that the novels quote from the verses word for word.

Phrases of ``least`` words are named by hashes, and only places whose phrase
occurs in novels and verses alike go on.  Such places that follow each other
make up longer phrases, which are named by the phrases in them and counted once
for all verses.  So a novel's place meets each phrase once, however many verses
hold it.  A run counts as a quotation if none reaches further on either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire import storage
from quire.functions.delimited import let
from quire.functions.text import search_tokens
from quire.operators import keyed
from quire.operators.ordering import with_position
from quire.plans.novels import read_novel_lines
from quire.plans.verses import VERSE_KEY, current_verses, read_verse_lines

#: Successive lines, or places in the novels, that are looked at together.
BLOCK = 1024
#: Two hashes of a phrase, 96 bits together.
NAME = ["hash", "check"]


def _name(parts: Column) -> Column:
    return F.struct(F.xxhash64(parts).alias("hash"), F.hash(parts).alias("check"))


def _phrases(words: Column, least: int) -> Column:
    """Names of every ``least`` successive words, in order."""

    def named(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - least + 1, F.lit(0))), lambda _, i: _name(F.slice(w, i + 1, least)))

    return let(words, named)


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a columnar copy in the shared folder, for data that is read more than once."""
    path = storage.fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _blocks(at: str, size: int, more: int) -> Column:
    """Number of the block that holds ``at``, and of the one before if ``at`` is among the first ``more`` of its block."""
    block = F.floor(F.col(at) / size)
    return F.explode(F.when(F.col(at) % size < more, F.array(block - 1, block)).otherwise(F.array(block))).alias("block")


def novel_phrases(placed: DataFrame, least: int) -> DataFrame:
    """``at, line, pos, hash, check`` for every ``least`` successive words of a paragraph.

    ``placed`` are the lines of all files, numbered by ``line``.  ``at`` numbers the words of all of them.
    """
    size = max(BLOCK, least)
    tokens = F.coalesce(search_tokens("text"), F.array().cast("array<string>"))
    lines = placed.select("filename", F.col("no").alias("line"), F.col("line").alias("text"))
    counts = lines.groupBy(F.floor(F.col("line") / size).alias("block")).agg(F.sum(F.size(tokens)).alias("n"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of lines.
    starts = counts.select("block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("block_start"))

    block = Window.partitionBy("block").orderBy("line")
    head = F.struct("filename", F.slice("tokens", 1, least - 1).alias("words"))
    # Texts take less room than their tokens, so they are dealt out first.
    near = lines.select("*", _blocks("line", size, least - 1)).repartition("block").withColumn("tokens", tokens).drop("text").select(
        "*",
        F.coalesce(F.sum(F.size("tokens")).over(block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"),
        F.collect_list(head).over(block.rowsBetween(1, least - 1)).alias("next"),
    )
    near = near.where((F.floor(F.col("line") / size) == F.col("block")) & (F.size("tokens") > 0))
    # No token is empty, so an empty one marks where the paragraph ends.
    following = F.flatten(
        F.transform("next", lambda r: F.when((r["filename"] == F.col("filename")) & (F.size(r["words"]) > 0), r["words"]).otherwise(F.array(F.lit(""))))
    )
    rest = let(F.concat(following, F.array(F.lit(""))), lambda f: F.slice(f, 1, F.least(F.array_position(f, "") - 1, F.lit(least - 1)).cast("int")))
    phrases = near.join(F.broadcast(starts), "block").select(
        (F.col("block_start") + F.col("start")).alias("start"), "line", F.posexplode(_phrases(F.concat("tokens", rest), least)).alias("i", "phrase")
    )
    return phrases.select((F.col("start") + F.col("i")).alias("at"), "line", (F.col("i") + 1).alias("pos"), "phrase.*")


def _runs(places: DataFrame, part: str) -> DataFrame:
    """Adds ``run``, equal for places of a ``part`` that follow each other."""
    return places.withColumn("run", F.col("at") - F.row_number().over(Window.partitionBy(part).orderBy("at")))


def _longer(places: DataFrame, part: str, most: int) -> DataFrame:
    """Each place with the phrases that begin there: ``more`` words than the least, and the phrase's name."""
    ahead = Window.partitionBy(part, "run").orderBy("at").rowsBetween(0, most - 1)
    places = places.withColumn("ahead", F.collect_list(F.struct(*NAME)).over(ahead)).drop(*NAME)
    names = F.transform("ahead", lambda _, i: _name(F.slice("ahead", 1, i + 1)))
    return places.select("*", F.posexplode(names).alias("more", "phrase")).drop("ahead", "run").select("*", "phrase.*").drop("phrase")


def quotations(lines: DataFrame, verses: DataFrame, least: int = 5) -> DataFrame:
    """``filename, line_no, pos, words, text, verses, book, chapter, verse``, one row per quotation of ``least`` words (2 or more).

    ``verses`` counts the verses that hold it, and the last three columns name the first of them.
    """
    bodies = verses.select(F.monotonically_increasing_id().alias("id"), *VERSE_KEY, search_tokens("body").alias("tokens"))
    bodies = _stored(bodies.where(F.size("tokens") >= least), "bodies")
    placed = with_position(lines.select("filename", "line_no", "line"), ["filename", "line_no"], "no")

    held = bodies.select("id", F.posexplode(_phrases(F.col("tokens"), least)).alias("at", "phrase")).select("id", F.col("at").cast("long"), "phrase.*")
    same = Window.partitionBy(*NAME)
    both = novel_phrases(placed, least).unionByName(held, allowMissingColumns=True)
    both = both.withColumn("in_verses", F.max(F.col("id").isNotNull()).over(same)).withColumn("in_novels", F.max(F.col("id").isNull()).over(same))
    shared = _stored(both.where("in_verses AND in_novels").drop("in_verses", "in_novels"), "shared-phrases")

    held = _runs(shared.where("id IS NOT NULL").select("id", "at", *NAME), "id")
    most = held.groupBy("id", "run").count().agg(F.max("count")).first()[0] or 1
    # A verse that holds a phrase twice counts once.
    phrases = _longer(held, "id", most).groupBy("id", *NAME).agg(F.min("at").alias("start"))
    phrases = phrases.join(bodies.select("id", *VERSE_KEY), "id")
    phrases = phrases.groupBy(*NAME).agg(F.count(F.lit(1)).alias("verses"), F.min(F.struct(*VERSE_KEY, "id", "start")).alias("place"))

    size = max(BLOCK, most)
    quoting = shared.where("id IS NULL").select("at", "line", "pos", *NAME, _blocks("at", size, most))
    quoting = _longer(_runs(quoting, "block"), "block", most).where(F.floor(F.col("at") / size) == F.col("block"))
    found = quoting.join(phrases, NAME).groupBy("at", "line", "pos").agg(F.max(F.struct("more", "verses", "place")).alias("longest"))
    found = _stored(found.select("at", "line", "pos", "longest.*", (F.col("at") + F.col("longest.more")).alias("end")), "quoted")
    before = found.select((F.col("at") + 1).alias("at"), F.col("end").alias("reach"))
    found = found.join(before, "at", "left").where("reach IS NULL OR reach < end").select("line", "pos", (F.col("more") + least).alias("words"), "verses", "place.*")

    names = placed.select(F.col("no").alias("line"), "filename", "line_no")
    texts = bodies.select("id", F.array_join("tokens", " ").alias("text"))
    text = F.array_join(F.slice(F.split("text", " "), (F.col("start") + 1).cast("int"), F.col("words")), " ")
    return found.join(texts, "id").withColumn("text", text).join(names, "line").select(
        "filename", "line_no", "pos", "words", "text", "verses", *VERSE_KEY
    )


def novel_quotations(spark: SparkSession, folder: str, least: int = 5, table: str | None = None) -> DataFrame:
    """Quotations from a loaded verse ``table``, or from the verse files in ``folder``, in the novels there."""
    verses = keyed.table_scan(spark, table) if table else current_verses(read_verse_lines(spark, folder))
    return quotations(read_novel_lines(spark, folder), verses, least)
