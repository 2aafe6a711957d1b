"""Find license phrases, and passages that hold most of a license notice.

Phrases are looked up word by word.  Notices are found by an exact
set-similarity join between passages of all texts and a list of templates: a
passage matches if it contains at least ``CONTAINMENT`` of a template's words,
and among them those that name the license.  Passages are all runs of words up to ``SPREAD`` times as long as the template,
wherever lines break.

Words are ordered by their frequency in the whole corpus, rarest first.  A
matching passage must hold one of a template's first few words in that order
(the prefix), or the rarest naming word if there is one, so only passages around such a word are looked at; the join is on
that word.  Where even the widest passage around it has too few of the
template's words, the single ones are not compared.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.columns import let, settled
from quire.sources.readers import read_table
from quire.storage import ensure_checkpoint_dir

CONTAINMENT = 0.8
#: Longest passage in lengths of its template, which leaves room for some other words.
SPREAD = 1.5
#: Words that stand before "license", and the label of the phrase.
PHRASES = {("mit",): "mit", ("apache",): "apache", ("general", "public"): "gpl"}
#: Notices to look for, by label.
TEMPLATES: Mapping[str, tuple[str, ...]] = {
    "mit": (
        "released under the mit license",
        # The sentence before this one stands in other licenses too.
        "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
    ),
    "apache": ("licensed under the apache license version 2 0",),
    "gpl": ("this work is licensed under the gnu general public license version 3",),
    "cc": ("licensed under cc by 4 0", "licensed under a creative commons attribution license"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",),
    "mpl": ("this source code form is subject to the terms of the mozilla public license",),
}
#: Words that name a license: a passage must hold those that its template has, each after another word of the template.
NAMES = {"mit": ("mit", "sublicense"), "apache": ("apache",), "gpl": ("gnu", "public"), "cc": ("cc", "creative", "commons"), "mpl": ("mozilla",)}
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and any other non-ASCII characters; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BREAKS), "")


def phrase_places(tokens: Column) -> Column:
    """``start, label`` of every phrase, in order; ``start`` counts words from 0."""

    def place(word: Column, i: Column) -> Column:
        found = F.lit(None).cast("struct<start:int,label:string>")
        for before, label in PHRASES.items():
            same = F.lit(True)
            for back, expected in enumerate(reversed(before), 1):
                same = same & F.coalesce(F.get(tokens, i - back) == expected, F.lit(False))
            found = F.when(same, F.struct((i - len(before)).alias("start"), F.lit(label).alias("label"))).otherwise(found)
        return F.when(word == "license", found)

    return F.array_compact(F.transform(tokens, place))


def _ordered_templates(docs: DataFrame, templates: Mapping[str, tuple[str, ...]]) -> list[dict]:
    """Each template's words, rarest in ``docs`` first, how many of them a passage must hold, its prefix and longest passage."""
    texts = [(label, t.split()) for label, texts in templates.items() for t in texts]
    known = F.array(*(F.lit(w) for w in sorted({w for _, t in texts for w in t})))
    found = F.explode(F.array_intersect(license_words(F.col("text")), known)).alias("word")
    # One row for each template word: the list of templates bounds this, not the corpus.
    often = {r["word"]: r["count"] for r in docs.select(found).groupBy("word").count().collect()}
    out = []
    for label, text in texts:
        words = sorted(set(text), key=lambda w: (often.get(w, 0), w))
        least = math.ceil(CONTAINMENT * len(words) - 1e-9)
        names = [w for w in words if w in NAMES.get(label, ())]
        prefix = names[:1] or words[: len(words) - least + 1]
        width = math.ceil(SPREAD * len(text))
        out.append({"label": label, "words": words, "names": names, "least": least, "prefix": prefix, "width": width})
    return out


def _surroundings(words: Column, ordered: list[dict]) -> Column:
    """``word, at, around`` of every prefix word: the words that any passage with it can hold, and its place among them from 1."""
    reach, least = max(t["width"] for t in ordered), min(t["least"] for t in ordered)
    starts = sorted({w for t in ordered for w in t["prefix"]})
    known = F.array(*(F.lit(w) for w in sorted({w for t in ordered for w in t["words"]})))
    places = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(starts), i + 1)))

    def around(place: Column) -> Column:
        at = F.least(place, F.lit(reach))
        return F.struct(
            F.get(words, place - 1).alias("word"), at.alias("at"), F.slice(words, place - at + 1, at + reach - 1).alias("around")
        )

    return F.filter(F.transform(places, around), lambda x: F.size(F.array_intersect(x["around"], known)) >= least)


def _most_shared() -> Column:
    """Most words of the template in any passage with the prefix word and all naming words; null without such a passage.

    A naming word counts only after another word of the template: "mit" is also a German word.
    """

    def count(passage: Column) -> Column:
        placed = F.filter(passage, lambda word, i: F.array_contains("words", F.get(passage, i - 1)))
        return F.when(F.size(F.array_except("names", placed)) == 0, F.size(F.array_intersect(passage, "words")))

    def shared(start: Column) -> Column:
        return let(F.slice("around", start, F.col("width")), count)

    return F.array_max(F.transform(F.sequence(F.greatest(F.col("at") - F.col("width") + 1, F.lit(1)), "at"), shared))


def scan(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """License phrases and notices of every document.

    ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``: the phrases' number, smallest and largest start (null without
    any), the labels sorted and joined by commas, and the best containment of a
    template in a passage, or 1 where a phrase stands.  Null and empty texts have
    no words and no labels.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ordered = _ordered_templates(docs, templates)
    rare = F.array(*(F.lit(w) for w in sorted({w for t in ordered for w in t["prefix"]})))
    looked = let(
        license_words(F.col("text")),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.when(F.array_contains(w, "license"), phrase_places(w)).alias("places"),
            F.when(F.arrays_overlap(w, rare), _surroundings(w, ordered)).alias("near"),
        ),
    )
    read = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), looked.alias("r")).select("doc_id", "text_hash", "r.*").checkpoint()

    # One row for each template and prefix word; as long as the list of templates.
    index = [(t["label"], t["words"], t["names"], t["least"], t["width"], word) for t in ordered for word in t["prefix"]]
    layout = "label string, words array<string>, names array<string>, least int, width int, word string"
    index = F.broadcast(docs.sparkSession.createDataFrame(index, layout))
    shared = (
        read.select("doc_id", "text_hash", F.inline("near"))
        .join(index, "word")
        .where(F.size(F.array_intersect("around", "words")) >= F.col("least"))
        .withColumn("both", _most_shared())
        .where("both >= least")
    )
    found = shared.groupBy("doc_id", "text_hash").agg(
        F.collect_set("label").alias("more"), F.max(F.col("both") / F.size("words")).alias("best")
    )
    found = settled(found.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"}), "licenses")
    rows = read.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")), "left")
    none = F.array().cast("array<string>")
    base = F.coalesce(F.array_distinct("places.label"), none)
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    return rows.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.array_union(base, F.coalesce("more", none))).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every text of ``documents``."""
    return scan(read_table(spark, folder, "documents"))
