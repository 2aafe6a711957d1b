"""Suggestions for unknown searched words, compared with a search through all known words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from quire.functions.text import search_tokens
from quire.plans import spelling
from quire.plans.verses import current_verses, read_verse_lines


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def closest(word: str, known: dict[str, int]) -> tuple[str | None, int | None]:
    near = [(distance(word, k), -n, k.encode()) for k, n in known.items() if abs(len(k) - len(word)) <= 2]
    edits, _, best = min(near, default=(3, 0, b""))
    return (best.decode(), edits) if edits <= 2 else (None, None)


def changed(rng: random.Random, word: str) -> str:
    """``word`` after up to three random edits."""
    letters = list(word)
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(letters))
        letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é", "😀"])
    return "".join(letters) or "a"


def test_closest_words_equal_a_full_comparison(spark):
    rng = random.Random(5)
    known = {"".join(rng.choices("abcé😀", k=rng.choice([1, 2, 3, 5, 9, 14, 16, 17, 18, 19, 30]))): rng.randint(1, 4) for _ in range(300)}
    words = {changed(rng, k) for k in known for _ in range(2)} | {"zz", "z", "zzz"}
    found = spelling.closest_words(
        spark.createDataFrame([(w,) for w in words], "word string"), spark.createDataFrame(list(known.items()), "word string, count long")
    )
    got = {r["word"]: (r["suggestion"], r["edits"]) for r in found.collect()}
    assert {w: got.get(w, (None, None)) for w in words} == {w: closest(w, known) for w in words}


def test_searches_count_once_and_words_once_per_search(spark):
    rows = [
        ("t", 0, 1, " Search", "q=Hous hous;user=a"),
        ("t", 0, 1, " Search", "q=Hous hous;user=a"),
        ("t", 0, 2, "search", "user=; q = hous, x"),
        ("t", 0, 3, "view", "q=hous"),
        ("t", 0, 4, "search", None),
        ("t", 0, 5, None, "q=hous"),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string")
    assert {tuple(r) for r in spelling.searched_words(df).collect()} == {("hous", 2), ("x", 1)}


def test_suggestions_for_the_event_topic(spark, sf001):
    got = spelling.search_suggestions(spark, sf001).collect()
    verses = current_verses(read_verse_lines(spark, sf001))
    known = Counter({r["word"]: r["count"] for r in verses.select(F.explode(search_tokens("body")).alias("word")).groupBy("word").count().collect()})
    assert got and not any(r["word"] in known for r in got)
    assert [(r["suggestion"], r["edits"]) for r in got[:100]] == [closest(r["word"], known) for r in got[:100]]
