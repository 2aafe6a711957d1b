"""Quotations of verses in novels, compared with a search through all runs of words."""

from __future__ import annotations

import random
import re

import pytest

from quire.plans import quotations


def expected(lines, verses, least):
    """Every longest run of a paragraph's words that some verse holds, found by trying all of them."""
    paragraphs, last = [], None
    for filename, line_no, line in sorted(lines, key=lambda r: r[:2]):
        words = re.findall(r"\w+", (line or "").lower())
        if filename != last or not words:
            paragraphs.append([])
        paragraphs[-1] += [(filename, line_no, i + 1, w) for i, w in enumerate(words)]
        last = filename
    bodies = [(key, f" {' '.join(re.findall(r'\w+', (body or '').lower()))} ") for *key, body in verses]
    out = set()
    for words in paragraphs:
        reached = 0
        for i, (filename, line_no, pos, _) in enumerate(words):
            for end in range(len(words), max(reached, i + least - 1), -1):
                text = " ".join(w[3] for w in words[i:end])
                holding = sorted(key for key, body in bodies if f" {text} " in body)
                if holding:
                    out.add((filename, line_no, pos, end - i, text, len(holding), *holding[0]))
                    reached = end
                    break
    return out


@pytest.mark.parametrize("block", [8, 1024])
def test_quotations_equal_a_full_search(spark, monkeypatch, block):
    monkeypatch.setattr(quotations, "BLOCK", block)
    rng = random.Random(block)
    text = lambda n: " ".join(rng.choices(["a", "B", "c,"], k=n))
    verses = [(rng.choice(["abc", "xyz"]), c, v, text(rng.randint(0, 14))) for c in range(1, 9) for v in range(1, 4)]
    verses += [("new", 1, 1, verses[3][3]), ("new", 1, 2, "a a a a a a a a"), ("new", 1, 3, None)]
    lines = [(f, 3 * n, text(rng.randint(0, 9))) for f in ("one", "two") for n in range(25)] + [("two", 100, None), ("two", 101, "a a a a a")]
    got = quotations.quotations(
        spark.createDataFrame(lines, "filename string, line_no long, line string"),
        spark.createDataFrame(verses, "book string, chapter int, verse int, body string"),
        4,
    ).collect()
    want = expected(lines, verses, 4)
    assert len(want) > 20 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_quotations_of_the_novels(spark, sf001):
    found = quotations.novel_quotations(spark, sf001)
    assert found.columns == ["filename", "line_no", "pos", "words", "text", "verses", "book", "chapter", "verse"]
    rows = found.collect()
    assert all(r["words"] == len(r["text"].split(" ")) >= 5 and r["verses"] >= 1 for r in rows)
    assert len({(r["filename"], r["line_no"], r["pos"]) for r in rows}) == len(rows)
    print(len(rows), rows[:3])


def test_a_phrase_that_both_sides_repeat_is_met_once_per_place(spark):
    """40,000 places and 40,000 verses share one phrase; their pairs would be 1.6 billion rows."""
    n = 40_000
    lines = spark.range(2 * n).selectExpr("'one' AS filename", "id AS line_no", "if(id % 2 = 0, 'and it came to pass', '') AS line")
    verses = spark.range(n).selectExpr("'abc' AS book", "1 AS chapter", "int(id) + 1 AS verse", "concat('v', id, ' And it came to pass, w', id) AS body")
    found = quotations.quotations(lines, verses).groupBy("words", "text", "verses", "book", "chapter", "verse").count().collect()
    assert [tuple(r) for r in found] == [(5, "and it came to pass", n, "abc", 1, 1, n)]
