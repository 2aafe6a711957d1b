"""Phrase mining, periodic runs and packing against brute-force versions on small rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from quire.llm import packing, phrases, runs

SCHEMA = "doc_id long, text string, lang string, _part string, slot string, size string"


def text(seed: int, n: int, words: str = "a B c d'e é 日本 f") -> str:
    draw = random.Random(seed)
    ends = [" ", " ", " ", "  ", "\t", ". ", ", ", "\n"]
    return "".join(draw.choice(words.split()) + draw.choice(ends) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: nulls, blanks, a repeated row and id, a very long text, columns with names used inside."""
    rows = [(i, text(i, 40 * i), "en" if i % 3 else None) for i in range(12)]
    rows += [(None, None, "de"), (50, "", "de"), (51, " \n.\t", "fr"), (4, rows[4][1], "en"), (4, "x", "en"), (60, text(9, 20_000), "en")]
    return spark.createDataFrame([(*r, "p", "s", "z") for r in rows], SCHEMA)


def expected_collocations(rows, min_count: int, k: int):
    counts, total = defaultdict(Counter), Counter()
    for value, lang in rows:
        lang = lang or "und"
        value = re.sub("[A-Z]", lambda m: m.group().lower(), value or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", value):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        longer: Counter = Counter()
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        for p, a in frequent.items():
            for part in (p[:2], p[1:]) if len(p) == 3 else ():
                longer[part] = max(longer[part], a)
        scored = []
        for p, a in frequent.items():
            if not longer[p] or 100 * longer[p] < 50 * a:
                cuts = [(10**6 * a * a // (found[p[:i]] * found[p[i:]]), i) for i in range(1, len(p))]
                score, i = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:i]], found[p[i:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:k], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("block", [phrases.BLOCK, 500])
def test_collocations_equal_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK", block)
    rows = [(r["text"], r["lang"]) for r in docs.collect()]
    got = sorted(tuple(r) for r in phrases.collocations(docs, 10, 300).collect())
    assert got == expected_collocations(rows, 10, 300)
    assert {"en", "und"} <= {r[0] for r in got}


def test_transducers_unite_to_the_counts_of_the_whole_text():
    parts = [text(i, 500).encode().translate(phrases._MARKS) + phrases.STOP for i in range(5)]
    whole = next(iter(phrases.count_phrases(b"".join(parts), 1)))[1]
    united = phrases.unite(next(iter(phrases.count_phrases(p, 1)))[1] for p in parts)
    named = lambda t: {
        (t.words[t.firsts[b]], t.words[t.seconds[b]], t.words[last]): n for b, last, n in zip(*(a.tolist() for a in t.triples()))
    }
    assert named(whole) == named(united)
    # Two pairs with the same single way on share a state; the two pairs without a way on have their own.
    small = next(iter(phrases.count_phrases(b"a x z" + phrases.STOP + b"b y z" + phrases.STOP, 1)))[1]
    assert (len(small.firsts), len(small.begins) - 1, len(small.thirds)) == (4, 3, 1)


def test_no_documents_have_no_collocations_runs_or_pieces(docs, spark):
    none = spark.createDataFrame([], SCHEMA)
    assert phrases.collocations(none).collect() == []
    assert runs.run_digests(none).collect() == []
    assert packing.pack(spark.createDataFrame([], "id long, length long"), "length", F.col("id")).collect() == []


def expected_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            first = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            length = at - first + period
            if at > first and length >= max(6, 4 * period):
                found.setdefault((first - period, length), period)
            at += at == first
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    draw = random.Random(7)
    for _ in range(5000):
        letters = "abcde"[: draw.choice([1, 2, 2, 3, 5])]
        words = [draw.choice(letters) for _ in range(draw.randint(0, 80))]
        for _ in range(draw.randint(0, 3)):
            period = [draw.choice(letters) for _ in range(draw.randint(1, 18))]
            at = draw.randint(0, len(words))
            words[at:at] = (period * 7)[: draw.randint(len(period), 6 * len(period))]
        assert runs.find_runs(words) == expected_runs(words)


def test_runs_of_a_very_long_text_of_one_word():
    assert runs.find_runs(["a"] * 300_000) == [(0, 300_000, 1)]


def test_run_digests(spark):
    """Made-up texts: none, no run, and two runs of equal length."""
    rows = [(1, None), (2, "a b c"), (3, "x a a a a a a y b b b b b b"), (3, "x a a a a a a y b b b b b b")]
    got = runs.run_digests(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(got[0]) == (1, 0, None, None, None, None, sha(""), sha(""))
    assert tuple(got[1]) == (2, 0, None, None, None, None, sha(""), sha("a b c"))
    assert got[2] == got[3] and tuple(got[2]) == (3, 2, 1, 6, 1, 6000, sha("1,6,1\n8,6,1\n"), sha("x a y b"))


def test_plan_places_every_piece_once_and_wastes_little():
    draw = random.Random(5)
    for _ in range(40):
        space = draw.choice([10, 64, 100])
        counts = Counter(draw.randint(1, space) for _ in range(draw.randint(1, 400)))
        plan = packing.Plan(counts, space)
        spans, places = [], sorted(plan.places)
        for i, (length, first, sequence, each, offset) in enumerate(places):
            last = places[i + 1][1] if places[i + 1 : i + 2] and places[i + 1][0] == length else counts[length]
            spans += [(sequence + n // each, offset + n % each * length, length) for n in range(last - first)]
        assert Counter(length for _, _, length in spans) == counts
        filled: Counter = Counter()
        for sequence, offset, length in sorted(spans):
            assert offset == filled[sequence]
            filled[sequence] += length
        assert max(filled.values()) <= space and len(filled) == plan.sequences
        assert plan.sequences <= 1.25 * sum(n * c for n, c in counts.items()) / space + 2


def test_pieces_hold_the_tokens_of_whole_texts_without_gaps(docs, spark, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = packing.packed_documents(spark, str(tmp_path)).collect()
    library = tokenizers.Tokenizer.from_str(packing.vocabulary_text())
    want = Counter()
    for row in docs.collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids + [packing.END_ID]
        first = (len(ids) - 1) % packing.SEQUENCE + 1
        cuts = [0, *range(first, len(ids) + 1, packing.SEQUENCE)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[row["doc_id"], i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == want
    filled: Counter = Counter()
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= packing.SEQUENCE


def test_packing_keeps_the_columns_of_its_input(spark):
    rows = spark.createDataFrame([(i, i % 7 + 1, "kept") for i in range(50)], "id long, length long, slot string")
    got = packing.pack(rows, "length", F.col("id"), 10)
    assert got.columns == ["id", "length", "slot", "sequence_id", "offset"]
    assert {r["slot"] for r in got.collect()} == {"kept"}


def test_ids_equal_those_of_the_library():
    vocabulary = packing.vocabulary_text()
    library = tokenizers.Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    draw = random.Random(2)
    texts = ["".join(draw.choice("ab1' \n\t\xa0!?é日 \x1c\x85\u180e") for _ in range(draw.randint(0, 14))) for _ in range(20_000)]
    for value in [*texts, "a <|endoftext|> b", "aB" * 50_000]:
        want = library.encode(value, add_special_tokens=False).ids
        assert packing.packed_ids(value, packing.encoder(vocabulary)) == np.array(want, "<u4").tobytes()
