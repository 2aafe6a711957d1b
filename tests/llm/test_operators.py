"""Corpus operators on small rows, odd ones included, against plain reimplementations."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest
import xxhash

from quire.llm import html, licenses, mixing, pieces, quality, rules, shards, simhash, sketches, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the cat sat on a mat with some other quiet animals near this old river bank today".split()


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


# Made-up rows: nulls, empty and blank texts, copies, near copies, a repeated row, a very long text.
LONG = sentence(1, 30_000)
ROWS = [
    (1, sentence(2, 90), "en", "src0"),
    (2, sentence(2, 90), "en", "src0"),
    (3, sentence(2, 90) + " indeed", "en", "src1"),
    (4, None, "en", "src1"),
    (5, "", None, None),
    (6, " \n\t ", "de", "src2"),
    (7, LONG, "en", "src0"),
    (8, "one two", "fr", "src3"),
    (9, "Released under the MIT License.\nApache License, and the GENERAL public license", "en", "src1"),
    (10, "same line here\nsame line here\n\nÄé 日本 ｱ$$ #x " * 4, "es", "src2"),
    (11, sentence(5, 40), "en", "src0"),
    (11, sentence(5, 40), "en", "src0"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def test_main_text_leaves_out_everything_around_the_article():
    prose = "It is the first time that this has been said in the town, and not by the mayor."
    page = f"""<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Home</a></nav>
        <header>Site</header><div class="cookie notice">We use cookies</div><article><h1>Top&amp;tail</h1>
        <p>{prose}<p>Yes.<br>No.</p><div class="comments"><p>{prose}</p></div><form>Name</form></article>
        <aside>{prose}</aside><footer>&copy; x</footer>"""
    assert html.main_text(page) == f"Top&tail\n\n{prose}\n\nYes. No."
    assert [html.main_text(x) for x in (None, "", "<p>", "<!-- a", "plain")] == ["", "", "", "", "plain"]


def test_open_blocks_take_the_label_of_the_nearest_decided_block():
    prose = "It is the first time that this has been said in the town, and not by the mayor."
    menu = "<p><a href=a>one</a> <a href=b>two</a></p>"
    assert html.main_text(f"<body><p>{prose}</p><p>Near.</p>{menu}{menu}<p>Far.</p>{menu}") == f"{prose}\n\nNear."


def test_captions_belong_to_the_article():
    prose = "It is the first time that this has been said in the town, and not by the mayor."
    figure = "<figure><img src=x><figcaption>The old bridge</figcaption></figure>"
    assert html.main_text(f"<article><p>{prose}</p>{figure}</article>") == f"{prose}\n\nThe old bridge"


def test_tags_without_end_tags_hide_no_article():
    prose = "It is the first time that this has been said in the town, and not by the mayor."
    article = f"<article><p>{prose}</p></article>"
    assert html.main_text(f"<html><head><title>x</title><style>p {{}}</style><body>{article}") == prose
    for tag in ("<button>", "<svg/>", "<noscript>", "<object data=x>"):
        assert html.main_text(f"<body>{tag}{article}") == prose
    assert html.main_text(f"<body>{article}<script>let a = 1 < 2") == prose
    assert html.main_text(f"<body><svg/>{article}<SVG a='>'><text>{prose}</text></SVG >") == prose


def test_names_do_not_leave_out_the_article():
    prose = "It is the first time that this has been said in the town, and not by the mayor."
    for around in ("content-sidebar-wrap", "has-sidebar", "sidebar"):
        for tag in ("article", "main"):
            assert html.main_text(f'<div class="{around}"><{tag}><p>{prose}</p></{tag}></div>') == prose
    assert html.main_text(f'<div class="has-sidebar"><p>{prose}</p></div>') == prose
    for name in ("post category-social", "social"):
        assert html.main_text(f'<main><article class="{name}"><p>{prose}</p></article></main>') == prose
        assert html.main_text(f'<article>Next: it is</article><article class="{name}"><p>{prose}</p></article>').endswith(prose)


def test_named_sections_beside_the_article_are_left_out():
    prose = "It is the first time that this has been said in the town, and not by the mayor."
    reply = f"<article><p>{prose} {prose}</p></article>"
    for name in ("comments-area", "comment-list", "related-posts", "x comments"):
        assert html.main_text(f'<main><article><p>{prose}</p></article><div class="{name}">{reply}</div></main>') == prose
    for name in ("cookie-notice", "site-footer", "widget", "social-links"):
        assert html.main_text(f'<p>{prose}</p><div id="{name}"><p>{prose}</p></div>') == prose


def test_an_article_in_a_form_and_its_links_stay():
    prose = "It is the first time that this has been said in the town, and not by the mayor."
    assert html.main_text(f'<form id="page"><div><p>{prose}</p><p>Yes.</p></div></form>') == f"{prose}\n\nYes."
    links = '<p><a href="x">The whole report of the town council</a></p><h2>Next</h2><p><a href="y">What the mayor said then</a></p>'
    want = f"{prose}\n\nThe whole report of the town council\n\nNext\n\nWhat the mayor said then"
    assert html.main_text(f"<form><article><p>{prose}</p>{links}</article></form>") == want
    tags = "<ul><li><a>Town</a></li><li><a>Mayor</a></li><li><a>News</a></li></ul>"
    assert html.main_text(f"<article><p>{prose}</p>{tags}</article>") == prose
    asked = "<form><label>Name</label><p>Please tell us about the time that you have been in the town, and why.</p></form>"
    assert html.main_text(f"<p>{prose}</p><p>{prose}</p>{asked}") == f"{prose}\n\n{prose}"


@pytest.mark.parametrize("tags", ['<a title="x>y</a>', "<p a='", "</section><div>", "<a b=\"'>", "<main>", "<svg>", "<form><p>a", "<!"])
def test_broken_pages_take_linear_time(tags):
    prose = "It is the first time that this has been said in the town, and not by the mayor."
    started = time.monotonic()
    found = html.main_text(tags * (5_000_000 // len(tags)) + f"><article>{prose}</article>")
    assert found.endswith(prose) and time.monotonic() - started < 60


def test_tokens_equal_the_library():
    codec = pieces.codec(pieces.model_bytes())
    draw = random.Random(3)
    parts = [*" \n\t▁abthe.,!?&$é日🙂\x00", "  ", "    ", "ing", "tion", " the", "</s>", "<0x0A>", "é"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(3000)]
    texts += ["", None, *(gap + x for n in range(70) for x in ("", "a", "日\t") for gap in (" " * n,)), "a" * 3000, "日本" * 1000, LONG]
    for text in texts:
        ids = codec.library.encode(text or "", add_eos=True)
        assert codec.encode(text).tolist() == ids
        assert codec.decode(codec.encode(text)) == codec.library.decode(ids)


def test_tokens_of_a_table(docs, empty):
    model = pieces.model_bytes()
    rows = pieces.tokenize(docs, model).withColumn("back", pieces.decoded(pieces.F.col("ids"), model)).collect()
    assert all(r["back"] == (r["text"] or "") and r["ids"][-1] == 2 for r in rows)
    assert pieces.tokenize(empty, model).count() == 0


def test_sketches_estimate_and_merge():
    a, b = sentence(8, 3000), sentence(8, 2000) + " " + sentence(9, 1000)
    grams = lambda t: {tuple(x) for x in zip(*(t.split()[i:] for i in range(5)))}
    x, y = sketches.sketch(a.encode()), sketches.sketch(b.encode())
    assert abs(sketches.resemblance(x, y) - len(grams(a) & grams(b)) / len(grams(a) | grams(b))) < 0.15
    assert abs(sketches.containment(x, y) - len(grams(a) & grams(b)) / len(grams(a))) < 0.2
    assert abs(sketches.distinct(x) / len(grams(a)) - 1) < 0.3
    words = a.split()
    halves = [sketches.sketch(" ".join(w).encode()) for w in (words[:1504], words[1500:])]
    assert (sketches.merge(*halves) == x).all()
    assert (sketches.from_text(sketches.to_text(x)) == x).all()
    none = sketches.sketch(None)
    assert sketches.resemblance(none, none) == 1.0 and sketches.resemblance(none, x) == 0.0


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    whole = sketches.sketch(LONG.encode())
    monkeypatch.setattr(sketches, "BLOCK", 1000)
    assert (sketches.sketch(LONG.encode()) == whole).all()


def test_every_document_meets_its_successor(docs, empty):
    unique = docs.dropDuplicates(["doc_id"])
    texts = sorted(((r["doc_id"], r["text"] or "") for r in unique.collect()), reverse=True)
    got = {r["doc_id"]: r for r in sketches.with_successors(unique).collect()}
    assert len(got) == len(texts)
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        new = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), hashlib.sha256(new.encode()).hexdigest())
    assert got[1]["fingerprint"] == got[2]["fingerprint"] and got[2]["near_next"] == 1.0
    assert sketches.with_successors(docs).count() == docs.count()
    assert sketches.with_successors(empty).count() == 0


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, empty):
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_simhash(t) for i, t, *_ in ROWS}
    root = {i: i for i in prints}
    for _ in root:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))
    assert simhash.near_duplicates(empty).count() == 0 and simhash.keep_one(empty).count() == 0


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (sentence(i, 60) for i in range(20, 24))
    rows = [(None, a), (None, a), (None, b), (5, b), (7, c), (7, d), (8, d), (None, None), (9, "")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(None, a), (5, b), (7, c), (7, d), (9, "")} and len(kept) == 5


def test_crowded_signatures_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 20)
    draw = np.random.default_rng(4)
    prints = {0x0F0F12345678FFFF ^ sum(1 << int(b) for b in set(draw.integers(0, 64, draw.integers(0, 7)))) for _ in range(700)}
    values = np.array(sorted(prints), np.uint64)
    root = np.arange(len(values))
    for _ in range(20):
        for i in range(len(values)):
            near = np.bitwise_count(values ^ values[i]) <= 3
            root[near] = root[near].min()
    want = {frozenset(values[root == r].view(np.int64).tolist()) for r in set(root.tolist())}
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = collections.defaultdict(set)
    for r in simhash.components(simhash.fingerprint_links(df)).collect():
        found[r["root"]].add(r["node"])
    assert {frozenset(g) for g in found.values()} == {g for g in want if len(g) > 1}


# Invented labelled texts: every third document holds made-up insults, every fourth is symbol junk.
def labelled(kind: str) -> list[tuple[str, int]]:
    out = []
    for i in range(400):
        words = sentence(i, 60).split()
        if kind == "toxic" and i % 3 == 0:
            words[i % 50 : i % 50 + 2] = [f"grobble{'drs'[i % 3]}", "vexnit"]
        if kind == "junk" and i % 4 == 0:
            words = [w + "$$$" for w in words]
        out.append((" ".join(words), int((i % 3 == 0) if kind == "toxic" else (i % 4 != 0))))
    return out


def test_toxic_spans_are_found():
    rows = labelled("toxic")
    tagger = toxicity.fit(rows[:300])
    assert all((tagger.tag(t)[0] >= toxicity.THRESHOLD) == bool(y) for t, y in rows[300:])
    text = "a mat, you vexnit! The cat sat on a mat"
    assert [text[s["start"] : s["end"]] for s in tagger.tag(text)[1]] == ["vexnit"]
    assert tagger.tag(None) == tagger.tag("") == (0.0, [])
    assert toxicity.fit([]).tag("vexnit") == (0.0, [])


def test_chain_marginals_equal_a_sum_over_all_taggings():
    tagger = toxicity.Tagger({"bad": 4.0}, -1.0, (0.2, -0.7, -0.3, 0.4))
    words = "x bad x x bad bad x".split()
    move, weight = tagger.move, np.zeros(len(words))
    for states in itertools.product((0, 1), repeat=len(words)):
        p = 1.0
        for before, now, word in zip((0, *states), states, words):
            p *= move[before, now] * (np.exp(tagger.bias + tagger.weights.get(word, 0.0)) if now else 1.0)
        weight += p * np.array(states)
        tagger.total = getattr(tagger, "total", 0.0) + p
    chances = tagger.marginals([1, 2, 0, 1], [3.0, 3.0, 3.0])
    assert np.allclose(chances, (weight / tagger.total)[[1, 4, 5]])


def test_quality_is_learned():
    rows = labelled("junk")
    model = quality.fit(rows[:300])
    assert ((model.score([t for t, _ in rows[300:]]) >= 0.5) == [y == 1 for _, y in rows[300:]]).all()
    assert ((0 <= (s := model.score([None, "", LONG]))) & (s <= 1)).all()
    assert quality.fit([]).score(["x"]) == [0.5]


def test_classifiers_without_labels_keep_all(docs, empty, labels):
    assert toxicity.drop_toxic(docs, toxicity.learn(docs, labels)).count() == docs.count()
    assert quality.keep_good(docs, quality.learn(docs, labels)).count() == docs.count()
    assert toxicity.drop_toxic(empty, toxicity.learn(empty, labels)).count() == 0


def test_schedule_gives_the_largest_first_to_the_least_loaded():
    assert schedule_loads({"a": 7, "b": 6, "c": 5, "d": 4, "e": 3}, 2) == [11, 14]


def schedule_loads(sizes: dict[str, int], n: int) -> list[int]:
    loads = [0] * n
    for item, shard in shards.schedule(sizes, n).items():
        loads[shard] += sizes[item]
    return sorted(loads)


def test_shards_keep_groups_whole(spark):
    rows = [(i, f"g{i % 97 if i % 3 else 0}", i % 11 + 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, grp string, size long")
    out = shards.number(shards.assign(df, "grp", "size", 4), "shard", shards.F.col("id"), 5).collect()
    assert len({(r["grp"], r["shard"]) for r in out}) == len({g for _, g, _ in rows})
    for shard in range(4):
        slots = sorted(r["slot"] for r in out if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert shards.assign(df.limit(0), "grp", "size", 4).count() == 0


def test_mixing_shares_shortages_among_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "z", 1000)], "top string, leaf_name string, tokens long")
    got = mixing.budgets(leaves, ["top", "leaf_name"], {"top": {"a": 1.0, "b": 1.0}}, 0.5, 1.0).collect()
    assert sorted(round(r["budget"]) for r in got) == [100, 425, 525]


def test_mixing_repeats_and_cuts_leaves(docs, empty):
    sizes = mixing.measured(docs)
    plan = mixing.plan(sizes, mixing.LEVELS, mixing.WEIGHTS, 1.0, 3.0, 1)
    used = mixing.select(sizes, plan, {n: sizes[n] for n in mixing.LEVELS}, 1).collect()
    copies = collections.Counter(r["doc"]["doc_id"] for r in used)
    assert copies[3] == 3 and copies[8] == 3 and copies[7] <= 1
    kept = mixing.rebalance(docs)
    assert kept.columns == docs.columns and kept.where("source != 'src0'").count() == 6
    assert mixing.rebalance(empty).count() == 0


def test_rule_measures(docs):
    for r in rules.measures(docs.dropDuplicates(["doc_id"])).collect():
        text = dict((i, t) for i, t, *_ in ROWS)[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want


def test_binomial_tail_is_exact(spark):
    from math import comb

    rows = [(k, n) for n in (10, 500, 3000) for k in (0, 1, 4) if k <= n * 0.01 or k == 0]
    df = spark.createDataFrame(rows, "k long, n long")
    for r in df.withColumn("p", rules.binomial_tail(rules.F.col("k"), rules.F.col("n"), 0.01)).collect():
        want = sum(comb(r["n"], i) * 0.01**i * 0.99 ** (r["n"] - i) for i in range(r["k"] + 1))
        assert abs(r["p"] - want) < 1e-8


def test_cutoffs_need_enough_good_documents(spark):
    fields = "stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long"
    good = [("many", 100, 500, 1, 0, 0, 10)] * 3000 + [("few", 100, 500, 1, 0, 0, 10)] * 50
    limits = rules.cutoffs(spark.createDataFrame(good, fields))
    assert [r["stratum"] for r in limits.collect()] == ["many"]
    tried = spark.createDataFrame([("many", 100, 500, 90, 0, 0, 10), ("few", 100, 500, 90, 0, 0, 10), (None, 100, 500, 0, 0, 0, 0)], fields)
    assert {r["stratum"]: r["kept"] for r in rules.judged(tried, limits).collect()} == {"many": False, "few": True, None: True}


def test_license_phrases_and_notices(docs, empty):
    got = {r["doc_id"]: r for r in licenses.scan(docs).collect()}
    r = got[9]
    assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (12, 3, 3, 9)
    assert (r["base_labels"], r["labels"]) == ("apache,gpl,mit", "apache,gpl,mit")
    assert got[4]["labels"] == "" and got[4]["first_word"] is None and licenses.scan(empty).count() == 0


def test_notices_without_a_phrase_are_joined_exactly(spark):
    draw = random.Random(6)
    notice = licenses.TEMPLATES["bsd"][0].split()
    texts = [" ".join(draw.sample(notice, draw.randint(8, len(notice))) + WORDS[:3]) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    need = 0.8 * len(set(notice))
    want = {i for i, t in enumerate(texts) if len(set(t.split()) & set(notice)) >= need}
    assert {r["doc_id"] for r in licenses.scan(df).collect() if "bsd" in r["labels"]} == want


def test_notices_are_found_across_lines_but_not_in_scattered_words(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided"
    far = " ".join(f"{w} {sentence(7, 30)}" for w in "released under the mit terms of license".split())
    texts = [bsd, f"{sentence(3, 50)} {bsd} {sentence(4, 50)}", far, "Licensed under a Creative\nCommons Attribution 4.0 License"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.scan(df).collect()}
    assert got == {0: ("bsd", 1.0), 1: ("bsd", 1.0), 2: ("", 0.0), 3: ("cc", 1.0)}


def test_notices_of_other_licenses_get_no_label(spark):
    named = {
        "Released under the Apache License": "apache",
        "Released under the BSD License": "",
        "Released under the MIT terms": "mit",
        "Licensed under the Example License, Version 2.0": "",
        "This work is licensed under the GNU Free Documentation License, version 1.3": "",
        "This work is licensed under the GNU Public License, version 3": "gpl",
        "This Source Code Form is subject to the terms of the Eclipse Public License": "",
        "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license to use, reproduce, display, distribute, execute, and transmit it": "",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software": "mit",
        "Wir fahren mit dem Zug. License released under the": "",
    }
    df = spark.createDataFrame(list(enumerate(named)), "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in licenses.scan(df).collect()} == dict(enumerate(named.values()))


def test_extra_columns_do_not_clash(docs, labels):
    names = ["score", "ids", "range", "shard", "tokens", "whole", "leaf", "_epoch", "fingerprint", "component_id", "labels", "_id", "_text_hash", "row"]
    wide = docs.select("*", *(simhash.F.lit(1).alias(n) for n in names))
    assert mixing.rebalance(wide).columns == wide.columns
    assert simhash.keep_one(wide).columns == wide.columns
    assert toxicity.drop_toxic(wide, toxicity.Tagger()).columns == wide.columns
    for scan in (licenses.scan, simhash.near_duplicates, sketches.with_successors):
        assert scan(wide).count() == docs.count()
