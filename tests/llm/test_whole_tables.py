"""The corpus jobs over whole table files, checked against plain Python: digests, sizes, the test fold, and the pipeline."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from quire.llm import html, licenses, mixing, pieces, quality, rules, shards, simhash, sketches, toxicity
from tests.llm.test_operators import LONG, SCHEMA, sentence

LANGS = ("en", "de", None)


# Made-up documents: a third holds invented insults, a quarter symbol junk; some are copies, empty, null or very long.
def made_text(i: int) -> str | None:
    if i in (600, 601, 602):
        return (None, "", LONG)[i - 600]
    words = sentence(i - i % 50 if i % 50 == 7 else i, 60).split()
    if i % 3 == 0:
        words[i % 50 : i % 50 + 2] = ["grobbled", "vexnit"]
    if i % 4 == 0:
        words = [w + "$$$" for w in words]
    return " ".join(words) + ("\nApache License" if i % 5 == 0 else "")


TEXTS = {i: made_text(i) for i in range(603)} | {700: sentence(1001, 80), 701: sentence(1001, 80), 702: sentence(1001, 80) + " indeed"}


def held_out(i: int) -> bool:
    return zlib.crc32(str(i).encode()) % 3 == 1


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    rows = [(i, t, LANGS[i % 3], f"src{i % 4}", len(t or "")) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 != 0), int(i % 3 == 0)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(1, "u1", f"<html><body><nav><a href=x>Home</a></nav><article><p>{sentence(3, 60)}</p></article></body></html>"), (2, "u2", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return str(path)


def rows_of(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_page_has_a_text(spark, folder):
    got = {r["page_id"]: (r["url"], r["text"], r["n_chars"]) for r in html.page_texts(spark, folder).collect()}
    assert got == {1: ("u1", sentence(3, 60), len(sentence(3, 60))), 2: ("u2", "", 0)}


def test_token_digests_equal_the_library(spark, folder):
    library = pieces.codec(pieces.model_bytes()).library
    got = rows_of(pieces.token_digests(spark, folder))
    assert got.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        ids = library.encode(text or "", add_eos=True)
        assert tuple(got[i])[:4] == (i, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))


def test_every_document_has_a_fingerprint(spark, folder):
    got = rows_of(sketches.document_fingerprints(spark, folder))
    assert got.keys() == TEXTS.keys() and got[700]["fingerprint"] == got[701]["fingerprint"]


@pytest.mark.parametrize(
    "job,label,threshold", [(quality.quality_scores, "quality", 0.5), (toxicity.toxicity_scores, "toxic", 0.7)], ids=["quality", "toxicity"]
)
def test_labels_of_the_test_fold_change_no_score(spark, folder, tmp_path, job, label, threshold):
    got = rows_of(job(spark, folder))
    assert got.keys() == TEXTS.keys()
    assert all(r["held_out"] == held_out(i) and r["predicted"] == int(r["score"] >= threshold) for i, r in got.items())
    truth = {i: int(i % 4 != 0) if label == "quality" else int(i % 3 == 0) for i in range(600) if held_out(i)}
    assert sum(got[i]["predicted"] == y for i, y in truth.items()) >= 0.95 * len(truth)
    # The same tables with the labels of the test fold turned around.
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    turned = [(i, int(i % 4 != 0) ^ held_out(i), int(i % 3 == 0) ^ held_out(i)) for i in range(600)]
    spark.createDataFrame(turned, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {i: r["score"] for i, r in rows_of(job(spark, str(tmp_path))).items()} == {i: r["score"] for i, r in got.items()}


@pytest.mark.parametrize("bundles", [shards.BUNDLES, 64])
def test_shards_are_even_and_keep_equal_texts_together(spark, folder, monkeypatch, bundles):
    """With 64 bundles most groups are too small to be scheduled alone."""
    monkeypatch.setattr(shards, "BUNDLES", bundles)
    got = rows_of(shards.document_shards(spark, folder))
    slots, loads, places = defaultdict(list), defaultdict(int), defaultdict(set)
    for i, text in TEXTS.items():
        data = (text or "").encode()
        assert (got[i]["size"], got[i]["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        slots[got[i]["shard"]].append(got[i]["slot"])
        loads[got[i]["shard"]] += len(data) + 1
        places[data].add(got[i]["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
    # The very long text fills a shard of its own; the others share the rest evenly.
    rest = [n for s, n in loads.items() if s != got[602]["shard"]]
    assert len(rest) == shards.SHARDS - 1 and max(rest) - min(rest) <= sum(rest) / bundles * 2 + 500


def test_copies_share_a_component(spark, folder):
    got = rows_of(simhash.simhash_groups(spark, folder))
    assert got.keys() == TEXTS.keys()
    assert got[700]["component_id"] == got[701]["component_id"] and got[600]["component_id"] == got[601]["component_id"]


def test_a_mixture_repeats_no_document_more_than_allowed(spark, folder):
    rows = mixing.source_mixture(spark, folder, epochs=2.0).collect()
    uses = defaultdict(list)
    for r in rows:
        uses[r["doc_id"]].append(r["epoch"])
    assert uses and all(len(set(e)) == len(e) <= 2 for e in uses.values())


def test_rule_measures_and_license_places_of_every_document(spark, folder):
    measured, scanned = rows_of(rules.quality_rules(spark, folder)), rows_of(licenses.license_scan(spark, folder))
    assert measured.keys() == scanned.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert tuple(measured[i])[1:4] == (len(words), sum(map(len, words)), symbols)
        assert not (measured[i]["base_failed"] and measured[i]["kept"])
        terms = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [n for n in range(len(terms)) if terms[n : n + 2] == ["apache", "license"]]
        assert tuple(scanned[i])[1:5] == (len(terms), len(places), min(places, default=None), max(places, default=None))


def test_the_pipeline_keeps_clean_documents_once(spark, folder):
    library = pieces.codec(pieces.model_bytes()).library
    got = rows_of(corpus_pipeline.run(spark, folder))
    assert not any(i % 3 == 0 or i % 4 == 0 for i in got if i < 600)
    assert len(got.keys() & {700, 701, 702}) <= 1 and len(got) > 200
    assert all(r["ids"] == library.encode(TEXTS[i] or "", add_eos=True) for i, r in got.items())
