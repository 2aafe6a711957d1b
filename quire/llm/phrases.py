"""Phrases whose words stand together more often than chance, mined through weighted automata.

Counting every phrase of up to three words of a corpus means far more phrases
than words, most of them seen once.  They are kept in transducers: acyclic
automata that read a phrase word by word and give its count.

1. A task collects text, sorts the phrases in it and builds a transducer from
   them, arc by arc in sorted order; states with the same single way on are
   one state.  It is cut into ranges of prefixes.
2. For each range, the transducers of all tasks are united and their weights
   summed.  Phrases below the wanted count end here.
3. A phrase is scored by its weakest cut into two parts.  The counts of the
   parts are found by composing the phrases with the united transducers, which
   are tables by now, so this is a join.

A range is named by a hash of a phrase's first two words.  So a frequent word
that starts a large share of all phrases is spread over all ranges.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.columns import settled
from quire.operators.ordering import top_k_per_group
from quire.sources.readers import read_table

MIN_COUNT = 10
#: A phrase goes if a longer one holds at least this share of its occurrences.
ABSORBED_PERCENT = 50
PER_LANGUAGE = 2000
#: Bytes of text that one transducer is built from, and that one range stands for.
BLOCK = 12_000_000
#: Stands for the end of a piece of text; no UTF-8 text holds this byte.
STOP = b"\xff"
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", STOP * 10)


class Transducer(NamedTuple):
    """Counts of words and of phrases of two and three words.

    Words are numbers into ``words``, which is sorted.  ``singles`` holds the
    counted words.  An arc pair (``firsts``, ``seconds``) leads to a state; its
    arcs are those of ``thirds`` from ``begins[state]`` to ``begins[state + 1]``.
    """

    words: list[bytes]
    singles: np.ndarray
    single_counts: np.ndarray
    firsts: np.ndarray
    seconds: np.ndarray
    pair_counts: np.ndarray
    states: np.ndarray
    begins: np.ndarray
    thirds: np.ndarray
    third_counts: np.ndarray

    def triples(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every phrase of three words: the place of its first two among the pairs, its last word, its count."""
        sizes = np.diff(self.begins.astype(np.int64))[self.states]
        pairs = np.repeat(np.arange(len(self.states)), sizes)
        steps = np.arange(len(pairs)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        arcs = self.begins.astype(np.int64)[self.states][pairs] + steps
        return pairs, self.thirds[arcs].astype(np.int64), self.third_counts[arcs].astype(np.int64)


def build(
    words: list[bytes],
    singles: tuple[np.ndarray, np.ndarray],
    pairs: tuple[np.ndarray, np.ndarray, np.ndarray],
    triples: tuple[np.ndarray, np.ndarray, np.ndarray],
) -> Transducer:
    """The transducer of sorted phrases: words, pairs, and triples as given by :meth:`Transducer.triples`."""
    before, thirds, counts = triples
    sizes = np.bincount(before, minlength=len(pairs[0])).astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    # Every pair has a state of its own, but equal states with one arc are shared.
    alone = np.flatnonzero(sizes == 1)
    arcs = np.stack([thirds[begins[alone]], counts[begins[alone]]], axis=1) if len(alone) else np.zeros((0, 2), np.int64)
    order = np.lexsort((arcs[:, 1], arcs[:, 0]))
    fresh = np.ones(len(alone), bool)
    fresh[1:] = (arcs[order][1:] != arcs[order][:-1]).any(axis=1)
    shared = order[fresh]
    many = np.flatnonzero(sizes != 1)
    states = np.empty(len(sizes), np.int64)
    states[alone[order]] = np.cumsum(fresh) - 1
    states[many] = len(shared) + np.arange(len(many))
    rest = np.repeat(sizes != 1, sizes)
    out_sizes = np.concatenate([np.ones(len(shared), np.int64), sizes[many]])
    arrays = (
        *singles,
        *pairs,
        states,
        np.concatenate([[0], np.cumsum(out_sizes)]),
        np.concatenate([arcs[shared, 0], thirds[rest]]),
        np.concatenate([arcs[shared, 1], counts[rest]]),
    )
    # Numbers are kept in as few bytes as they need.
    return Transducer(words, *(a.astype(np.min_scalar_type(int(a.max()) if len(a) else 0)) for a in arrays))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, their summed counts, and each key's place among them."""
    order = np.argsort(keys, kind="stable")
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[order][1:] != keys[order][:-1]
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(fresh) - 1
    starts = np.flatnonzero(fresh)
    sums = np.add.reduceat(counts[order], starts) if len(keys) else counts
    return keys[order][fresh], sums, places


def unite(transducers: Iterable[Transducer]) -> Transducer:
    """One transducer that gives the sum of the counts that the given ones give."""
    parts = list(transducers)
    words = sorted(set().union(*(t.words for t in parts)))
    index = {w: i for i, w in enumerate(words)}
    new = [np.fromiter(map(index.__getitem__, t.words), np.int64, len(t.words)) for t in parts]
    join = lambda arrays: np.concatenate([np.zeros(0, np.int64), *arrays])
    single, single_counts, _ = _summed(
        join(n[t.singles] for n, t in zip(new, parts)), join(t.single_counts for t in parts)
    )
    keys = join(n[t.firsts] * len(words) + n[t.seconds] for n, t in zip(new, parts))
    pairs, pair_counts, places = _summed(keys, join(t.pair_counts for t in parts))
    begins = np.cumsum([0, *(len(t.firsts) for t in parts)])
    found = [t.triples() for t in parts]
    before = places[join(b + f[0] for b, f in zip(begins, found))]
    keys = before * len(words) + join(n[f[1]] for n, f in zip(new, found))
    triples, counts, _ = _summed(keys, join(f[2] for f in found))
    size = max(len(words), 1)
    return build(
        words, (single, single_counts), (pairs // size, pairs % size, pair_counts), (triples // size, triples % size, counts)
    )


def count_phrases(text: bytes, ranges: int) -> Iterator[tuple[int, Transducer]]:
    """The transducers of a text, by range; pieces of the text end at ``STOP``."""
    found = text.replace(STOP, b" " + STOP + b" ").split()
    words = sorted({*found, STOP})
    index = {w: i for i, w in enumerate(words)}
    ids = np.fromiter(map(index.__getitem__, found), np.int64, len(found))
    stop, size = len(words) - 1, len(words)
    ones = np.ones(len(ids), np.int64)
    inside = ids != stop
    single, single_counts, _ = _summed(ids[inside], ones[inside])
    at = np.flatnonzero(inside[:-1] & inside[1:])
    pairs, pair_counts, places = _summed(ids[at] * size + ids[at + 1], ones[at])
    # A phrase of three words starts where two pairs follow each other.
    longer = np.flatnonzero(np.diff(at) == 1)
    triples, counts, _ = _summed(places[longer] * size + ids[at[longer] + 2], ones[longer])
    before, thirds = triples // size, triples % size

    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, size)
    single_range = hashes[single] % np.uint64(ranges)
    mixed = (hashes[pairs // size] * np.uint64(0x9E3779B1) + hashes[pairs % size]) * np.uint64(0x9E3779B97F4A7C15)
    pair_range = (mixed >> np.uint64(33)) % np.uint64(ranges)
    by_single, by_pair = np.argsort(single_range, kind="stable"), np.argsort(pair_range, kind="stable")
    sizes = np.bincount(before, minlength=len(pairs))
    begins = np.cumsum(sizes) - sizes
    bounds = np.arange(ranges + 1)
    single_cuts = np.searchsorted(single_range[by_single], bounds)
    pair_cuts = np.searchsorted(pair_range[by_pair], bounds)
    used = np.flatnonzero((np.diff(single_cuts) > 0) | (np.diff(pair_cuts) > 0))
    for number in used.tolist():
        some = single[by_single[single_cuts[number] : single_cuts[number + 1]]]
        chosen = by_pair[pair_cuts[number] : pair_cuts[number + 1]]
        here = sizes[chosen]
        positions = np.repeat(np.arange(len(chosen)), here)
        arcs = np.repeat(begins[chosen] - np.cumsum(here) + here, here) + np.arange(len(positions))
        labels = [some, pairs[chosen] // size, pairs[chosen] % size, thirds[arcs]]
        known, local = np.unique(np.concatenate(labels), return_inverse=True)
        some, firsts, seconds, last = np.split(local, np.cumsum([len(x) for x in labels])[:-1])
        weights = single_counts[by_single[single_cuts[number] : single_cuts[number + 1]]]
        yield number, build(
            [words[i] for i in known.tolist()], (some, weights), (firsts, seconds, pair_counts[chosen]), (positions, last, counts[arcs])
        )


def _blocks(text: bytearray) -> Iterator[bytes]:
    """The text, which ends with ``STOP``, in parts of about ``BLOCK`` bytes, cut where a piece ends."""
    start = 0
    while start < len(text):
        end = start + BLOCK
        if end < len(text):
            last = text.rfind(STOP, start, end)
            end = (last if last >= 0 else text.find(STOP, end)) + 1
        yield bytes(text[start:end])
        start = end


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, size, count`` of all phrases of one to three words with at least ``min_count`` occurrences.

    One more row per language and range has no phrase and counts all words.
    """
    text = F.coalesce("text", F.lit(""))
    ranges = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BLOCK

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, bytearray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, collected in waiting.items():
                for block in _blocks(collected):
                    for number, found in count_phrases(block, ranges):
                        yield pa.RecordBatch.from_pydict({"lang": [lang], "range": [number], "counts": [pickle.dumps(tuple(found), 5)]})
            waiting.clear()

        for batch in batches:
            for lang, value in zip(*(c.to_pylist() for c in batch.columns)):
                waiting.setdefault(lang, bytearray()).extend(value.translate(_MARKS).lower() + STOP)
                if sum(map(len, waiting.values())) > BLOCK:
                    yield from flush()
        yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("count", pa.int64())])

        def frequent(lang: str, parts: list[Transducer]) -> pa.RecordBatch:
            all_counts = unite(parts)
            words = all_counts.words
            rows = [(None, 0, int(all_counts.single_counts.sum(dtype=np.int64)))]
            for i in np.flatnonzero(all_counts.single_counts >= min_count).tolist():
                rows.append((words[all_counts.singles[i]], 1, int(all_counts.single_counts[i])))
            pair = lambda i: words[all_counts.firsts[i]] + b" " + words[all_counts.seconds[i]]
            for i in np.flatnonzero(all_counts.pair_counts >= min_count).tolist():
                rows.append((pair(i), 2, int(all_counts.pair_counts[i])))
            before, thirds, counts = all_counts.triples()
            for i in np.flatnonzero(counts >= min_count).tolist():
                rows.append((pair(before[i]) + b" " + words[thirds[i]], 3, int(counts[i])))
            phrases, sizes, totals = zip(*rows)
            texts = [None if p is None else p.decode() for p in phrases]
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(rows), pa.string()), pa.array(texts, pa.string()), pa.array(sizes, pa.int32()), pa.array(totals, pa.int64())],
                schema=layout,
            )

        current, parts = None, []
        for batch in batches:
            for lang, number, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if (lang, number) != current and parts:
                    yield frequent(current[0], parts)
                    parts = []
                current = lang, number
                parts.append(Transducer(*pickle.loads(counts)))
        if parts:
            yield frequent(current[0], parts)

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text.cast("binary").alias("text"))
    parts = rows.mapInArrow(count, "lang string, range bigint, counts binary")
    together = parts.repartition("lang", "range").sortWithinPartitions("lang", "range")
    return together.mapInArrow(merge, "lang string, phrase string, size int, count bigint")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, k: int = PER_LANGUAGE) -> DataFrame:
    """The ``k`` phrases of each language whose words most belong together.

    ``lang, rank, phrase, a, l, r, n, score``: ``a`` occurrences of the
    phrase, ``l`` and ``r`` of the two parts of its weakest cut, ``n`` words in
    all, and a million times ``a * a / (l * r)``, rounded down.  A phrase of
    which a longer one holds half the occurrences is left out.  Words are lower-cased
    (A to Z) and phrases end at punctuation and line ends.  Null languages
    count as ``und``, null texts as empty; repeated rows count each time.
    """
    counts = settled(phrase_counts(docs, min_count), "phrases")
    words = counts.where("size = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    known = counts.where("size > 0").select("lang", "phrase", "count")
    found = counts.where("size > 1").withColumnRenamed("count", "a")
    word = F.split("phrase", " ")
    upto = lambda a, b: F.array_join(F.slice(word, a, b), " ")
    three = F.col("size") == 3
    cuts = F.array_compact(
        F.array(
            F.struct(F.lit(1).alias("k"), upto(1, 1).alias("left"), upto(2, 2).alias("right")),
            F.when(three, F.struct(F.lit(2).alias("k"), upto(1, 2).alias("left"), upto(3, 1).alias("right"))),
        )
    )
    cut = found.select("lang", "phrase", "a", F.inline(cuts))
    cut = cut.join(known.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
    cut = cut.join(known.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    # Exact: the products of counts may be longer than 64 bits.
    score = F.expr("(1000000 * cast(a as decimal(15)) * a) div (cast(l as decimal(18)) * r)").alias("score")
    weakest = cut.select("lang", "phrase", "a", F.struct(score, "k", "l", "r").alias("cut"))
    scored = weakest.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))
    parts = found.where(three).select("lang", "a", F.explode(F.array(upto(1, 2), upto(2, 2))).alias("phrase"))
    longer = parts.groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (100 * F.col("_longer") < ABSORBED_PERCENT * F.col("a"))
    )
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = top_k_per_group(rows, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], k)
    return best.join(words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the whole ``documents`` table."""
    return collocations(read_table(spark, folder, "documents").select("lang", "text"))
