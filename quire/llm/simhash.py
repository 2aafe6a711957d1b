"""Near-duplicate groups by SimHash, with links found through one-wildcard signatures.

A fingerprint has 64 bits, and two texts are linked if at most three of them
differ.  Of two 32-bit halves, one then differs in at most one bit.  So every
fingerprint is indexed under 64 signatures, each a half with one bit deleted:
linked fingerprints share one, an equality join brings them together, and the
whole distance is verified there.

Equal fingerprints are one row from the start.  A signature shared by many
fingerprints is not compared pair by pair beyond ``BUCKET`` rows: its rows are
indexed once more, under the other half's quarters with one bit deleted, which
loses no link either and leaves groups that can't exceed 2**18 rows.  Within a
group only a spanning tree of each cluster leaves the task, never all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.readers import read_table
from quire.storage import ensure_checkpoint_dir

SHINGLE = 3
DISTANCE = 3
SEED = 42
#: Rows of one signature that are compared directly.
BUCKET = 1500
#: Words hashed at once, which bounds the memory a long text takes.
BLOCK = 100_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint_of(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    A text of fewer words than a shingle is one shingle, and a text without
    words has fingerprint 0.
    """
    text = (text or b"").lower()
    words = iter(text.split()) if len(text) < 8 * BLOCK else (m.group() for m in _WORD.finditer(text))
    ones, n, last = np.zeros(64, np.int64), 0, []
    while block := list(islice(words, BLOCK)):
        block = last + block
        last = block[max(0, len(block) - shingle + 1) :]
        joined = map(b" ".join, zip(*(block[i:] for i in range(shingle))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in joined), np.uint64)
        if not len(hashes):
            continue
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(hashes)
    if not n and last:
        return xxhash.xxh64_intdigest(b" ".join(last), SEED)
    return sum(1 << i for i in np.flatnonzero(2 * ones > n).tolist())


def _fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        found = np.array([fingerprint_of(t.as_py()) for t in batch], np.uint64)
        yield pa.array(found.view(np.int64))


def fingerprint(text: Column) -> Column:
    """64-bit SimHash of a text as a signed long; null counts as empty."""
    return F.arrow_udf(_fingerprints, "long")(text.cast("binary"))


def hex_digits(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _spanning(a: np.ndarray, b: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """``labels`` after joining the clusters of each pair: every cluster carries its smallest position."""
    while True:
        left, right = labels[a], labels[b]
        if (left == right).all():
            return labels
        low = np.minimum(left, right)
        np.minimum.at(labels, left, low)
        np.minimum.at(labels, right, low)
        labels = labels[labels]
        while not (labels == labels[labels]).all():
            labels = labels[labels]


def tree_links(group: np.ndarray, bit: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each group, the fingerprints at distance ``DISTANCE`` or less.

    The rows are sorted by group.  A pair is taken under the signature whose
    deleted bit differs, or under bit 0 of a half that is equal, so that it is
    not found again under every other signature it shares.
    """
    labels, far = np.arange(len(prints)), 1
    while far < len(prints):
        same = np.flatnonzero(group[far:] == group[:-far])
        if not len(same):
            break
        apart = prints[same] ^ prints[same + far]
        deleted = bit[same].astype(np.uint64)
        half = (apart >> (deleted & np.uint64(32))) & np.uint64(0xFFFFFFFF)
        here = ((apart >> deleted) & np.uint64(1) == 1) | ((half == 0) & (deleted % np.uint64(32) == 0))
        near = same[here & (np.bitwise_count(apart) <= DISTANCE)]
        if len(near):
            labels = _spanning(near, near + far, labels)
        far += 1
    # Each cluster becomes a tree with eight branches a node, so that no fingerprint gathers all links.
    order = np.argsort(labels, kind="stable")
    first = np.searchsorted(labels[order], labels[order])
    place = np.arange(len(order)) - first
    child = place > 0
    return prints[order[child]], prints[order[(first + (place - 1) // 8)[child]]]


def _link_groups(limit: int | None):
    """Reader of ``signature, part, bit, fingerprint`` rows sorted by signature and part.

    It returns links as ``(a, b, null, null)``, and the rows of any group of
    more than ``limit`` as ``(fingerprint, null, signature, bit)``.
    """

    def rows(a, b=None, signature=None, bit=None) -> pa.RecordBatch:
        gap = pa.nulls(len(a), pa.int64())
        ints = [gap if x is None else pa.array(np.asarray(x).astype(np.int64)) for x in (a, b, signature, bit)]
        return pa.RecordBatch.from_arrays(ints, names=["a", "b", "signature", "bit"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, passing = np.zeros((4, 0), np.int64), None
        for batch in _with_end(batches):
            if batch is not None:
                kept = np.hstack([kept, np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], np.int64)])
            if not kept.shape[1]:
                continue
            turn = np.flatnonzero((np.diff(kept[0]) != 0) | (np.diff(kept[1]) != 0)) + 1
            edges = np.concatenate([[0], turn, [kept.shape[1]]])
            # The last group may go on in the next batch, unless it is too large already.
            done = len(edges) - 1 if batch is None else len(edges) - 2
            group = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            size = np.diff(edges)
            large = np.zeros(len(size), bool) if limit is None else size > limit
            if passing is not None and tuple(kept[:2, 0]) == passing:
                large[0] = True
            if large[-1]:
                done, passing = len(size), tuple(kept[:2, -1])
            out = large[group] & (group < done)
            if out.any():
                yield rows(kept[3][out], None, kept[0][out], kept[2][out])
            ready = ~large[group] & (group < done) & (size[group] > 1)
            if ready.any():
                a, b = tree_links(group[ready], kept[2][ready], kept[3][ready].view(np.uint64))
                yield rows(a.view(np.int64), b.view(np.int64))
            kept = kept[:, group >= done]

    return link


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values at distance 3 or less.

    Not every close pair is a row, but the links connect exactly the groups
    that all close pairs would.
    """
    ensure_checkpoint_dir(prints.sparkSession)
    layout = "a long, b long, signature long, bit long"
    half = "shiftrightunsigned(fingerprint, bit & 32) & 4294967295L"
    variants = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).selectExpr(
        f"shiftleft(cast(bit as long), 32) | (({half}) & ~shiftleft(1L, bit & 31)) as signature",
        "0L as part", "cast(bit as long) as bit", "fingerprint",
    )
    found = _grouped(variants).mapInArrow(_link_groups(BUCKET), layout).checkpoint()
    # The other half of a crowded signature's rows, cut into quarters of 16 bits.
    other = "shiftrightunsigned(fingerprint, (32 - (bit & 32)) + (wild & 16)) & 65535L"
    crowded = (
        found.where("b is null")
        .select(F.col("a").alias("fingerprint"), "signature", "bit", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("wild"))
        .selectExpr(
            "signature",
            f"shiftleft(cast(wild as long), 16) | (({other}) & ~shiftleft(1L, wild & 15)) as part",
            "bit", "fingerprint",
        )
    )
    rest = _grouped(crowded).mapInArrow(_link_groups(None), layout)
    return found.where("b is not null").select("a", "b").union(rest.select("a", "b")).distinct()


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.repartition("signature", "part").sortWithinPartitions("signature", "part")


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: the smallest node it is connected with.

    Each step takes the smallest root among the neighbours, then the root's
    own root, and writes its result to the shared checkpoint folder.  The steps
    end when no root changes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    roots = roots.select("node", F.least("node", "low").alias("root")).checkpoint()
    while True:
        near = both.join(roots, both.b == roots.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("low"))
        step = roots.join(near, "node").select("node", F.least("root", "low").alias("up"), F.col("root").alias("before"))
        above = roots.select(F.col("node").alias("up"), F.col("root").alias("top"))
        new = step.join(above, "up").select("node", F.least("up", "top").alias("root"), "before").checkpoint()
        roots = new.select("node", "root")
        if new.where("root != before").isEmpty():
            return roots


def _rooted(unique: DataFrame) -> DataFrame:
    """Distinct fingerprints with their columns and ``root``, a fingerprint that stands for the group."""
    roots = components(fingerprint_links(unique)).withColumnRenamed("node", "fingerprint")
    return unique.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest id that chains of links reach.  Null and
    empty texts have fingerprint 0 and are linked like any other; a group
    whose ids are all null has a null ``component_id``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")).checkpoint()
    unique = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    rooted = _rooted(unique)
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(lowest, "root").select("fingerprint", "component_id").checkpoint()
    return prints.join(groups, "fingerprint").select(
        "doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with its columns unchanged.

    Ids only order the documents of a group, those without an id last: groups
    stay apart if they share an id or hold documents without one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Rows with the same key have the same text, and so the same group.
    key = {"_id": F.coalesce("doc_id", F.lit(-(2**63))), "_text_hash": F.xxhash64("text")}
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), *(column.alias(name) for name, column in key.items()))
    prints = docs.select(order.alias("first"), fingerprint(F.col("text")).alias("fingerprint"))
    unique = prints.groupBy("fingerprint").agg(F.min("first").alias("first")).checkpoint()
    first = _rooted(unique).groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    rows = docs.select(F.struct("*").alias("row"), *(column.alias(name) for name, column in key.items()))
    return rows.join(first, list(key), "left_semi").dropDuplicates(list(key)).select("row.*")
