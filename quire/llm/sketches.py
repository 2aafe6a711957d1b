"""Document fingerprints: the smallest hashes of a text's word shingles.

A bottom-k sketch keeps the ``SIZE`` smallest distinct 64-bit hashes of all
five-word shingles.  Sketches of parts merge into the sketch of the whole, and
two sketches estimate resemblance, containment and the number of distinct
shingles.  Texts of fewer words than a shingle are one shingle.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.readers import read_table

SHINGLE = 5
SIZE = 128
#: Bytes of a text that are hashed at once.
BLOCK = 1 << 20
#: Ranges of documents per shuffle partition when each document meets its successor.
RANGES = 4
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TOP = 2.0**64


def _powers(base: np.uint64) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(2 * BLOCK, base)]).cumprod(dtype=np.uint64)


class _Tables:
    """Powers of the hash base and of its inverse, computed once per process."""

    up: np.ndarray | None = None
    down: np.ndarray | None = None

    @classmethod
    def get(cls) -> tuple[np.ndarray, np.ndarray]:
        if cls.up is None:
            cls.up, cls.down = _powers(_BASE), _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)))
        return cls.up, cls.down


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the whole hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hash of every word of at most ``2 * BLOCK`` bytes, words being split at ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], (data > 32) | ((data < 9) | (data > 13)) & (data != 32), [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = turns[::2], turns[1::2]
    up, down = _Tables.get()
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * up[: len(data)], dtype=np.uint64)])
    return _mix((sums[ends] - sums[starts]) * down[starts])


def sketch(text: bytes | None, size: int = SIZE, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted smallest distinct shingle hashes of a UTF-8 text; none for a text without words."""
    text, best, last, at = text or b"", np.zeros(0, np.uint64), np.zeros(0, np.uint64), 0
    while at < len(text):
        end = at + BLOCK
        if end < len(text):
            # A block ends at white space, unless a single word is longer than a block.
            space = max(text.rfind(s, at, end) for s in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"))
            end = space if space > at else end
        words = np.concatenate([last, word_hashes(text[at:end])])
        at, n = end, len(words) - shingle + 1
        if n > 0:
            found = np.zeros(n, np.uint64)
            for i in range(shingle):
                found = found * _BASE + words[i : i + n]
            best = np.unique(np.concatenate([best, _mix(found)]))[:size]
        last = words[max(0, n) :]
    if not len(best) and len(last):
        found = np.full(1, len(last), np.uint64)
        for word in last:
            found = found * _BASE + word
        best = _mix(found)
    return best


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """Sketch of two parts together, shingles across their border aside."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of common shingles among all of both texts; exact while both have at most ``size``.

    Two texts without words resemble each other fully.
    """
    union = np.union1d(a, b)
    if len(a) == size or len(b) == size:
        union = union[:size]
    both = len(np.intersect1d(np.intersect1d(a, b, True), union, True))
    return both / len(union) if len(union) else 1.0


def distinct(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < size else (size - 1) / (float(a[-1]) / _TOP)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second has too; 1 for a text without words."""
    if not len(a):
        return 1.0
    r = resemblance(a, b, size)
    return min(1.0, r / (1 + r) * (distinct(a, size) + distinct(b, size)) / distinct(a, size))


def to_text(a: np.ndarray) -> str:
    """A sketch as Base64 text."""
    return base64.b64encode(a.astype(">u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), ">u8").astype(np.uint64)


def fingerprint(text: Column) -> Column:
    """Sketch of a text as Base64; null counts as empty."""

    def make(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([to_text(sketch(t.as_py())) for t in batch], pa.string())

    return F.arrow_udf(make, "string")(text.cast("binary"))


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of another text."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


_COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, n_shingles double, edited_contains double"
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with its successor, the next row of the same range.

    Rows are ``range, borrowed, doc_id, text``; the last document of a range
    is followed by a borrowed one, which belongs to the next range.
    """
    waiting = None
    for batch in batches:
        out: list[list] = [[] for _ in range(9)]
        for part, borrowed, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            if borrowed and (waiting is None or waiting[0] != part):
                continue
            here = (part, doc_id, text, sketch(text.encode()))
            if waiting is not None and waiting[0] == part:
                _, old_id, old, marks = waiting
                new = edited(old, text)
                new_marks = sketch(new.encode())
                row = (
                    old_id,
                    len(old),
                    hashlib.sha256(new.encode()).hexdigest(),
                    to_text(marks),
                    to_text(new_marks),
                    resemblance(marks, new_marks),
                    resemblance(marks, here[3]),
                    distinct(marks),
                    containment(marks, new_marks),
                )
                for column, value in zip(out, row):
                    column.append(value)
            waiting = None if borrowed else here
        kinds = [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 4
        names = [c.split()[0] for c in _COMPARED.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], names=names)


def with_successors(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how much they resemble each other.

    A document's successor is the next one by descending ``doc_id``, and the
    first one for the last; its text's beginning replaces the last third.
    Documents are dealt out in ranges of ids, and the first document of each
    range is sent to the range before it too, so one shuffle brings every
    document together with its successor.  Null texts count as empty; a null
    ``doc_id`` comes after all others.
    """
    spark = docs.sparkSession
    n = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = F.lit(-(2**63))
    ids = docs.select("doc_id", F.coalesce("doc_id", lowest).alias("key")).repartitionByRange(n, "key").withColumn("range", F.spark_partition_id())
    # One row per range, whatever the table's size.
    bounds = ids.groupBy("range").agg(F.min("key").alias("low"), F.max("doc_id").alias("head")).orderBy("low").collect()
    cuts = np.array([r["low"] for r in bounds[1:]], np.int64)

    def deal(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            keys = np.searchsorted(cuts, batch.fill_null(-(2**63)).to_numpy(zero_copy_only=False), "right")
            yield pa.array(keys, pa.int64())

    part = F.arrow_udf(deal, "long")(F.col("doc_id"))
    # The first document of a range also ends the range above it, and the very first one the lowest range.
    above = {r["head"]: (i + 1) % len(bounds) for i, r in enumerate(bounds)}

    def borrow(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([above.get(i) for i in batch.to_pylist()], pa.int64())

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part.alias("range"))
    lent = F.arrow_udf(borrow, "long")(F.col("doc_id"))
    targets = F.array_compact(
        F.array(
            F.struct(F.col("range"), F.lit(False).alias("borrowed")),
            F.when(F.col("lent").isNotNull(), F.struct(F.col("lent").alias("range"), F.lit(True).alias("borrowed"))),
        )
    )
    dealt = (
        rows.withColumn("lent", lent)
        .select(F.explode(targets).alias("to"), "doc_id", "text")
        .select("to.range", "to.borrowed", "doc_id", "text")
    )
    order = [F.col("range"), F.col("borrowed"), F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    return dealt.repartition("range").sortWithinPartitions(*order).mapInArrow(_compare, _COMPARED)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table, each compared with an edited text and the next document."""
    return with_successors(read_table(spark, folder, "documents"))
