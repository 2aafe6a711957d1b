"""Labelled rows to learn from, and the fold that is kept for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most documents a classifier learns from, and the longest text among them.
#: Both bound the driver's memory; scoring has no such limits.
SAMPLE_DOCS = 4000
SAMPLE_CHARS = 60_000


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, max_docs: int = SAMPLE_DOCS, max_chars: int = SAMPLE_CHARS
) -> list[tuple[str, int]]:
    """``(text, label)`` of at most ``max_docs`` labelled documents outside the test fold.

    The documents are drawn by a hash of their id, so the sample is the same
    on every run and independent of file order.  Null texts and labels are
    left out.
    """
    drawn = (
        labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    texts = docs.where(F.length("text") <= max_chars).select("doc_id", "text")
    rows = texts.join(F.broadcast(drawn), "doc_id").orderBy("doc_id", "text").limit(max_docs).collect()
    return [(r["text"], int(r["_label"])) for r in rows]
