"""Balanced shards by longest-processing-time scheduling.

Groups of rows that must stay together are sorted by size, and each goes to
the shard with the least load so far, which a heap keeps at hand.

A corpus has more groups than one process should see.  Only groups above a
small share of the whole are scheduled one by one; there can't be more of them
than that share allows.  All others are bundled by a hash of their key, and a
bundle is scheduled like a group.  So the schedule has a bounded length, every
group stays whole, and loads differ by about one bundle.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.columns import settled
from quire.sources.readers import read_table
from quire.storage import ensure_checkpoint_dir

SHARDS = 8
#: Bundles of small groups, and the most groups that are scheduled one by one.
BUNDLES = 16_384


def schedule(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """Shard of each item: the largest first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    out = {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        out[item] = shard
    return out


def assign(rows: DataFrame, group: str, size: str, shards: int = SHARDS) -> DataFrame:
    """``rows`` with their ``shard``, sizes near equal and every group in one shard.

    ``group`` is a text column.  A group larger than a fair share gets a shard
    that holds little else.
    """
    groups = rows.groupBy(group).agg(F.sum(size).alias("total"))
    whole = groups.agg(F.sum("total")).first()[0] or 0
    large = groups.where(F.col("total") * BUNDLES > whole)
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64(group), F.lit(BUNDLES)))
    # At most BUNDLES large groups and BUNDLES bundles come back.
    items = groups.select(F.when(F.col("total") * BUNDLES > whole, F.col(group)).otherwise(bundle).alias("item"), "total")
    sizes = {r["item"]: r["total"] for r in items.groupBy("item").agg(F.sum("total").alias("total")).collect()}
    spark = rows.sparkSession
    placed = spark.createDataFrame(sorted(schedule(sizes, shards).items()) or [("", 0)], "item string, shard int")
    alone = placed.join(F.broadcast(large.select(F.col(group).alias("item"))), "item")
    alone = F.broadcast(alone.select(F.col("item").alias(group), F.col("shard").alias("_alone")))
    return (
        rows.join(alone, group, "left")
        .withColumn("item", bundle)
        .join(F.broadcast(placed), "item", "left")
        .withColumn("shard", F.coalesce("_alone", "shard"))
        .drop("item", "_alone")
    )


def number(rows: DataFrame, shard: str, key: Column, parts: int) -> DataFrame:
    """``rows`` with ``slot``, which counts the rows of each shard from 0 without gaps.

    Rows are numbered within parts of a shard, and each part starts where the
    one before it ends, so no shard is gathered in one task.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard, "_part").count().withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    starts = settled(starts.drop("count"), "shards")
    within = Window.partitionBy(shard, "_part").orderBy(key)
    numbered = rows.withColumn("_row", F.row_number().over(within))
    return (
        numbered.join(starts, [shard, "_part"])
        .withColumn("slot", (F.col("_start") + F.col("_row") - 1).cast("long"))
        .drop("_part", "_start", "_row")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """All documents in shards of near-equal bytes, equal texts together.

    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.  A null text
    counts as empty.  ``grown_shard`` is always null: sizes decide, so another
    number of shards is another schedule.
    """
    ensure_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("group"),
    )
    rows = assign(rows.checkpoint(), "group", "size", shards)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return number(rows, "shard", F.col("doc_id"), parts).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
