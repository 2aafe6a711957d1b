"""Joins of keyed datasets in which a few keys may hold most of the rows.

In a plain join all rows of a key meet in one task.  :func:`join_by_key` finds
the keys that hold more than a fair share of a side's rows and deals their
rows out over many tasks; the other side's rows of these keys go to each of
them.  All other keys are joined as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks over which a hot key is spread, and the share of all rows (one in so many) that makes it hot.
SPREAD = 64


def hot_keys(df: DataFrame, key: Sequence[str], spread: int = SPREAD) -> DataFrame:
    """Keys that hold more than one in ``spread`` rows; there are fewer than ``spread`` of them."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    limit = (counts.agg(F.sum("_n")).first()[0] or 0) / spread
    return counts.where(F.col("_n") > limit).select(*key)


def join_by_key(left: DataFrame, right: DataFrame, key: Sequence[str], spread: int = SPREAD) -> DataFrame:
    """Inner join on equal ``key`` columns, with hot keys of ``left`` spread over ``spread`` tasks.

    Pass the side with the hotter keys as ``left``.  Null keys match nothing.
    Apart from the key, the sides must have different column names.
    """
    key = list(key)
    filled = F.lit(True)
    for k in key:
        filled = filled & F.col(k).isNotNull()
    left, right = left.where(filled), right.where(filled)
    # Fewer than ``spread`` rows, so sending them to every task is safe.
    hot = F.broadcast(hot_keys(left, key, spread).withColumn("_hot", F.lit(True)))
    part = F.when(F.col("_hot"), F.monotonically_increasing_id() % spread).otherwise(0)
    parts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    dealt = left.join(hot, key, "left").withColumn("_part", part.cast("int")).drop("_hot")
    copied = right.join(hot, key, "left").withColumn("_part", F.explode(parts)).drop("_hot")
    return dealt.join(copied, [*key, "_part"]).drop("_part")
