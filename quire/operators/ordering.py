"""Ordered output: global positions, top-k and per-group top-k.

``with_position`` numbers every row of an ordered result without pulling it
into one partition: rows are range-partitioned and sorted, the sorted result
is checkpointed to the shared folder (which fixes the partition boundaries),
each partition's row count becomes an offset (one row per partition, a bounded
broadcast), and each row's position is its partition offset plus its index
inside the partition.

``top_k`` keeps a limit that is the feature itself (a top-k report) and plans
as ``TakeOrderedAndProject``: each task keeps k rows, only k rows move.

``top_k_per_group`` uses ``row_number() <= k``, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle, so a hot group ships at most k
rows per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire import storage


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "pos") -> DataFrame:
    """All rows of ``df`` with a 1-based ``name`` column following ``order``.

    ``order`` must be a total order over the rows (or ties must be identical
    rows), otherwise positions among ties are arbitrary.
    """
    spark = df.sparkSession
    storage.ensure_checkpoint_dir(spark)
    part, row = "_pos_part", "_pos_row"
    sorted_rows = (
        df.orderBy(*_cols(order))
        .withColumn(part, F.spark_partition_id())
        .withColumn(row, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over a few thousand rows at most.
    offsets = sizes.select(
        part, (F.sum("_n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))).alias("_start")
    ).fillna(0, ["_start"])
    local_index = F.col(row) - F.shiftleft(F.col(part).cast("long"), 33)
    return (
        sorted_rows.join(F.broadcast(offsets), part)
        .withColumn(name, F.col("_start") + local_index + 1)
        .drop(part, row, "_start")
    )


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "pos") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1 in column ``name``."""
    cols = _cols(order)
    head = df.orderBy(*cols).limit(k)
    # At most k rows reach this window.
    return head.withColumn(name, F.row_number().over(Window.orderBy(*cols)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked from 1."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
