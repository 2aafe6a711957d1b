"""The starter job over a column of integers.

Each value is tripled twice (times 9), each result ``m`` expands to ``m, 2m,
3m``, duplicates are removed, and every step is summed.  Sums are taken as
DECIMAL(38,0), so they are exact without overflow; an empty input gives zero
counts and null sums.  Everything is one scan and one aggregate: the distinct
step is a ``sum(DISTINCT ...)`` in the same aggregate, which Spark plans as a
partial aggregate per value before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.readers import read_table

EXACT = "decimal(38,0)"


def map_values(x: Column, factor: int = 3, times: int = 2) -> Column:
    """``x`` multiplied by ``factor``, ``times`` times over."""
    for _ in range(times):
        x = x * F.lit(factor)
    return x


def expand(m: Column) -> Column:
    """Array ``[m, 2m, 3m]``: one input gives three outputs, duplicates kept."""
    return F.array(m, m * 2, m * 3)


def starter_steps(values: DataFrame, column: str) -> DataFrame:
    """One row of counts and exact sums for each step of the starter job."""
    v = F.col(column).cast(EXACT)
    staged = values.where(F.col(column).isNotNull()).select(
        v.alias("x"), F.posexplode(expand(map_values(v))).alias("i", "flat")
    )
    first = F.col("i") == 0
    return staged.agg(
        F.count_if(first).alias("input_rows"),
        F.sum(F.when(first, F.col("x"))).cast(EXACT).alias("input_sum"),
        F.sum(F.when(first, F.col("flat"))).cast(EXACT).alias("mapped_sum"),
        F.count(F.lit(1)).alias("flat_rows"),
        F.sum("flat").cast(EXACT).alias("flat_sum"),
        F.count_distinct("flat").alias("distinct_rows"),
        F.sum_distinct("flat").cast(EXACT).alias("distinct_sum"),
    )


def starter_transforms(spark: SparkSession, folder: str) -> DataFrame:
    """The starter job over the non-null person ids of the person writes."""
    return starter_steps(read_table(spark, folder, "person_writes"), "id")


# Expected result of the starter job as DuckDB SQL.
STARTER_STEPS_SQL = """
WITH ids AS (SELECT CAST(id AS HUGEINT) AS x FROM person_writes WHERE id IS NOT NULL),
flat AS (SELECT x * 9 * k AS v FROM ids, (VALUES (1), (2), (3)) t(k))
SELECT (SELECT count(*) FROM ids) AS input_rows,
       (SELECT CAST(sum(x) AS DECIMAL(38,0)) FROM ids) AS input_sum,
       (SELECT CAST(sum(x * 9) AS DECIMAL(38,0)) FROM ids) AS mapped_sum,
       (SELECT count(*) FROM flat) AS flat_rows,
       (SELECT CAST(sum(v) AS DECIMAL(38,0)) FROM flat) AS flat_sum,
       (SELECT count(DISTINCT v) FROM flat) AS distinct_rows,
       (SELECT CAST(sum(DISTINCT v) AS DECIMAL(38,0)) FROM flat) AS distinct_sum"""
