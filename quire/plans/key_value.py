"""Full refreshes of a key/value table from the book code list.

Two refresh styles exist: :func:`reload` empties the table and keeps its
definition (``TRUNCATE``), :func:`drop_reload` drops the table and defines it
anew.  Both write every code as ``key`` and its name, trailing spaces kept,
as ``value``; running either twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quire.operators import keyed
from quire.sources.readers import read_table

KV_SCHEMA = StructType([StructField("key", StringType()), StructField("value", StringType())])


def code_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_codes").select(F.col("code").alias("key"), F.col("name").alias("value"))


def truncate_reload(rows: DataFrame, space: keyed.Keyspace, name: str = "key_value") -> str:
    """Create the table if absent, empty it, then insert ``rows``."""
    spark = rows.sparkSession
    table = space.table(name)
    keyed.create_keyed_table(spark, table, KV_SCHEMA, ["key"])
    keyed.truncate_table(spark, table)
    keyed.upsert(rows, table, F.lit(0).cast("bigint"), load=1)
    return table


def drop_reload(rows: DataFrame, space: keyed.Keyspace, name: str = "key_value") -> str:
    """Drop the table if it exists, define it with ``key`` as primary key, load."""
    spark = rows.sparkSession
    table = space.table(name)
    keyed.drop_table(spark, table)
    keyed.create_keyed_table(spark, table, KV_SCHEMA, ["key"])
    keyed.upsert(rows, table, F.lit(0).cast("bigint"), load=1)
    return table


def key_value_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the key/value table by truncation, twice, and scan it."""
    space = keyed.Keyspace.fresh(spark, "kv")
    rows = code_pairs(spark, folder)
    truncate_reload(rows, space)
    return keyed.table_scan(spark, truncate_reload(rows, space))


def key_value_drop_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the key/value table by drop and create, twice, and scan it."""
    space = keyed.Keyspace.fresh(spark, "kv")
    rows = code_pairs(spark, folder)
    drop_reload(rows, space)
    return keyed.table_scan(spark, drop_reload(rows, space))


# Expected table after either refresh, as DuckDB SQL.
CODE_PAIRS_SQL = "SELECT code AS key, name AS value FROM book_codes"
