"""Importing delimited text files into a lasting verse table.

Files are imported one after another, in the order of their paths, and later
files win.  A file keeps the place of its first import: importing it again, in
any company, leaves the table as it is.  What each file changed is kept in
``<table>_imports``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.delimited import STATUS_OK
from quire.operators import keyed
from quire.plans.verses import VERSE_KEY, create_verse_table, parsed_lines, write_lines
from quire.sources.readers import text_lines

VERSION_TYPE = "STRUCT<first_import: BIGINT, file: STRING, line_no: BIGINT>"


def import_files(
    spark: SparkSession, paths: str | Sequence[str], space: keyed.Keyspace, table_name: str = "verses"
) -> DataFrame:
    """Import the text files at ``paths`` and return one row per file that has lines.

    ``lines``, ``malformed`` and ``first_malformed`` (a line number, from 1)
    describe the file.  ``added``, ``replaced`` and ``unchanged`` split its
    distinct keys by what its last line for the key did to the table.
    Malformed lines can be read with :func:`quire.plans.verses.malformed_lines`.
    """
    table, log = space.table(table_name), space.table(table_name + "_imports")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {log} (file STRING, first_import BIGINT, lines BIGINT, malformed BIGINT, "
        "first_malformed BIGINT, added BIGINT, replaced BIGINT, unchanged BIGINT, _load BIGINT) "
        "USING parquet PARTITIONED BY (_load)"
    )
    create_verse_table(spark, table, VERSION_TYPE)
    load = keyed.new_load(spark, table)
    lines = text_lines(spark, paths)
    known = spark.table(log).groupBy("file").agg(F.min("first_import").alias("first_import"))
    lines = lines.join(known, "file", "left").withColumn("first_import", F.coalesce("first_import", F.lit(load)))
    # The log goes first: after an interruption the files keep their places.
    spark.sql(
        f"INSERT INTO {log} PARTITION (_load = {load}) SELECT * FROM {{src}}",
        src=file_changes(parsed_lines(lines), keyed.table_scan(spark, table, keep_version=True)),
    )
    write_lines(lines, table, F.struct("first_import", "file", "line_no"), load=load)
    return spark.table(log).where(F.col("_load") == load).drop("_load", "first_import")


def file_changes(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per file of ``parsed`` lines: its counts, and what it changes in the ``stored`` rows.

    A key's writes are first reduced to one per file.  Each is then compared
    with the write before it, which is the stored row or that of an earlier
    file; a write from before the stored row changes nothing.
    """
    ok = F.col("status") == STATUS_OK
    counts = parsed.groupBy("file", "first_import").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~ok).alias("malformed"),
        F.min(F.when(~ok, F.col("line_no"))).alias("first_malformed"),
    )
    position = F.struct("first_import", "file", "line_no")
    last = parsed.where(ok).groupBy(*VERSE_KEY, "file").agg(F.max(F.struct(position.alias("at"), "body")).alias("last"))
    writes = last.select(*VERSE_KEY, "last.at", "last.body", F.lit(True).alias("new")).unionByName(
        stored.select(*VERSE_KEY, F.col(keyed.VERSION).alias("at"), "body", F.lit(False).alias("new"))
    )
    key = Window.partitionBy(*VERSE_KEY)
    in_order = key.orderBy("at", "new")
    compared = writes.select(
        "at",
        "new",
        "body",
        F.lag("at").over(in_order).isNull().alias("first"),
        F.lag("body").over(in_order).alias("before"),
        F.max(F.when(~F.col("new"), F.col("at"))).over(key).alias("stored_at"),
    ).where("new")
    late = F.coalesce(F.col("at") < F.col("stored_at"), F.lit(False))
    added = ~late & F.col("first")
    replaced = ~late & ~F.col("first") & ~F.col("body").eqNullSafe(F.col("before"))
    changes = compared.groupBy(F.col("at.file").alias("file")).agg(
        F.count_if(added).alias("added"),
        F.count_if(replaced).alias("replaced"),
        F.count_if(~added & ~replaced).alias("unchanged"),
    )
    return counts.join(changes, "file", "left").select(
        "file",
        "first_import",
        "lines",
        "malformed",
        "first_malformed",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("added", "replaced", "unchanged")],
    )
