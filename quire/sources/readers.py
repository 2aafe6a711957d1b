"""Readers that turn stored inputs into DataFrames.

Jobs take the folder that holds their input tables as an argument; a table
``name`` is read from ``<folder>/<name>.parquet``.  Column pruning and filter
pushdown reach the Parquet scan because nothing here materializes the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire import storage


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def text_lines(spark: SparkSession, paths: str | Sequence[str], file_col: str = "file") -> DataFrame:
    """One row per line of the given text files: ``file, line_no, line``.

    ``file`` is the file's path and ``line_no`` the line's number in it, from
    1.  A line ends at LF, CR or CRLF; a byte order mark that opens a file is
    left out.  The text is read once, by as many tasks as it has splits, into
    a columnar copy in the shared folder.  A line's number is its place in its
    split plus the lines of the file's earlier splits, so the only data joined
    to the lines is one row per split.
    """
    block, row = "_block", "_row"
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias(file_col),
        F.col("_metadata.file_block_start").alias(block),
        F.monotonically_increasing_id().alias(row),
        F.col("value").alias("line"),
    )
    copy = storage.fresh_folder(spark, "lines")
    raw.write.parquet(copy)
    stored = spark.read.schema(raw.schema).parquet(copy)
    splits = stored.groupBy(file_col, block).agg(F.count(F.lit(1)).alias("_n"), F.min(row).alias("_first"))
    earlier = Window.partitionBy(file_col).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(file_col, block, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"))
    # Broadcast, so that the lines stay where they are.
    return stored.join(F.broadcast(starts), [file_col, block]).select(
        file_col, (F.col("_start") + F.col(row) + 1).alias("line_no"), "line"
    )


def delimited_file(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType | str, sep: str = "\t", header: bool = False
) -> DataFrame:
    """Rows of headerless delimited text files (a code-to-name list, say).

    Values are kept exactly as written: no trimming, no quote handling beyond
    the CSV reader's defaults, trailing spaces preserved.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )


def collection(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """A DataFrame from literal rows, for small parameters such as a few inserts."""
    return spark.createDataFrame(list(rows), schema)
