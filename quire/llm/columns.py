"""Small helpers for column expressions and for small tables that many rows are joined with."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.storage import fresh_folder

#: Words are runs of anything but ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside the lambda of an array function, an expression would be computed
    again for every element; here ``body`` gets a bound variable instead.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def settled(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Spark then knows its true size, and by that chooses between a broadcast
    and a shuffle wherever it is joined.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
