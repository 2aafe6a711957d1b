"""Indexes of keyed tables: tables that find rows by what they hold instead of by their key.

An index is a keyed table itself.  Its key is a value found in a row, such as a
word of its text, followed by the row's own key.  ``entries`` says what a row
is found by.  :func:`refresh` compares the rows that the latest loads touched
before and after these loads; it writes the entries of changed rows and marks
those that no longer hold as gone.  So an overwritten value finds nothing, and
loading the same rows again changes nothing.

Entries carry the write position of the row they come from, and each load of
the table is one load of its index, so both resolve the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from quire.operators import keyed

HOLDS = "_holds"
#: Rows of the table whose entries are sorted by one task.
ROWS_PER_FILE = 100_000
Entries = Callable[[DataFrame], DataFrame]


def create_index(spark: SparkSession, table: str, index: str, found_by: str, entries: Entries) -> None:
    """Define ``index`` on keyed ``table`` unless it exists, and fill it.

    ``entries`` turns rows of the table into rows of the index: ``found_by``,
    the table's key columns, and whatever else an entry tells.  It keeps the
    column ``_version``.
    """
    spec = keyed.key_spec(spark, table)
    if not spark.catalog.tableExists(index):
        schema = entries(_current(spark, table, [])).drop(keyed.VERSION).schema
        version = spark.table(table).schema[keyed.VERSION].dataType.simpleString()
        fields = [StructField(f.name, f.dataType) for f in schema.fields]
        keyed.create_keyed_table(
            spark, index, StructType([*fields, StructField(HOLDS, BooleanType())]), [found_by], spec.key, version
        )
    refresh(spark, table, index, entries)


def _current(spark: SparkSession, table: str, loads: Sequence[int]) -> DataFrame:
    return keyed.table_scan(spark, table, keep_version=True, loads=loads).drop(keyed.ORIGIN)


def refresh(spark: SparkSession, table: str, index: str, entries: Entries) -> None:
    """Bring ``index`` up to date with all loads of ``table``.

    Reads the rows whose keys were written since the last refresh.  If loads
    that the index knows are gone, because the table was emptied or folded, the
    index is built anew.
    """
    stored = {load for load, accepted in keyed.partitions(spark, table) if accepted}
    known = {load for load, _ in keyed.partitions(spark, index)}
    if known - stored:
        keyed.truncate_table(spark, index)
        known = set()
    if not stored - known:
        return
    key = list(keyed.key_spec(spark, table).key)
    after = _current(spark, table, sorted(stored))
    written = spark.table(table).where(F.col(keyed.ACCEPTED) & F.col(keyed.LOAD).isin(sorted(stored - known)))
    if known:
        touched = written.select(*key).distinct()
        after = after.join(touched, key, "left_semi")
        values = [c for c in after.columns if c not in (*key, keyed.VERSION)]
        before = _current(spark, table, sorted(known)).select(*key, F.struct(*values).alias("_before"))
        both = after.join(before, key, "left").where(~F.col("_before").eqNullSafe(F.struct(*values)))
        # The earlier row gets the position of the write that replaced it.
        replaced = both.where(F.col("_before").isNotNull()).select(*key, "_before.*", keyed.VERSION)
        new = entries(both.drop("_before"))
        names = keyed.key_spec(spark, index).key
        gone = entries(replaced.select(*after.columns)).join(new.select(*names), list(names), "left_anti")
        rows = new.withColumn(HOLDS, F.lit(True)).unionByName(gone.withColumn(HOLDS, F.lit(False)))
    else:
        rows = entries(after).withColumn(HOLDS, F.lit(True))
    # One load stands for all that are new; the others get an empty partition, so that the index knows them.
    *others, last = sorted(stored - known)
    files = written.count() // ROWS_PER_FILE
    keyed.upsert(rows, index, F.col(keyed.VERSION), load=last, unique=True, ordered=True, files=files)
    for load in others:
        spark.sql(f"ALTER TABLE {index} ADD IF NOT EXISTS PARTITION ({keyed.LOAD} = {load}, {keyed.ACCEPTED} = true)")


def index_scan(spark: SparkSession, index: str) -> DataFrame:
    """All entries of ``index`` that hold now.  Filters on its key reach the files, which are sorted by it."""
    return keyed.table_scan(spark, index).where(HOLDS).drop(HOLDS)


def rows_found(spark: SparkSession, table: str, found: DataFrame) -> DataFrame:
    """The current rows of ``table`` whose keys are in ``found``; only their keys' writes are compared."""
    key = list(keyed.key_spec(spark, table).key)
    return keyed.table_scan(spark, table).join(found.select(*key).distinct(), key, "left_semi")
