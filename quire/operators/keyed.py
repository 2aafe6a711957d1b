"""Last-write-wins keyed tables on plain Parquet.

A keyed table behaves like a wide-column store table: its primary key is a
partition key plus optional clustering columns, and writing a row whose key
already exists replaces the old row.  Parquet has no MERGE, so the table is
append-only and reads resolve the latest row per key:

* every write carries ``_version`` (its position among all writes, e.g. that
  of a line in its file) and ``_origin``, the number of the load
  that wrote it (higher loads are later); it lands in partition ``_load``;
* a load is written with ``INSERT OVERWRITE ... PARTITION (_load = n)``, so
  repeating a load replaces its own partition and changes nothing; only the
  latest write per key of a load is stored;
* :func:`table_scan` keeps, per key, the row with the highest
  ``(_version, _origin)``, so old writes that are loaded again don't undo
  later ones.  Spark plans this as ``row_number() = 1`` with a
  partial ``WindowGroupLimit`` before the shuffle, so even a key holding a
  third of all rows ships at most one row per map partition; a table of one
  load already holds one row per key and is read without a shuffle;
* writes with a null key column, and those that the caller refuses, are kept
  apart in partition ``_accepted = false`` of the same load, where
  :func:`rejected_writes` finds them; scans prune that partition away.

Every load adds a partition, so a table fed by many small loads (a stream's
micro-batches) is folded now and then by :func:`compact_loads`: the current
rows of all earlier loads are written, with their ``_origin`` and
``_version``, into one new partition, and the folded partitions are dropped.
It never overwrites data it has not copied, so it is safe to interrupt and to
repeat.

Filters on key columns pass through the window to the Parquet scan; filters on
other columns must be applied after :func:`table_scan`, otherwise overwritten
rows would come back.

The key definition lives in the table's properties, so any session that can see
the catalog can scan the table correctly.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire import storage

VERSION = "_version"
ORIGIN = "_origin"
LOAD = "_load"
ACCEPTED = "_accepted"
BOOKKEEPING = (VERSION, ORIGIN, LOAD, ACCEPTED)
PARTITION_KEY_PROP = "quire.partition_key"
CLUSTERING_PROP = "quire.clustering"
CLUSTERING_ORDER_PROP = "quire.clustering_order"
REJECTED_PROP = "quire.rejected"
# Partitions that earlier foldings left behind before they are folded themselves.
FOLDED_PARTITIONS = 20


@dataclass(frozen=True)
class KeySpec:
    """Primary key of a keyed table: partition key, then clustering columns."""

    partition_key: tuple[str, ...]
    clustering: tuple[str, ...] = ()
    descending: tuple[str, ...] = ()
    # Columns that only refused writes fill, such as the raw text of a malformed line.
    rejected: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        return self.partition_key + self.clustering

    def clustering_order(self) -> list[Column]:
        return [F.col(c).desc() if c in self.descending else F.col(c).asc() for c in self.clustering]


class Keyspace:
    """A catalog database whose tables live below one folder."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> Keyspace:
        """A new keyspace below the session's shared folder, for one job run."""
        return cls(spark, storage.fresh_database(spark, prefix))

    def table(self, name: str) -> str:
        return f"{self.name}.{name}"


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the one with the highest ``order`` values.

    Rows that tie on ``order`` must be identical copies for the result to be
    deterministic; callers pass a write position that identifies a write.
    """
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*key).orderBy(*[c.desc_nulls_last() for c in cols])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def has_null_key(key: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in key:
        cond = cond | F.col(k).isNull()
    return cond


def create_keyed_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_key: Sequence[str],
    clustering: Sequence[str] = (),
    version_type: str = "BIGINT",
    descending: Sequence[str] = (),
    rejected: Sequence[str] = (),
) -> None:
    """Define ``table`` unless it exists; rows already stored survive.

    ``rejected`` names the columns that only refused writes keep; scans leave
    them out.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    props = {
        PARTITION_KEY_PROP: ",".join(partition_key),
        CLUSTERING_PROP: ",".join(clustering),
        CLUSTERING_ORDER_PROP: ",".join(descending),
        REJECTED_PROP: ",".join(rejected),
    }
    prop_sql = ", ".join(f"'{k}'='{v}'" for k, v in props.items())
    # A lookup by key skips the files and row groups whose filter doesn't know the key.
    filters = ", ".join(f"'parquet.bloom.filter.enabled#{c}'='true'" for c in partition_key)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} "
        f"({cols}, {VERSION} {version_type}, {ORIGIN} BIGINT, {LOAD} BIGINT, {ACCEPTED} BOOLEAN) "
        f"USING parquet OPTIONS ({filters}) PARTITIONED BY ({LOAD}, {ACCEPTED}) TBLPROPERTIES ({prop_sql})"
    )


def key_spec(spark: SparkSession, table: str) -> KeySpec:
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}

    def split(v: str | None) -> tuple[str, ...]:
        return tuple(x for x in (v or "").split(",") if x)

    return KeySpec(
        split(props.get(PARTITION_KEY_PROP)),
        split(props.get(CLUSTERING_PROP)),
        split(props.get(CLUSTERING_ORDER_PROP)),
        split(props.get(REJECTED_PROP)),
    )


def value_columns(spark: SparkSession, table: str) -> list[str]:
    return [c for c in spark.table(table).columns if c not in BOOKKEEPING]


def partitions(spark: SparkSession, table: str) -> list[tuple[int, bool]]:
    """``(load, accepted)`` of every stored partition of ``table``."""
    out = []
    for r in spark.sql(f"SHOW PARTITIONS {table}").collect():
        parts = dict(p.split("=", 1) for p in r[0].split("/"))
        out.append((int(parts[LOAD]), parts[ACCEPTED] == "true"))
    return out


def next_load(spark: SparkSession, table: str) -> int:
    """One more than the highest load number stored in ``table``."""
    return max((load for load, _ in partitions(spark, table)), default=0) + 1


def new_load(spark: SparkSession, table: str) -> int:
    """A load number above all stored ones that another writer won't take at the same time.

    It is the time in microseconds, so two loads that start together still get
    partitions of their own.
    """
    return max(next_load(spark, table), time.time_ns() // 1000)


def upsert(
    df: DataFrame,
    table: str,
    version: Column,
    load: int | None = None,
    allow_null_keys: bool = False,
    unique: bool = False,
    accept: Column | None = None,
    ordered: bool = False,
    files: int = 1,
) -> int:
    """Write ``df`` into keyed ``table`` as one load and return its number.

    ``version`` orders the writes within the load; among writes to one key the
    highest wins, and only that one is stored, so a table holds at most one
    row per key per load.  Pass ``unique=True`` when ``df`` has one row per
    key already (a streaming aggregate's output, say) to skip that step.
    Writes with a null key column go to the table's quarantine instead, unless
    ``allow_null_keys`` (a counter table, where null is a group of its own), and
    so do writes for which ``accept`` isn't true;
    quarantined writes are kept once per position.  With ``ordered``, files cover
    ranges of the key, for tables that many lookups read; a caller that knows of many rows asks
    for at least ``files`` ranges, so that a task sorts its own in memory.  Passing the number of an earlier load
    replaces that load, which makes a replayed load harmless.
    """
    spark = df.sparkSession
    spec = key_spec(spark, table)
    if load is None:
        load = new_load(spark, table)
    cols = value_columns(spark, table)
    accepted = F.lit(True) if allow_null_keys else ~has_null_key(spec.key)
    if accept is not None:
        accepted = accepted & F.coalesce(accept, F.lit(False))
    staged = df.select(
        *[F.when(~accepted, F.col(c)).alias(c) if c in spec.rejected else F.col(c) for c in cols],
        version.alias(VERSION),
        F.lit(int(load)).cast("bigint").alias(ORIGIN),
        accepted.alias(ACCEPTED),
    )
    if not unique:
        # A quarantined write is told apart by its position, so a replay of it
        # counts once; accepted writes keep their latest per key, limited
        # before the shuffle as in table_scan.
        staged = staged.withColumn("_rid", F.when(~F.col(ACCEPTED), F.col(VERSION)))
        staged = latest_per_key(staged, [*spec.key, "_rid"], [VERSION]).drop("_rid")
    if ordered:
        usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
        staged = staged.repartitionByRange(*([files] if files > usual else []), *spec.key)
    if ordered or not unique:
        # Sorted rows give narrow row groups; after the deduplication they are nearly in this order.
        staged = staged.sortWithinPartitions(ACCEPTED, *spec.key)
    # The static load number replaces that whole load, the dynamic _accepted
    # value routes each write.
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({LOAD} = {int(load)}, {ACCEPTED}) SELECT * FROM {{src}}",
        src=staged,
    )
    spark.catalog.refreshTable(table)
    return load


def rejected_writes(spark: SparkSession, table: str) -> DataFrame:
    """Writes that ``table`` refused, each once however often it was loaded."""
    spark.catalog.refreshTable(table)
    rows = spark.table(table).where(~F.col(ACCEPTED)).drop(ACCEPTED)
    loads = [load for load, accepted in partitions(spark, table) if not accepted]
    return (latest_per_key(rows, [VERSION], [ORIGIN]) if len(loads) > 1 else rows).drop(ORIGIN)


def table_scan(
    spark: SparkSession, table: str, keep_version: bool = False, loads: Sequence[int] | None = None
) -> DataFrame:
    """Current rows of keyed ``table``: the latest write per primary key.

    The loads stored when the scan is built are listed first and only those
    are read, so a load written meanwhile never shows up half-way.  A load
    holds one row per key, so a table of a single load is read without any
    deduplication; otherwise the latest row per key wins.  With
    ``keep_version`` the rows keep ``_version`` and ``_origin``; with
    ``loads`` only loads of these numbers count.
    """
    spark.catalog.refreshTable(table)
    spec = key_spec(spark, table)
    loads = sorted(n for n, accepted in partitions(spark, table) if accepted and (loads is None or n in loads))
    rows = spark.table(table).where(F.col(ACCEPTED) & F.col(LOAD).isin(loads)).drop(ACCEPTED, LOAD, *spec.rejected)
    # The write with the highest position wins, and of equal positions the one
    # of the latest load; so replaying old writes under a new number changes nothing.
    current = latest_per_key(rows, spec.key, [VERSION, ORIGIN]) if len(loads) > 1 else rows
    return current if keep_version else current.drop(VERSION, ORIGIN)


def partition_scan(spark: SparkSession, table: str, partition: dict[str, object]) -> DataFrame:
    """Current rows of one partition of ``table``, with the clustering order.

    Returns the rows and leaves ordering to the caller (see
    :func:`quire.operators.ordering.with_position`), because a Parquet table
    keeps no order across files.
    """
    spec = key_spec(spark, table)
    missing = set(spec.partition_key) - set(partition)
    if missing:
        raise ValueError(f"partition_scan needs values for {sorted(missing)}")
    cond = F.lit(True)
    for k, v in partition.items():
        cond = cond & (F.col(k) == F.lit(v))
    return table_scan(spark, table).where(cond)


def truncate_table(spark: SparkSession, table: str) -> None:
    """Remove every row of ``table`` and keep its definition."""
    spark.sql(f"TRUNCATE TABLE {table}")
    for load, accepted in partitions(spark, table):  # they stay behind, empty
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({LOAD} = {load}, {ACCEPTED} = {str(accepted).lower()})")
    spark.catalog.refreshTable(table)


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def compact(spark: SparkSession, table: str, new_table: str) -> str:
    """Copy the current rows of ``table`` into ``new_table``.

    Overwritten writes are left behind, which reclaims their space.  Each kept
    row keeps its ``_version`` and ``_origin``, so loads written later to the
    new table (numbered after the source's loads) still order after it.  The
    source table is not modified.
    """
    spec = key_spec(spark, table)
    source = spark.table(table).schema
    schema = StructType([f for f in source.fields if f.name not in (*BOOKKEEPING, *spec.rejected)])
    version_type = source[VERSION].dataType.simpleString()
    create_keyed_table(
        spark, new_table, schema, spec.partition_key, spec.clustering, version_type, spec.descending
    )
    load = max(next_load(spark, table) - 1, 1)
    current = table_scan(spark, table, keep_version=True)
    spark.sql(
        f"INSERT OVERWRITE TABLE {new_table} PARTITION ({LOAD} = {load}, {ACCEPTED} = true) SELECT * FROM {{src}}",
        src=current,
    )
    spark.catalog.refreshTable(new_table)
    return new_table


def compact_loads(spark: SparkSession, table: str, before: int) -> int | None:
    """Fold the accepted rows of all loads numbered below ``before``.

    Their current rows are checkpointed (which also lets the table be written
    while they are read), stored in a new partition with an unused negative
    number, and only then are the folded partitions dropped.  An interruption
    leaves either extra partitions whose rows are superseded or an incomplete
    new partition whose sources still exist; both read correctly, and running
    the compaction again finishes the job.  Returns the new partition's number,
    or ``None`` when fewer than two partitions qualified.  Partitions folded
    before are left alone until there are ``FOLDED_PARTITIONS`` of them, so the
    cost follows the recent loads and the number of partitions stays bounded.
    """
    stored = partitions(spark, table)
    folded = [load for load, accepted in stored if accepted and 0 < load < before]
    earlier = [load for load, accepted in stored if accepted and load < 0]
    if len(earlier) >= FOLDED_PARTITIONS:
        folded += earlier
    if len(folded) < 2:
        return None
    spec = key_spec(spark, table)
    target = min(min(load for load, _ in stored), 0) - 1
    storage.ensure_checkpoint_dir(spark)
    rows = spark.table(table).where(F.col(ACCEPTED) & F.col(LOAD).isin(folded)).drop(LOAD, ACCEPTED)
    current = latest_per_key(rows, spec.key, [VERSION, ORIGIN]).checkpoint(eager=True)
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({LOAD} = {target}, {ACCEPTED} = true) SELECT * FROM {{src}}",
        src=current,
    )
    for load in folded:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({LOAD} = {load}, {ACCEPTED} = true)")
    spark.catalog.refreshTable(table)
    return target
