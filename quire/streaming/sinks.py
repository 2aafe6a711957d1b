"""Idempotent stream sinks into keyed tables.

``foreachBatch`` hands each micro-batch to :func:`quire.operators.keyed.upsert`
with the batch id as load number.  A load replaces its own partition, so a
micro-batch replayed after a failure rewrites the same rows instead of adding
them, and a later batch's row for a key replaces an earlier one.  Together
with the query's checkpoint this gives exactly-once results in the table.

Running totals are Spark's own aggregates in update mode: each micro-batch
writes the new totals of the groups it changed.  Their state has no watermark,
so a row counts however late it comes, and lies in RocksDB, so it may outgrow
an executor's memory.

A table and its checkpoint belong together: batch ids restart at 0 with a new
checkpoint, so :func:`start_table` drops the table when its stream has none yet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quire import storage
from quire.operators import keyed


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Micro-batches between two foldings of a sink table's partitions.
COMPACT_EVERY = 100


def start_table(
    space: keyed.Keyspace, name: str, schema: StructType, checkpoint: str, pk: list[str], ck: list[str] | None = None, **kw
) -> str:
    """The result table of a stream; rows of earlier runs stay as long as the stream's checkpoint does."""
    table = space.table(name)
    if not storage.exists(space.spark, checkpoint):
        keyed.drop_table(space.spark, table)
    keyed.create_keyed_table(space.spark, table, schema, pk, ck or [], **kw)
    return table


def upsert_batches(
    table: str,
    version: F.Column | None = None,
    allow_null_keys: bool = False,
    compact_every: int | None = COMPACT_EVERY,
    unique: bool = False,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function upserting each micro-batch into ``table``.

    Every ``compact_every`` batches the partitions of earlier batches are
    folded into one (:func:`quire.operators.keyed.compact_loads`), so the
    table does not grow a partition per batch forever.  Only batches already
    committed are folded; a replay of the current batch rewrites just its own
    partition.
    """
    ordering = version if version is not None else F.lit(0).cast("bigint")

    def write(batch: DataFrame, batch_id: int) -> None:
        load = batch_id + 1
        keyed.upsert(batch, table, ordering, load=load, allow_null_keys=allow_null_keys, unique=unique)
        if compact_every and load % compact_every == 0:
            keyed.compact_loads(batch.sparkSession, table, before=load)

    return write


def run_to_completion(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop; progress is checkpointed.

    Starting again with the same checkpoint resumes after the last committed
    batch, so rows are neither lost nor counted twice.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    query = _start(stream.sparkSession, writer.trigger(availableNow=True))
    query.awaitTermination()
    return query


def run_continuously(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str = "1 second",
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that runs a micro-batch every ``interval``."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(stream.sparkSession, writer.trigger(processingTime=interval))


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with its state in RocksDB; a query keeps the settings it started with."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
