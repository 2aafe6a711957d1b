"""User-supplied functions applied through Arrow batches.

These keep the ability to pass one's own Python logic where no built-in
expression fits:

* :func:`map_rows` applies a function to each value of a column (one value
  out per row in);
* :func:`flat_map_rows` turns each row into any number of rows;
* :func:`reduce_values` folds values with an associative, commutative binary
  function in three levels: per partition, per group of partitions, and per
  key.  However many partitions there are, a key reaches its final task as at
  most ``FOLD_GROUPS`` values, never as raw rows.

Values arrive as plain Python objects, so integers keep all digits and a null
is ``None``.

Prefer built-in functions when one exists; these run Python on the executors.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Keys that a partial fold holds at once; beyond that it hands on what it has.
FOLDED_KEYS = 100_000
# Groups of partitions whose partial results are folded before the last step.
FOLD_GROUPS = 256


def map_rows(df: DataFrame, column: str, fn: Callable, return_type: DataType | str, name: str = "value") -> DataFrame:
    """Add ``name`` = ``fn(value)`` for every value of ``column``.

    With a struct return type, ``fn`` returns a dict per value (a record).
    Null inputs are not passed to ``fn``; they give a null value, or a record
    of nulls for a struct return type.
    """
    out_type = return_type if isinstance(return_type, DataType) else DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(out_type)
    missing = {} if isinstance(out_type, StructType) else None

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([missing if v is None else fn(v) for v in batch.to_pylist()], arrow_type)

    return df.withColumn(name, F.arrow_udf(apply, out_type)(F.col(column)))


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: StructType | str) -> DataFrame:
    """Rows produced by ``fn(row)`` for every input row (as dicts)."""
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    layout = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([out for row in batch.to_pylist() for out in fn(row)], layout)

    return df.mapInArrow(run, out_schema)


def reduce_values(
    df: DataFrame,
    value: str,
    fn: Callable[[object, object], object],
    value_type: str,
    key: Sequence[str] = (),
    name: str = "result",
) -> DataFrame:
    """Fold ``value`` with ``fn`` globally or per ``key``; nulls are skipped.

    ``fn`` must be associative and commutative, since partial results are
    combined in no particular order.  Groups with only nulls give no row.
    """
    keys = list(key)
    schema = StructType.fromDDL(", ".join([f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys] + [f"`{name}` {value_type}"]))
    layout = to_arrow_schema(schema)

    def rows(found: Iterable[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(layout.names, (*k, v))) for k, v in found], layout)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folded: dict = {}
        for batch in batches:
            for *k, v in zip(*(c.to_pylist() for c in batch.columns)):
                if v is not None:
                    k = tuple(k)
                    folded[k] = fn(folded[k], v) if k in folded else v
            if len(folded) > FOLDED_KEYS:
                yield rows(folded.items())
                folded = {}
        yield rows(folded.items())

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = ((tuple(k), v) for b in batches for *k, v in zip(*(c.to_pylist() for c in b.columns)))
        groups = ((k, functools.reduce(fn, (v for _, v in g))) for k, g in itertools.groupby(pairs, lambda p: p[0]))
        while some := list(itertools.islice(groups, FOLDED_KEYS)):
            yield rows(some)

    partials = df.select(*keys, value).mapInArrow(partial, schema)
    grouped = partials.withColumn("_group", F.spark_partition_id() % FOLD_GROUPS).repartition(*keys, "_group")
    partials = grouped.drop("_group").mapInArrow(partial, schema)
    # Without keys, a partial per task of the second level reaches the single final task.
    together = partials.repartition(*keys).sortWithinPartitions(*keys) if keys else partials.repartition(1)
    return together.mapInArrow(final, schema)
