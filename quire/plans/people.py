"""People kept in a table keyed by id.

A person write is ``write_no, id, name, birth_date``; ``write_no`` orders the
writes and the latest write per id supplies the whole row, nulls included.
Writes with a null id are rejected.  Lookups, projections and formatting all
read the current rows, so a value carried only by an overwritten write never
matches.

The index of people table ``t`` is the table ``t_names``, from name to id.
Once :func:`index_names` has made it, every write to the people table brings it
up to date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quire import storage
from quire.functions.formatting import format_record
from quire.operators import derived, keyed
from quire.sources.readers import collection, read_table

PERSON_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("name", StringType()), StructField("birth_date", TimestampType())]
)
# A person write's number, and the place of a literal insert after it.
WRITE_POSITION_TYPE = "STRUCT<write_no: BIGINT, insert_no: BIGINT>"
PERSON_COLUMNS = PERSON_SCHEMA.fieldNames()
UTC = dt.timezone.utc
DEFAULT_CUTOFF = dt.datetime(1970, 1, 1, tzinfo=UTC)
DEFAULT_CLOCK = dt.datetime(2026, 3, 2, tzinfo=UTC)
DEFAULT_INSERTS = [(1, "Ira Demo", None), (2, "Noor Demo", None), (3, "Sam Demo", None), (2, "Remy Demo", None)]


def read_person_writes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "person_writes").select("write_no", *PERSON_COLUMNS)


def current_people(writes: DataFrame) -> DataFrame:
    """Current people straight from the writes: latest write per non-null id."""
    accepted = writes.where(F.col("id").isNotNull())
    return keyed.latest_per_key(accepted, ["id"], ["write_no"]).select(*PERSON_COLUMNS)


def create_people_table(space: keyed.Keyspace, name: str = "people") -> str:
    table = space.table(name)
    keyed.create_keyed_table(space.spark, table, PERSON_SCHEMA, ["id"], version_type=WRITE_POSITION_TYPE)
    return table


def upsert_people(writes: DataFrame, table: str, load: int | None = None) -> int:
    """Upsert person writes ordered by ``write_no``; null ids are quarantined."""
    load = keyed.upsert(writes, table, F.struct(F.col("write_no"), F.lit(0).cast("bigint").alias("insert_no")), load=load)
    if writes.sparkSession.catalog.tableExists(name_index(table)):
        index_names(writes.sparkSession, table)
    return load


def name_index(table: str) -> str:
    """Name of the index of a people table's names."""
    return f"{table}_names"


def index_names(spark: SparkSession, table: str) -> str:
    """Index the names of ``table``, or bring their index up to date; returns the index's name."""
    index = name_index(table)
    named = lambda rows: rows.where("name IS NOT NULL").select("name", "id", keyed.VERSION)
    derived.create_index(spark, table, index, "name", named)
    return index


def with_name(spark: SparkSession, table: str, name: str | None) -> DataFrame:
    """Current people of ``table`` with exactly this name; only their index rows and their own writes are compared."""
    index = index_names(spark, table)
    return derived.rows_found(spark, table, derived.index_scan(spark, index).where(F.col("name") == F.lit(name)))


def insert_values(spark: SparkSession, table: str, rows: Sequence[tuple]) -> int:
    """Upsert literal ``(id, name, birth_date)`` rows as one new load.

    Rows are applied in list order after all stored writes, so a later row for
    the same id wins.  They take no write numbers: they stand between the last
    stored write and the next one, whenever that is loaded.
    """
    last = spark.table(table).agg(F.max(keyed.VERSION)).first()[0]
    write_no, inserted = (last["write_no"], last["insert_no"]) if last else (0, 0)
    values = collection(spark, [(i, *r) for i, r in enumerate(rows)], "pos BIGINT, id BIGINT, name STRING, birth_date TIMESTAMP")
    position = F.struct(
        F.lit(write_no).cast("bigint").alias("write_no"), (F.col("pos") + inserted + 1).alias("insert_no")
    )
    load = keyed.upsert(values, table, position)
    if spark.catalog.tableExists(name_index(table)):
        index_names(spark, table)
    return load


def _differing(spark: SparkSession, table: str, copy: str) -> DataFrame:
    """Rows of ``table`` that ``copy`` lacks or holds with other values, with the copy's values in ``_old``."""
    values = F.struct("name", "birth_date")
    held = keyed.table_scan(spark, copy).select("id", values.alias("_old"))
    now = keyed.table_scan(spark, table, keep_version=True).drop(keyed.ORIGIN)
    return now.join(held, "id", "left").where(~F.col("_old").eqNullSafe(values))


def sync_copy(spark: SparkSession, table: str, copy: str) -> DataFrame:
    """Bring ``copy``, an older state of people ``table``, up to date; returns what differed.

    One row per person: ``id, change`` (``added`` or ``changed``), the new
    values and the copy's old ones.  Only differing rows are written, at their
    write positions, so the copy can take further writes.  If the tables still
    differ afterwards, because the copy has later writes of its own, this fails.
    """
    storage.ensure_checkpoint_dir(spark)
    found = _differing(spark, table, copy).checkpoint()
    if not found.isEmpty():
        keyed.upsert(found, copy, F.col(keyed.VERSION), unique=True)
        if not _differing(spark, table, copy).isEmpty():
            raise ValueError(f"{copy} holds later writes than {table}")
    return found.select(
        "id",
        F.when(F.col("_old").isNull(), "added").otherwise("changed").alias("change"),
        "name",
        "birth_date",
        F.col("_old.name").alias("old_name"),
        F.col("_old.birth_date").alias("old_birth_date"),
    )


def to_camel_case(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def to_snake_case(name: str) -> str:
    return "".join("_" + c.lower() if c.isupper() else c for c in name)


def typed_records(people: DataFrame) -> DataFrame:
    """Columns renamed to record fields: ``birth_date`` becomes ``birthDate``."""
    return people.withColumnsRenamed({c: to_camel_case(c) for c in people.columns})


def from_typed_records(records: DataFrame) -> DataFrame:
    """Inverse of :func:`typed_records`, for writing records back."""
    return records.withColumnsRenamed({c: to_snake_case(c) for c in records.columns})


# ---------------------------------------------------------------------------
# Jobs over (spark, folder)
# ---------------------------------------------------------------------------


def _loaded(spark: SparkSession, folder: str) -> tuple[keyed.Keyspace, str]:
    space = keyed.Keyspace.fresh(spark, "people")
    table = create_people_table(space)
    upsert_people(read_person_writes(spark, folder), table, load=1)
    return space, table


def people_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all person writes into a fresh people table and scan it."""
    _, table = _loaded(spark, folder)
    return keyed.table_scan(spark, table)


def insert_people_values(spark: SparkSession, folder: str, rows: Sequence[tuple] = tuple(DEFAULT_INSERTS)) -> DataFrame:
    """Load the writes, then upsert literal rows after them and scan."""
    _, table = _loaded(spark, folder)
    insert_values(spark, table, rows)
    return keyed.table_scan(spark, table)


def born_before(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Current people born before ``cutoff``; unknown birth dates never pass."""
    people = current_people(read_person_writes(spark, folder))
    return people.where(F.col("birth_date") < F.lit(cutoff))


def id_lookup(spark: SparkSession, folder: str, person_id: int = 45, table: str | None = None) -> DataFrame:
    """The id column of the people ``table`` where id equals ``person_id``.

    The predicate is on the key, so it is pushed below the deduplication into
    the Parquet scan, which skips all row groups without that id.  Without a
    table, one is loaded from the writes in ``folder``.
    """
    table = table or _loaded(spark, folder)[1]
    return keyed.table_scan(spark, table).where(F.col("id") == person_id).select("id")


FIRST_PERSON = object()


def people_name_index(spark: SparkSession, folder: str) -> DataFrame:
    """Load the writes into a people table, index its names and read the index: ``name, id``."""
    _, table = _loaded(spark, folder)
    return derived.index_scan(spark, index_names(spark, table))


def name_lookup(
    spark: SparkSession, folder: str, name: str | None | object = FIRST_PERSON, table: str | None = None
) -> DataFrame:
    """Current people whose name equals ``name`` exactly.

    Without a name, the current name of the smallest current id is used.  An
    existing people ``table`` answers from its index of names.  The writes in
    ``folder`` are deduplicated first, as nothing else is to be looked up there.
    """
    people = keyed.table_scan(spark, table) if table else current_people(read_person_writes(spark, folder))
    if name is FIRST_PERSON:
        first = people.orderBy("id").limit(1).select("name").first()
        name = first["name"] if first is not None else None
    if table:
        return with_name(spark, table, name)
    # A null name matches nothing, as equality with null is never true.
    return people.where(F.col("name") == F.lit(name))


def projection(spark: SparkSession, folder: str) -> DataFrame:
    """Only the id and name columns of the current people."""
    return current_people(read_person_writes(spark, folder)).select("id", "name")


def typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Current people as records with camel-case field names."""
    return typed_records(current_people(read_person_writes(spark, folder)))


def format_people(spark: SparkSession, folder: str) -> DataFrame:
    """Each current person rendered as ``Person{id=..., name=..., birthDate=...}``."""
    people = current_people(read_person_writes(spark, folder))
    text = format_record(
        "Person", [("id", F.col("id")), ("name", F.col("name")), ("birthDate", F.col("birth_date"))], ["birthDate"]
    )
    return people.select("id", text.alias("text"))


def stamp_time(spark: SparkSession, folder: str, clock: dt.datetime | Column = DEFAULT_CLOCK) -> DataFrame:
    """Current people with ``stamped``, the time of the run from ``clock``.

    Pass ``F.current_timestamp()`` for the wall clock; a fixed timestamp
    makes the result repeatable.
    """
    stamp = clock if isinstance(clock, Column) else F.lit(clock)
    return current_people(read_person_writes(spark, folder)).select("id", "name", stamp.cast("timestamp").alias("stamped"))


def history(spark: SparkSession, folder: str) -> DataFrame:
    """Per id: number of writes, names in write order, and the last write."""
    writes = read_person_writes(spark, folder).where(F.col("id").isNotNull())
    agg = writes.groupBy("id").agg(
        F.count(F.lit(1)).alias("writes"),
        F.array_sort(F.collect_list(F.when(F.col("name").isNotNull(), F.struct("write_no", "name")))).alias("_named"),
        F.max("write_no").alias("last_write_no"),
    )
    return agg.select("id", "writes", F.transform("_named", lambda s: s["name"]).alias("names"), "last_write_no")


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL for the default parameters; the tests compare each
# job with it.
# ---------------------------------------------------------------------------

_PEOPLE_CTE = """
people AS (
  SELECT id, name, birth_date FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_no DESC) AS rn
    FROM person_writes WHERE id IS NOT NULL)
  WHERE rn = 1
)"""

CURRENT_PEOPLE_SQL = "WITH" + _PEOPLE_CTE + "\nSELECT * FROM people"

TYPED_PEOPLE_SQL = "WITH" + _PEOPLE_CTE + '\nSELECT id, name, birth_date AS "birthDate" FROM people'

PEOPLE_AFTER_INSERTS_SQL = (
    "WITH"
    + _PEOPLE_CTE
    + """
SELECT * FROM people WHERE id NOT IN (1, 2, 3)
UNION ALL
SELECT * FROM (VALUES (1, 'Ira Demo', NULL::TIMESTAMPTZ), (2, 'Remy Demo', NULL), (3, 'Sam Demo', NULL)) t(id, name, birth_date)"""
)

BORN_BEFORE_SQL = "WITH" + _PEOPLE_CTE + "\nSELECT * FROM people WHERE birth_date < TIMESTAMPTZ '1970-01-01 00:00:00+00'"

ID_LOOKUP_SQL = "WITH" + _PEOPLE_CTE + "\nSELECT id FROM people WHERE id = 45"

NAME_LOOKUP_SQL = (
    "WITH" + _PEOPLE_CTE + "\nSELECT * FROM people WHERE name = (SELECT name FROM people ORDER BY id LIMIT 1)"
)

NAME_INDEX_SQL = "WITH" + _PEOPLE_CTE + "\nSELECT name, id FROM people WHERE name IS NOT NULL"

PROJECTION_SQL = "WITH" + _PEOPLE_CTE + "\nSELECT id, name FROM people"

FORMATTED_PEOPLE_SQL = (
    "WITH"
    + _PEOPLE_CTE
    + """
SELECT id, 'Person{id=' || id || ', name=' || coalesce(name, 'null') || ', birthDate='
       || coalesce(strftime(birth_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), 'null') || '}' AS text
FROM people"""
)

STAMPED_PEOPLE_SQL = (
    "WITH" + _PEOPLE_CTE + "\nSELECT id, name, TIMESTAMPTZ '2026-03-02 00:00:00+00' AS stamped FROM people"
)

HISTORY_SQL = """
SELECT id, count(*) AS writes,
       coalesce(list(name ORDER BY write_no) FILTER (WHERE name IS NOT NULL), []) AS names,
       max(write_no) AS last_write_no
FROM person_writes WHERE id IS NOT NULL GROUP BY id"""
