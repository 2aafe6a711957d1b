"""An outdated copy of a people table takes over the rows that differ, and only those."""

from __future__ import annotations

from pyspark.sql import functions as F

from quire.operators import keyed
from quire.plans import people


def test_copy_takes_over_what_differs(spark):
    """Invented people: one unchanged, one renamed, one renamed to nothing, one new."""
    writes = lambda *rows: spark.createDataFrame(rows, "write_no long, id long, name string").withColumn(
        "birth_date", F.lit(None).cast("timestamp")
    )
    space = keyed.Keyspace.fresh(spark, "copies")
    table, copy = people.create_people_table(space), people.create_people_table(space, "people_copy")
    old, new = ((1, 1, "Ann"), (2, 2, "Bo"), (3, 3, "Cy")), ((4, 2, "Bea"), (5, 3, None), (6, 4, None), (7, 1, "Ann"))
    people.upsert_people(writes(*old, *new), table)
    people.upsert_people(writes(*old), copy)
    report = sorted((r["id"], r["change"], r["name"], r["old_name"]) for r in people.sync_copy(spark, table, copy).collect())
    assert report == [(2, "changed", "Bea", "Bo"), (3, "changed", None, "Cy"), (4, "added", None, None)]
    rows = lambda name: sorted(map(str, keyed.table_scan(spark, name).collect()))
    assert rows(copy) == rows(table)
    assert spark.table(copy).count() == 6
    assert people.sync_copy(spark, table, copy).collect() == []
