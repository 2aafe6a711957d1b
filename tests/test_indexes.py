"""Indexes of keyed tables: equal to a scan after every load, and read instead of the whole table."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quire.operators import derived, keyed
from quire.plans import people, search, verse_index, verses
from tests.compare import assert_same, spark_rows


def test_indexes_match_sql(spark, sf001, duck001):
    assert_same(verse_index.verse_search_index(spark, sf001), duck001, verse_index.VERSE_INDEX_SQL)
    assert_same(people.people_name_index(spark, sf001), duck001, people.NAME_INDEX_SQL)


@pytest.fixture(scope="module")
def verse_tables(spark, sf001):
    """The verse files loaded one after the other with an index, and at once without one; names of both tables."""
    lines = verses.read_verse_lines(spark, sf001)
    space = keyed.Keyspace.fresh(spark, "indexed")
    files = [r["file"] for r in lines.select("file").distinct().orderBy("file").collect()]
    half = len(files) // 2
    parts = [lines.where(F.col("file").isin(files[:half])), lines.where(F.col("file").isin(files[half:]))]
    table = verses.load_verse_table(parts[0], space).table
    verse_index.index_verses(spark, table)
    verses.load_verse_table(parts[1], space)
    verses.load_verse_table(parts[0], space)
    return table, verses.load_verse_table(lines, keyed.Keyspace.fresh(spark, "scanned")).table


def test_index_follows_later_and_repeated_loads(spark, sf001, duck001, verse_tables):
    index = verses.token_index(verse_tables[0])
    assert_same(derived.index_scan(spark, index), duck001, verse_index.VERSE_INDEX_SQL)


def test_a_verse_is_split_into_entries_without_a_shuffle(spark):
    rows = [("abc", 1, 1, "The sea, the SEA; the ship"), ("abc", 1, 2, ""), ("abc", 1, 3, None), ("abc", 1, 4, "a " * 3000)]
    found = verses.token_entries(spark.createDataFrame([(*r, r[2]) for r in rows], "book string, chapter int, verse int, body string, _version long"))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r["verse"], r["word"]): r["positions"] for r in found.collect()}
    assert got == {(1, "the"): [1, 3, 5], (1, "sea"): [2, 4], (1, "ship"): [6], (4, "a"): list(range(1, 3001))}


SEARCHES = [
    (search.wildcard_search, {"pattern": "*ouse"}),
    (search.wildcard_search, {"pattern": "*"}),
    (search.term_search, {"term": "The"}),
    (search.term_search, {"term": "no such token"}),
    (search.search_and, {}),
    (search.search_or, {}),
    (search.search_or, {"clauses": ["body:hou?e", "book:mat", "chapter:3"]}),
    (search.search_facet, {}),
    (search.facet_by_name, {}),
    (search.row_lengths, {}),
    (search.top_words, {}),
]


@pytest.mark.parametrize("job,how", SEARCHES, ids=[f"{j.__name__}{i}" for i, (j, _) in enumerate(SEARCHES)])
def test_searches_of_an_indexed_table_equal_scans(spark, sf001, verse_tables, job, how):
    indexed, scanned = (spark_rows(job(spark, sf001, **how, table=t)) for t in verse_tables)
    assert indexed == scanned
    assert indexed or how.get("term") == "no such token"


def test_an_indexed_search_splits_no_verse(spark, sf001, verse_tables):
    plan = lambda table: search.term_search(spark, sf001, "house", "mat", table)._jdf.queryExecution().executedPlan().toString()
    indexed, scanned = map(plan, verse_tables)
    assert "regexp_extract_all" in scanned and "regexp_extract_all" not in indexed
    assert "EqualTo(word,house)" in indexed


def person_writes(spark, *rows):
    return spark.createDataFrame(rows, "write_no long, id long, name string").withColumn("birth_date", F.lit(None).cast("timestamp"))


def test_name_index_follows_every_write(spark):
    """Invented people: renamed, renamed back, made nameless, inserted by hand."""
    space = keyed.Keyspace.fresh(spark, "names")
    table = people.create_people_table(space)
    names = lambda: sorted(tuple(r) for r in derived.index_scan(spark, people.name_index(table)).collect())
    first = person_writes(spark, (1, 1, "Ann"), (2, 2, "Bo"), (3, 3, "Cy"), (4, None, "Dee"))
    people.upsert_people(first, table)
    people.index_names(spark, table)
    assert names() == [("Ann", 1), ("Bo", 2), ("Cy", 3)]
    people.upsert_people(person_writes(spark, (5, 1, "Bo"), (6, 2, None), (7, 3, "Di")), table)
    people.upsert_people(first, table)  # a replay
    assert names() == [("Bo", 1), ("Di", 3)]
    assert people.with_name(spark, table, "Cy").collect() == []
    people.insert_values(spark, table, [(3, "Cy", None), (9, "Bo", None)])
    assert names() == [("Bo", 1), ("Bo", 9), ("Cy", 3)]
    assert sorted(r["id"] for r in people.name_lookup(spark, "", "Bo", table).collect()) == [1, 9]
    # An emptied table empties its index.
    keyed.truncate_table(spark, table)
    people.upsert_people(person_writes(spark, (1, 4, "Eve")), table)
    assert names() == [("Eve", 4)]


def test_writes_after_a_literal_insert_win(spark):
    """Invented people: two writes, an insert, the next write, then the first two again."""
    table = people.create_people_table(keyed.Keyspace.fresh(spark, "inserts"))
    current = lambda: {r["id"]: r["name"] for r in keyed.table_scan(spark, table).collect()}
    people.upsert_people(person_writes(spark, (1, 1, "Ann"), (2, 2, "Bo")), table)
    people.insert_values(spark, table, [(1, "Cy", None), (1, "Di", None), (2, "Di", None)])
    people.insert_values(spark, table, [(2, "Ed", None)])
    assert current() == {1: "Di", 2: "Ed"}
    people.upsert_people(person_writes(spark, (3, 1, "Flo")), table)
    people.upsert_people(person_writes(spark, (1, 1, "Ann"), (2, 2, "Bo")), table)
    assert current() == {1: "Flo", 2: "Ed"}


def test_a_lookup_skips_what_cannot_hold_the_key(spark, tmp_path):
    """Files are sorted by key, with a filter of the keys in each row group."""
    table = people.create_people_table(keyed.Keyspace(spark, "filters", str(tmp_path / "filters")))
    ids = spark.range(2_000_000).selectExpr("id AS write_no", "id * 3 AS id", "'x' AS name", "timestamp(null) AS birth_date")
    people.upsert_people(ids, table)
    file = next(str(p) for p in tmp_path.rglob("*.parquet"))
    stored = pq.read_table(file, columns=["id"])["id"].to_pylist()
    assert stored == sorted(stored)
    jvm = spark._jvm
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        jvm.org.apache.hadoop.fs.Path(file), spark._jsc.hadoopConfiguration()
    )
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    assert reader.getFooter().getBlocks().get(0).getColumns().get(0).getBloomFilterOffset() > 0
    reader.close()
    lookup = people.id_lookup(spark, "", 45, table)
    assert "EqualTo(id,45)" in lookup._jdf.queryExecution().executedPlan().toString()
    assert [r["id"] for r in lookup.collect()] == [45]
