"""Properties: upserts ignore partitioning and replays; counts add up."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quire.operators import keyed
from quire.plans import search
from quire.streaming import words
from tests.compare import duck_rows

writes = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5), st.integers(1, 3)),
    min_size=1,
    max_size=25,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=writes, partitions=st.integers(1, 5))
def test_upsert_matches_last_write_wins(spark, rows, partitions):
    # Made-up writes: key, value and the load that writes them.
    space = keyed.Keyspace.fresh(spark, "prop")
    table = space.table("t")
    keyed.create_keyed_table(spark, table, spark.createDataFrame([], "k string, v long").schema, ["k"])
    # The write with the highest position wins, whichever load brings it.
    expected = {k: v for k, v, _ in rows if k is not None}
    for load in sorted({r[2] for r in rows}):
        batch = [(k, v, i) for i, (k, v, ld) in enumerate(rows) if ld == load]
        df = spark.createDataFrame(batch, "k string, v long, i long").repartition(partitions)
        keyed.upsert(df, table, F.col("i"), load=load)
        keyed.upsert(df, table, F.col("i"), load=load)
    got = {r["k"]: r["v"] for r in keyed.table_scan(spark, table).collect()}
    assert got == expected


def test_facet_counts_sum_to_hits(spark, sf001):
    hits = search.wildcard_search(spark, sf001).count()
    facets = search.search_facet(spark, sf001).agg(F.sum("hits")).first()[0]
    assert facets == hits


def test_sliding_counts_sum_to_three_times_the_words(spark, sf001, duck001):
    total = words.stream_window_word_counts(spark, sf001).agg(F.sum("count")).first()[0]
    sql = (
        "SELECT sum(len(list_filter(regexp_split_to_array(value, '[ \\t\\n\\x0B\\f\\r]+'), lambda w: w <> ''))) "
        "FROM word_feed"
    )
    (n,) = next(iter(duck_rows(duck001, sql)))
    assert total == 3 * n
