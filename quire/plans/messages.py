"""Short messages written to keyed tables of different key shapes.

A message write is ``batch_no, seq, body, dt, ch, cu, sent``; ``(batch_no,
seq)`` names the write and orders it (higher batches are later).  A replayed
batch repeats identical rows and so changes nothing.  The same writes can be
stored under five key shapes, each keeping a different last-write-wins subset:

======  ================  ===============  ==========
shape   identity          partition key    clustering
======  ================  ===============  ==========
1       dt                dt
2       ch, dt            ch, dt
3       ch, dt            ch               dt
4       ch, cu, dt        ch               cu, dt
5       ch, dt, cu        ch, dt           cu
======  ================  ===============  ==========

Key values are compared exactly as stored, and a write with a null key column
is rejected by that table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql.types import LongType, StringType, StructField, StructType

from quire.operators import keyed
from quire.operators.ordering import with_position
from quire.operators.words import count_words, explode_words
from quire.sources.readers import read_table

MESSAGE_SCHEMA = StructType(
    [StructField("batch_no", LongType()), StructField("seq", LongType())]
    + [StructField(c, StringType()) for c in ("body", "dt", "ch", "cu", "sent")]
)
MESSAGE_COLUMNS = MESSAGE_SCHEMA.fieldNames()
WRITE_ORDER = ["batch_no", "seq"]
WRITE_POSITION_TYPE = "STRUCT<batch_no: BIGINT, seq: BIGINT>"

# shape -> (partition key, clustering columns)
SHAPES: dict[int, tuple[list[str], list[str]]] = {
    1: (["dt"], []),
    2: (["ch", "dt"], []),
    3: (["ch"], ["dt"]),
    4: (["ch"], ["cu", "dt"]),
    5: (["ch", "dt"], ["cu"]),
}
KEY_COLUMNS = ["dt", "ch", "cu"]


def read_message_writes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "message_writes").select(*MESSAGE_COLUMNS)


def write_position() -> F.Column:
    return F.struct(F.col("batch_no"), F.col("seq"))


def current_messages(writes: DataFrame, key: list[str]) -> DataFrame:
    """Current rows of a message table keyed by ``key``, straight from writes."""
    accepted = writes.where(~keyed.has_null_key(key))
    return keyed.latest_per_key(accepted, key, WRITE_ORDER).select(*MESSAGE_COLUMNS)


def create_message_table(spark: SparkSession, table: str, partition_key: list[str], clustering: list[str]) -> None:
    keyed.create_keyed_table(spark, table, MESSAGE_SCHEMA, partition_key, clustering, WRITE_POSITION_TYPE)


def fanout_write(writes: DataFrame, space: keyed.Keyspace, load: int | None = None) -> dict[int, str]:
    """Upsert every write into the five shaped tables as one new load.

    The input is read once and kept while the five tables are written.  Each
    table quarantines its own null-key writes.  Loading
    the same writes again leaves every current row unchanged.
    """
    spark = writes.sparkSession
    tables = {}
    for shape, (pk, ck) in SHAPES.items():
        tables[shape] = space.table(f"messages{shape}")
        create_message_table(spark, tables[shape], pk, ck)
    kept = writes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for shape, table in tables.items():
            keyed.upsert(kept, table, write_position(), load=load)
    finally:
        kept.unpersist()
    return tables


def load_message_table(writes: DataFrame, space: keyed.Keyspace, key: list[str], name: str = "messages") -> str:
    """One keyed message table holding ``writes``; returns its name."""
    table = space.table(name)
    create_message_table(writes.sparkSession, table, key[:1], key[1:])
    keyed.upsert(writes, table, write_position(), load=1)
    return table


# ---------------------------------------------------------------------------
# Jobs over (spark, folder)
# ---------------------------------------------------------------------------


def fanout_message_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the messages to the five shaped tables and scan all of them."""
    space = keyed.Keyspace.fresh(spark, "sample")
    tables = fanout_write(read_message_writes(spark, folder), space)
    scans = [keyed.table_scan(spark, t).select(F.lit(shape).alias("shape"), *MESSAGE_COLUMNS) for shape, t in tables.items()]
    out = scans[0]
    for s in scans[1:]:
        out = out.unionByName(s)
    return out


def partition_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows per partition-key value of each of the five key shapes.

    Shows how each layout spreads the data: ``partition`` renders the
    partition key as ``col=value`` pairs joined by ``/``.  Computed from the
    writes in one pass: each write is paired with its five shape identities,
    the latest write per (shape, identity) is kept, and the survivors are
    counted per (shape, partition).
    """
    writes = read_message_writes(spark, folder)
    per_shape = F.array(
        *[
            F.struct(
                F.lit(shape).alias("shape"),
                keyed.has_null_key(pk + ck).alias("bad"),
                F.array(*[F.col(c) for c in pk + ck]).alias("identity"),
                F.concat_ws("/", *[F.concat(F.lit(c + "="), F.col(c)) for c in pk]).alias("partition"),
            )
            for shape, (pk, ck) in SHAPES.items()
        ]
    )
    paired = writes.select(*WRITE_ORDER, F.inline(per_shape)).where(~F.col("bad"))
    current = keyed.latest_per_key(paired, ["shape", "identity"], WRITE_ORDER)
    return current.groupBy("shape", "partition").agg(F.count(F.lit(1)).alias("rows"))


def fanout_survivor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per key shape: accepted and rejected writes, surviving rows, overwrites.

    One scan serves all shapes: each distinct write is paired with the five
    shape identities (a fixed five-way ``explode``), then one aggregate by
    shape counts them.  The distinct count groups by (shape, identity) first,
    so no single task sees all identities of a shape.
    """
    writes = read_message_writes(spark, folder).select(*WRITE_ORDER, *KEY_COLUMNS).distinct()
    per_shape = F.array(
        *[
            F.struct(
                F.lit(shape).alias("shape"),
                keyed.has_null_key(pk + ck).alias("bad"),
                # Key values as one array: the shapes differ in arity only.
                F.array(*[F.col(c) for c in pk + ck]).alias("identity"),
            )
            for shape, (pk, ck) in SHAPES.items()
        ]
    )
    paired = writes.select(F.inline(per_shape))
    return (
        paired.groupBy("shape")
        .agg(
            F.count_if(~F.col("bad")).alias("accepted"),
            F.count_if(F.col("bad")).alias("rejected"),
            F.count_distinct(F.when(~F.col("bad"), F.col("identity"))).alias("rows"),
        )
        .withColumn("overwritten", F.col("accepted") - F.col("rows"))
    )


def latest_messages(spark: SparkSession, folder: str, key: tuple[str, ...] = ("ch", "cu", "dt")) -> DataFrame:
    """Load a message table keyed by ``key`` and return its current rows."""
    space = keyed.Keyspace.fresh(spark, "messages")
    table = load_message_table(read_message_writes(spark, folder), space, list(key))
    return keyed.table_scan(spark, table)


def channel_sentiment_trend(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Labeled messages per channel and calendar day, and the positive share of the last ``days`` days.

    Channels and labels are compared without regard to case and surrounding
    white space.  Every day between a channel's first and last labeled message
    has a row; messages without a real date or a label don't count.
    """
    plain = lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    written = F.when(F.col("dt").rlike(r"^\d{8}$"), F.col("dt"))
    written = F.when(F.col("dt").rlike(r"^\d{4}-\d\d-\d\d$"), F.replace("dt", F.lit("-"), F.lit(""))).otherwise(written)
    day = F.try_to_timestamp(written, F.lit("yyyyMMdd")).cast("date")
    messages = current_messages(read_message_writes(spark, folder), ["ch", "cu", "dt"])
    labeled = messages.select(plain("ch").alias("channel"), day.alias("day"), plain("sent").alias("label"))
    counts = (
        labeled.where("day IS NOT NULL AND label IN ('pos', 'neg')")
        .groupBy("channel", "day")
        .agg(F.count_if(F.col("label") == "pos").alias("positive"), F.count_if(F.col("label") == "neg").alias("negative"))
    )
    span = counts.groupBy("channel").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    every = span.select("channel", F.explode("days").alias("day")).join(counts, ["channel", "day"], "left")
    every = every.fillna(0, ["positive", "negative"])
    recent = Window.partitionBy("channel").orderBy("day").rowsBetween(1 - days, 0)
    share = F.try_divide(F.sum("positive").over(recent), F.sum(F.col("positive") + F.col("negative")).over(recent))
    return every.withColumn("share_7d", share)


def channel_timeline(spark: SparkSession, folder: str, channel: str = "app") -> DataFrame:
    """One channel of the table partitioned by channel, clustered by day."""
    space = keyed.Keyspace.fresh(spark, "messages")
    table = space.table("messages3")
    create_message_table(spark, table, ["ch"], ["dt"])
    keyed.upsert(read_message_writes(spark, folder), table, write_position(), load=1)
    rows = keyed.partition_scan(spark, table, {"ch": channel})
    return with_position(rows, ["dt"]).select(F.col("pos").cast("int"), "dt", "batch_no", "seq", "body", "cu", "sent")


def channel_customer_timeline(spark: SparkSession, folder: str, channel: str = "app") -> DataFrame:
    """One channel of the table clustered by customer, then day."""
    space = keyed.Keyspace.fresh(spark, "messages")
    table = space.table("messages4")
    create_message_table(spark, table, ["ch"], ["cu", "dt"])
    keyed.upsert(read_message_writes(spark, folder), table, write_position(), load=1)
    rows = keyed.partition_scan(spark, table, {"ch": channel})
    return with_position(rows, ["cu", "dt"]).select(F.col("pos").cast("int"), "cu", "dt", "batch_no", "seq", "body", "sent")


def compact_message_table(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the current rows of the message table into a new, compact table."""
    space = keyed.Keyspace.fresh(spark, "messages")
    table = load_message_table(read_message_writes(spark, folder), space, ["ch", "cu", "dt"])
    compacted = keyed.compact(spark, table, space.table("messages_compacted"))
    return keyed.table_scan(spark, compacted)


def distinct_writes(spark: SparkSession, folder: str) -> DataFrame:
    """The message writes without replayed copies."""
    return read_message_writes(spark, folder).distinct()


def key_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Writes with a null key column and the names of the null columns."""
    writes = read_message_writes(spark, folder).select(*WRITE_ORDER, *KEY_COLUMNS).distinct()
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in KEY_COLUMNS])
    return writes.where(keyed.has_null_key(KEY_COLUMNS)).select(*WRITE_ORDER, missing.alias("missing"))


def messages_in_range(
    spark: SparkSession, folder: str, channel: str = "app", first_day: str = "20260201", last_day: str = "20260228"
) -> DataFrame:
    """Current rows of the (ch, dt, cu) table for one channel and a day range.

    The range is applied after deduplication: all three are key columns, so
    the filter still reaches the scan, but overwritten writes never return.
    """
    current = current_messages(read_message_writes(spark, folder), ["ch", "dt", "cu"])
    return current.where((F.col("ch") == channel) & F.col("dt").between(first_day, last_day))


def sentiment_by_channel_day(spark: SparkSession, folder: str) -> DataFrame:
    """Current messages counted per channel, day and sentiment label."""
    current = current_messages(read_message_writes(spark, folder), ["ch", "cu", "dt"])
    return current.groupBy("ch", "dt", "sent").agg(F.count(F.lit(1)).alias("messages"))


def sentiment_label() -> F.Column:
    """``pos`` or ``neg`` from the stored label, null when unlabeled or other."""
    s = F.lower(F.trim(F.col("sent")))
    return F.when(s.isin("pos", "neg"), s)


def word_counts_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased word frequencies of current messages per sentiment label."""
    current = current_messages(read_message_writes(spark, folder), ["ch", "cu", "dt"])
    labeled = current.withColumn("label", sentiment_label()).where(F.col("label").isNotNull())
    return count_words(explode_words(labeled, "body", ["label"], lowercase=True), ["label"])


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL for the default parameters; the tests compare each
# job with it.
# ---------------------------------------------------------------------------

_WRITES_CTE = """
writes AS (SELECT DISTINCT * FROM message_writes),
cur_ccd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ch, cu, dt ORDER BY batch_no DESC, seq DESC) AS rn
    FROM writes WHERE ch IS NOT NULL AND cu IS NOT NULL AND dt IS NOT NULL)
  WHERE rn = 1
)"""


def _latest_sql(key: list[str]) -> str:
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in key)
    part = ", ".join(key)
    return (
        "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {part} ORDER BY batch_no DESC, seq DESC) AS rn FROM writes WHERE {not_null}) WHERE rn = 1"
    )


FANOUT_TABLES_SQL = (
    "WITH"
    + _WRITES_CTE
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT {shape} AS shape, batch_no, seq, body, dt, ch, cu, sent FROM ({_latest_sql(pk + ck)})"
        for shape, (pk, ck) in SHAPES.items()
    )
)

SURVIVOR_COUNTS_SQL = (
    "WITH"
    + _WRITES_CTE
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT {shape} AS shape, "
        f"count(*) FILTER (WHERE {' AND '.join(k + ' IS NOT NULL' for k in pk + ck)}) AS accepted, "
        f"count(*) FILTER (WHERE NOT ({' AND '.join(k + ' IS NOT NULL' for k in pk + ck)})) AS rejected, "
        f"count(DISTINCT ({', '.join(pk + ck)})) FILTER (WHERE {' AND '.join(k + ' IS NOT NULL' for k in pk + ck)}) AS rows, "
        f"accepted - rows AS overwritten FROM writes"
        for shape, (pk, ck) in SHAPES.items()
    )
)

LATEST_MESSAGES_SQL = "WITH" + _WRITES_CTE + "\nSELECT batch_no, seq, body, dt, ch, cu, sent FROM cur_ccd"

SENTIMENT_TREND_SQL = (
    "WITH"
    + _WRITES_CTE
    + r""",
labeled AS (
  SELECT lower(regexp_replace(ch, '^\s+|\s+$', '', 'g')) AS channel, lower(regexp_replace(sent, '^\s+|\s+$', '', 'g')) AS label,
         CAST(CASE WHEN regexp_full_match(dt, '\d{8}|\d{4}-\d\d-\d\d')
              THEN try_strptime(replace(dt, '-', ''), '%Y%m%d') END AS DATE) AS day
  FROM cur_ccd
),
counts AS (
  SELECT channel, day, count(*) FILTER (label = 'pos') AS positive, count(*) FILTER (label = 'neg') AS negative
  FROM labeled WHERE day IS NOT NULL AND label IN ('pos', 'neg') GROUP BY ALL
),
days AS (
  SELECT channel, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM counts GROUP BY channel
),
filled AS (
  SELECT channel, day, coalesce(positive, 0) AS positive, coalesce(negative, 0) AS negative
  FROM days LEFT JOIN counts USING (channel, day)
)
SELECT *, sum(positive) OVER w / nullif(sum(positive + negative) OVER w, 0) AS share_7d
FROM filled WINDOW w AS (PARTITION BY channel ORDER BY day ROWS 6 PRECEDING)"""
)

CHANNEL_TIMELINE_SQL = (
    "WITH"
    + _WRITES_CTE
    + ",\ncur AS ("
    + _latest_sql(["ch", "dt"])
    + """)
SELECT CAST(row_number() OVER (ORDER BY dt) AS INTEGER) AS pos, dt, batch_no, seq, body, cu, sent
FROM cur WHERE ch = 'app'"""
)

CHANNEL_CUSTOMER_TIMELINE_SQL = (
    "WITH"
    + _WRITES_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY cu, dt) AS INTEGER) AS pos, cu, dt, batch_no, seq, body, sent
FROM cur_ccd WHERE ch = 'app'"""
)

PARTITION_SIZES_SQL = (
    "WITH"
    + _WRITES_CTE
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT {shape} AS shape, "
        + " || '/' || ".join(f"'{c}=' || {c}" for c in pk)
        + f" AS partition, count(*) AS rows FROM ({_latest_sql(pk + ck)}) GROUP BY 1, 2"
        for shape, (pk, ck) in SHAPES.items()
    )
)

DISTINCT_WRITES_SQL = "SELECT DISTINCT * FROM message_writes"

KEY_ERRORS_SQL = (
    "WITH"
    + _WRITES_CTE
    + """
SELECT batch_no, seq,
       concat_ws(',', CASE WHEN dt IS NULL THEN 'dt' END, CASE WHEN ch IS NULL THEN 'ch' END,
                 CASE WHEN cu IS NULL THEN 'cu' END) AS missing
FROM writes WHERE dt IS NULL OR ch IS NULL OR cu IS NULL"""
)

MESSAGES_IN_RANGE_SQL = (
    "WITH"
    + _WRITES_CTE
    + """
SELECT batch_no, seq, body, dt, ch, cu, sent FROM cur_ccd
WHERE ch = 'app' AND dt BETWEEN '20260201' AND '20260228'"""
)

SENTIMENT_BY_CHANNEL_DAY_SQL = (
    "WITH" + _WRITES_CTE + "\nSELECT ch, dt, sent, count(*) AS messages FROM cur_ccd GROUP BY ch, dt, sent"
)

WORD_COUNTS_BY_SENTIMENT_SQL = (
    "WITH"
    + _WRITES_CTE
    + r""",
labeled AS (
  SELECT lower(trim(sent)) AS label, body FROM cur_ccd WHERE lower(trim(sent)) IN ('pos', 'neg')
),
words AS (
  SELECT label, unnest(list_filter(regexp_split_to_array(lower(body), '[ \t\n\x0B\f\r]+'), lambda w: w <> '')) AS word
  FROM labeled
)
SELECT label, word, count(*) AS count FROM words GROUP BY label, word"""
)
