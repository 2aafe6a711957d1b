"""Loading and checking delimited verse files.

Input rows are the lines of verse files: ``file, line_no, line``, written in
order of file name, then line number.  Two loaders exist (see
:mod:`quire.functions.delimited` for their parsing rules):

* :func:`load_verses` keys the table by ``(book, chapter, verse)``;
* :func:`load_chapters` keys it by ``(book, chapter)``, so only the highest
  verse of each chapter survives.

The checks in this module explain what a load did: per-file counts, keys
written more than once, what the chapter key loses, and book codes without a
name.  ``current_verses`` gives the verse table's current rows straight from
the lines (parse, then last write per key) for jobs that only read them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quire.functions.delimited import STATUS_BAD, STATUS_OK, STATUS_SKIP, let, parse_verse_lines
from quire.functions.text import WHITESPACE_CLASS, search_tokens
from quire.operators import derived, keyed
from quire.operators.ordering import top_k
from quire.sources.readers import read_table

VERSE_SCHEMA = StructType(
    [
        StructField("book", StringType()),
        StructField("chapter", IntegerType()),
        StructField("verse", IntegerType()),
        StructField("body", StringType()),
    ]
)
VERSE_KEY = ["book", "chapter", "verse"]
CHAPTER_KEY = ["book", "chapter"]
# Write order of lines: file name, then line number.
WRITE_ORDER = ["file", "line_no"]
WRITE_POSITION_TYPE = "STRUCT<file: STRING, line_no: BIGINT>"


def read_verse_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "verse_lines").select("file", "line_no", "line")


def write_position() -> F.Column:
    return F.struct(F.col("file"), F.col("line_no"))


def parsed_lines(lines: DataFrame, trimmed: bool = False) -> DataFrame:
    return parse_verse_lines(lines, "line", trimmed=trimmed)


def current_verses(lines: DataFrame) -> DataFrame:
    """Current rows of the verse table the first loader builds from ``lines``."""
    ok = parsed_lines(lines).where(F.col("status") == STATUS_OK)
    return keyed.latest_per_key(ok, VERSE_KEY, WRITE_ORDER).select(*VERSE_SCHEMA.fieldNames())


@dataclass
class LoadResult:
    """Outcome of a verse load: the keyed table and what went in."""

    table: str
    input_lines: int
    quarantined: int
    load: int


def create_verse_table(
    spark: SparkSession, table: str, version_type: str, clustering: Sequence[str] = ("chapter", "verse")
) -> None:
    """Define ``table`` unless it exists; its quarantine also keeps a line's text."""
    schema = StructType([*VERSE_SCHEMA.fields, StructField("line", StringType())])
    keyed.create_keyed_table(spark, table, schema, ["book"], clustering, version_type, rejected=["line"])


def write_lines(
    lines: DataFrame,
    table: str,
    version: F.Column,
    trimmed: bool = False,
    load: int | None = None,
) -> LoadResult:
    """Parse ``lines`` and write them to keyed ``table`` in one pass, ordered by ``version``.

    Malformed lines go to the table's quarantine with their text, see
    :func:`malformed_lines`.
    """
    spark = lines.sparkSession
    parsed = parsed_lines(lines, trimmed)
    if trimmed:  # the second loader skips lines of delimiters only, the first refuses them
        parsed = parsed.where(F.col("status") != STATUS_SKIP)
    load = keyed.upsert(parsed, table, version, load=load, accept=F.col("status") == STATUS_OK)
    if spark.catalog.tableExists(token_index(table)):
        derived.refresh(spark, table, token_index(table), token_entries)
    # Both counts read no text: the first only row counts, the second one small partition.
    refused = spark.table(table).where((F.col(keyed.LOAD) == load) & ~F.col(keyed.ACCEPTED))
    return LoadResult(table, lines.count(), refused.count(), load)


def token_index(table: str) -> str:
    """Name of the index of a verse table's words, see :mod:`quire.plans.verse_index`."""
    return f"{table}_tokens"


def token_entries(rows: DataFrame) -> DataFrame:
    """``word``, the verse's key, ``positions`` from 1, and the verse's write position.

    The words are search tokens; no key column can be called so, because Spark
    hides table properties with that word.  A verse is one row, so its tokens
    are gathered within the row and none of them is shuffled for it.
    """

    def entries(placed: Column) -> Column:
        opens = F.transform(placed, lambda t, i: F.when(~t["word"].eqNullSafe(F.get(placed, i - 1)["word"]), i))

        def entry(starts: Column) -> Column:
            def positions(start: Column, k: Column) -> Column:
                end = F.coalesce(F.get(starts, k + 1), F.size(placed))
                places = F.slice(placed, start + 1, end - start).getField("place")
                return F.struct(F.get(placed, start)["word"].alias("word"), places.alias("positions"))

            return F.transform(starts, positions)

        return let(F.array_compact(opens), entry)

    tokens = F.transform(search_tokens("body"), lambda word, i: F.struct(word.alias("word"), (i + 1).alias("place")))
    found = rows.select(*VERSE_KEY, keyed.VERSION, F.inline(let(F.array_sort(tokens), entries)))
    return found.select("word", *VERSE_KEY, "positions", keyed.VERSION)


def malformed_lines(spark: SparkSession, table: str) -> DataFrame:
    """Lines that loads into ``table`` set aside: ``file, line_no, line``."""
    version = F.col(keyed.VERSION)
    return keyed.rejected_writes(spark, table).select(
        version["file"].alias("file"), version["line_no"].alias("line_no"), "line"
    )


def load_verse_table(lines: DataFrame, space: keyed.Keyspace, table_name: str = "verses", load: int | None = None) -> LoadResult:
    """First loader: upsert ``lines`` into a table keyed by book, chapter, verse.

    Malformed lines (including lines of only delimiters) go to the table's
    quarantine with their file, line number and text.  Rows of
    earlier loads stay.  ``load`` is the number of an earlier load to replace;
    loading the same lines again under any number leaves the table unchanged.
    """
    spark, table = lines.sparkSession, space.table(table_name)
    create_verse_table(spark, table, WRITE_POSITION_TYPE)
    return write_lines(lines, table, write_position(), load=load)


def load_chapter_table(
    lines: DataFrame, space: keyed.Keyspace, table_name: str = "chapters", load: int | None = None
) -> LoadResult:
    """Second loader: trimmed parse, stored under ``(book, chapter)``.

    Lines of only delimiters are skipped silently.  Of the verses of one
    chapter, the highest verse number wins, then the latest line.
    """
    version = F.struct(F.col("verse"), F.col("file"), F.col("line_no"))
    version_type = "STRUCT<verse: INT, file: STRING, line_no: BIGINT>"
    table = space.table(table_name)
    create_verse_table(lines.sparkSession, table, version_type, ["chapter"])
    return write_lines(lines, table, version, trimmed=True, load=load)


# ---------------------------------------------------------------------------
# Jobs over (spark, folder)
# ---------------------------------------------------------------------------


def load_verses(spark: SparkSession, folder: str) -> DataFrame:
    """Load the verse files into a fresh keyspace and scan the verse table."""
    space = keyed.Keyspace.fresh(spark, "verses")
    result = load_verse_table(read_verse_lines(spark, folder), space)
    return keyed.table_scan(spark, result.table)


def load_chapters(spark: SparkSession, folder: str) -> DataFrame:
    """Load the verse files with the second loader and scan the chapter table."""
    space = keyed.Keyspace.fresh(spark, "chapters")
    result = load_chapter_table(read_verse_lines(spark, folder), space)
    return keyed.table_scan(spark, result.table)


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the first loader sets aside as malformed, read back from its quarantine."""
    space = keyed.Keyspace.fresh(spark, "verses")
    return malformed_lines(spark, load_verse_table(read_verse_lines(spark, folder), space).table)


def first_chapters(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the chapter table in key order, as a load preview."""
    space = keyed.Keyspace.fresh(spark, "chapters")
    result = load_chapter_table(read_verse_lines(spark, folder), space)
    head = top_k(keyed.table_scan(spark, result.table), ["book", "chapter"], n)
    return head.select("pos", *VERSE_SCHEMA.fieldNames())


def parse_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line parsed with the first loader's rules, flagged ``ok``."""
    p = parsed_lines(read_verse_lines(spark, folder))
    ok = F.col("status") == STATUS_OK
    return p.select("file", "line_no", ok.alias("ok"), "book", "chapter", "verse", "body")


def parse_lines_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line parsed with the second loader's rules and a status."""
    p = parsed_lines(read_verse_lines(spark, folder), trimmed=True)
    return p.select("file", "line_no", "status", "book", "chapter", "verse", "body")


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per verse file, blank and malformed ones included."""
    return read_verse_lines(spark, folder).groupBy("file").agg(F.count(F.lit(1)).alias("lines"))


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, skipped, malformed, loaded and surviving lines.

    One scan and one parse serve both halves of the report through grouping
    sets: per file the line counts, and per verse key the location of its
    latest well-formed line (a max over ``(file, line_no)``, aggregated
    partially before the shuffle).  A second, small aggregate adds the counts
    and the surviving lines up per file.
    """
    p = parsed_lines(read_verse_lines(spark, folder))
    ok = F.col("status") == STATUS_OK
    grouped = p.groupingSets(
        [[F.col("file")], [F.col("book"), F.col("chapter"), F.col("verse")]],
        F.col("file"),
        F.col("book"),
        F.col("chapter"),
        F.col("verse"),
    ).agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == STATUS_SKIP).alias("skipped"),
        F.count_if(F.col("status") == STATUS_BAD).alias("malformed"),
        F.count_if(ok).alias("loaded"),
        F.max(F.when(ok, F.struct(F.col("file"), F.col("line_no")))).alias("_latest"),
    )
    # grouping_id is 0b0111 for a per-file row and 0b1000 for a per-key row.
    # Each row becomes a contribution to one file: its own counts, or one
    # surviving line for the file holding the key's latest line.  Keeping one
    # linear plan (no branches over ``grouped``) keeps it to one scan.
    per_file = F.col("_set") == 7
    counts = ["lines", "skipped", "malformed", "loaded"]
    contributions = grouped.select(
        F.when(per_file, F.col("file")).otherwise(F.col("_latest.file")).alias("file"),
        *[F.when(per_file, F.col(c)).otherwise(F.lit(0)).alias(c) for c in counts],
        F.when(~per_file & F.col("_latest").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("surviving"),
    ).where(F.col("file").isNotNull())
    return contributions.groupBy("file").agg(
        *[F.sum(c).cast("long").alias(c) for c in counts + ["surviving"]]
    )


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verse keys written more than once with different bodies."""
    ok = parsed_lines(read_verse_lines(spark, folder)).where(F.col("status") == STATUS_OK)
    pos = F.struct(F.col("file"), F.col("line_no"))
    agg = ok.groupBy(*VERSE_KEY).agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_distinct("body").alias("bodies"),
        F.min(pos).alias("_first"),
        F.max(pos).alias("_last"),
    )
    return agg.where(F.col("bodies") >= 2).select(
        *VERSE_KEY,
        "writes",
        "bodies",
        F.col("_first.file").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"),
        F.col("_last.file").alias("last_file"),
        F.col("_last.line_no").alias("last_line_no"),
    )


def chapter_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Per (book, chapter) of the second loader: what the chapter key drops."""
    ok = parsed_lines(read_verse_lines(spark, folder), trimmed=True).where(F.col("status") == STATUS_OK)
    return (
        ok.groupBy(*CHAPTER_KEY)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("verse").alias("verses"),
            F.max("verse").alias("kept_verse"),
        )
        .withColumn("lost", F.col("verses") - 1)
    )


def read_book_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_codes").select("code", "name")


def book_names(codes: DataFrame) -> DataFrame:
    """Lookup from lower-case code to the name without surrounding white space."""
    edges = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z"
    return codes.select(F.lower("code").alias("book"), F.regexp_replace("name", edges, "").alias("name"))


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Book codes of current verses that the name lookup cannot resolve."""
    per_book = current_verses(read_verse_lines(spark, folder)).groupBy("book").agg(F.count(F.lit(1)).alias("verses"))
    names = book_names(read_book_codes(spark, folder)).select("book")
    return per_book.join(names, "book", "left_anti")


def with_book_names(spark: SparkSession, folder: str) -> DataFrame:
    """Current verses with the full book name, null when the code is unknown."""
    verses = current_verses(read_verse_lines(spark, folder))
    names = book_names(read_book_codes(spark, folder))
    return verses.join(names, "book", "left").select("book", "chapter", "verse", "body", "name")


def first_verses(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` current verses by book, chapter and verse."""
    head = top_k(current_verses(read_verse_lines(spark, folder)), VERSE_KEY, n)
    return head.select("pos", *VERSE_SCHEMA.fieldNames())


def chapter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (book, chapter): stored verses, highest verse and missing numbers."""
    return (
        current_verses(read_verse_lines(spark, folder))
        .groupBy(*CHAPTER_KEY)
        .agg(F.count_distinct("verse").alias("verses"), F.max("verse").alias("max_verse"))
        .withColumn("gaps", (F.col("max_verse") - F.col("verses")).cast("long"))
    )


def chapter_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per book, the ascending list of its chapter numbers."""
    chapters = current_verses(read_verse_lines(spark, folder)).select(*CHAPTER_KEY).distinct()
    return chapters.groupBy("book").agg(F.array_sort(F.collect_list("chapter")).alias("chapters")).withColumn(
        "chapter_count", F.size("chapters")
    )


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL (over views named after the input tables): what
# the jobs above return; the tests compare each job with it.
# ---------------------------------------------------------------------------

# Parse of every line with both rule sets: fields split the Java way, the
# status, the two integer fields and the trimmed book and body.
PARSED_VERSE_LINES_CTE = r"""
parts AS (
  SELECT file, line_no, line, lower(line) AS l,
         regexp_split_to_array(lower(line), '[ \t\n\x0B\f\r]*\|[ \t\n\x0B\f\r]*') AS p
  FROM verse_lines
),
fields AS (
  SELECT file, line_no, line,
         CASE WHEN strpos(l, '|') = 0 THEN [l]
              ELSE p[1 : len(p) + 1 - coalesce(list_position(list_reverse(list_transform(p, lambda x: x <> '')), true), len(p) + 1)]
         END AS f
  FROM parts
),
typed AS (
  SELECT file, line_no, line, f, len(f) AS n,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS ch,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS vs
  FROM fields
),
parsed AS (
  SELECT *,
         CASE WHEN n = 0 THEN 'skip' WHEN n >= 4 AND ch IS NOT NULL AND vs IS NOT NULL THEN 'ok' ELSE 'bad' END AS status,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tbook,
         regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tbody
  FROM typed
)"""

CURRENT_VERSES_CTE = (
    PARSED_VERSE_LINES_CTE
    + r""",
current_verses AS (
  SELECT book, chapter, verse, body FROM (
    SELECT f[1] AS book, ch AS chapter, vs AS verse, f[4] AS body,
           row_number() OVER (PARTITION BY f[1], ch, vs ORDER BY file DESC, line_no DESC) AS rn
    FROM parsed WHERE status = 'ok')
  WHERE rn = 1
)"""
)

PARSED_LINES_SQL = (
    "WITH"
    + PARSED_VERSE_LINES_CTE
    + """
SELECT file, line_no, status = 'ok' AS ok,
       CASE WHEN status = 'ok' THEN f[1] END AS book,
       CASE WHEN status = 'ok' THEN ch END AS chapter,
       CASE WHEN status = 'ok' THEN vs END AS verse,
       CASE WHEN status = 'ok' THEN f[4] END AS body
FROM parsed"""
)

TRIMMED_PARSED_LINES_SQL = (
    "WITH"
    + PARSED_VERSE_LINES_CTE
    + """
SELECT file, line_no, status,
       CASE WHEN status = 'ok' THEN tbook END AS book,
       CASE WHEN status = 'ok' THEN ch END AS chapter,
       CASE WHEN status = 'ok' THEN vs END AS verse,
       CASE WHEN status = 'ok' THEN tbody END AS body
FROM parsed"""
)

QUARANTINED_LINES_SQL = (
    "WITH" + PARSED_VERSE_LINES_CTE + "\nSELECT file, line_no, line FROM parsed WHERE status IN ('bad', 'skip')"
)

FIRST_CHAPTERS_SQL = (
    "WITH"
    + PARSED_VERSE_LINES_CTE
    + """,
chapters AS (
  SELECT tbook AS book, ch AS chapter, vs AS verse, tbody AS body FROM (
    SELECT *, row_number() OVER (PARTITION BY tbook, ch ORDER BY vs DESC, file DESC, line_no DESC) AS rn
    FROM parsed WHERE status = 'ok')
  WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY book, chapter) AS INTEGER) AS pos, book, chapter, verse, body
FROM chapters ORDER BY book, chapter LIMIT 20"""
)

LINES_PER_FILE_SQL = "SELECT file, count(*) AS lines FROM verse_lines GROUP BY file"

LOAD_REPORT_SQL = (
    "WITH"
    + PARSED_VERSE_LINES_CTE
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY f[1], ch, vs ORDER BY file DESC, line_no DESC) AS rn
  FROM parsed WHERE status = 'ok'
)
SELECT p.file, count(*) AS lines,
       count(*) FILTER (WHERE status = 'skip') AS skipped,
       count(*) FILTER (WHERE status = 'bad') AS malformed,
       count(*) FILTER (WHERE status = 'ok') AS loaded,
       coalesce(max(s.surviving), 0) AS surviving
FROM parsed p
LEFT JOIN (SELECT file, count(*) AS surviving FROM ranked WHERE rn = 1 GROUP BY file) s ON s.file = p.file
GROUP BY p.file"""
)

CURRENT_VERSES_SQL = "WITH" + CURRENT_VERSES_CTE + "\nSELECT * FROM current_verses"

CHAPTER_TABLE_SQL = (
    "WITH"
    + PARSED_VERSE_LINES_CTE
    + """
SELECT book, chapter, verse, body FROM (
  SELECT tbook AS book, ch AS chapter, vs AS verse, tbody AS body,
         row_number() OVER (PARTITION BY tbook, ch ORDER BY vs DESC, file DESC, line_no DESC) AS rn
  FROM parsed WHERE status = 'ok')
WHERE rn = 1"""
)

KEY_CONFLICTS_SQL = (
    "WITH"
    + PARSED_VERSE_LINES_CTE
    + """
SELECT book, chapter, verse, writes, bodies, first_file, first_line_no, last_file, last_line_no FROM (
  SELECT f[1] AS book, ch AS chapter, vs AS verse, count(*) AS writes, count(DISTINCT f[4]) AS bodies,
         arg_min(file, (file, line_no)) AS first_file, arg_min(line_no, (file, line_no)) AS first_line_no,
         arg_max(file, (file, line_no)) AS last_file, arg_max(line_no, (file, line_no)) AS last_line_no
  FROM parsed WHERE status = 'ok'
  GROUP BY 1, 2, 3)
WHERE bodies >= 2"""
)

CHAPTER_LOSSES_SQL = (
    "WITH"
    + PARSED_VERSE_LINES_CTE
    + """
SELECT tbook AS book, ch AS chapter, count(*) AS lines, count(DISTINCT vs) AS verses,
       max(vs) AS kept_verse, count(DISTINCT vs) - 1 AS lost
FROM parsed WHERE status = 'ok'
GROUP BY 1, 2"""
)

UNMATCHED_CODES_SQL = (
    "WITH"
    + CURRENT_VERSES_CTE
    + """
SELECT book, count(*) AS verses FROM current_verses
WHERE book NOT IN (SELECT lower(code) FROM book_codes)
GROUP BY book"""
)

VERSES_WITH_NAMES_SQL = (
    "WITH"
    + CURRENT_VERSES_CTE
    + r"""
SELECT v.book, v.chapter, v.verse, v.body,
       regexp_replace(c.name, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS name
FROM current_verses v LEFT JOIN book_codes c ON lower(c.code) = v.book"""
)

FIRST_VERSES_SQL = (
    "WITH"
    + CURRENT_VERSES_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY book, chapter, verse) AS INTEGER) AS pos, book, chapter, verse, body
FROM current_verses ORDER BY book, chapter, verse LIMIT 20"""
)

CHAPTER_SUMMARY_SQL = (
    "WITH"
    + CURRENT_VERSES_CTE
    + """
SELECT book, chapter, count(DISTINCT verse) AS verses, max(verse) AS max_verse,
       max(verse) - count(DISTINCT verse) AS gaps
FROM current_verses GROUP BY book, chapter"""
)

CHAPTER_LISTS_SQL = (
    "WITH"
    + CURRENT_VERSES_CTE
    + """
SELECT book, list_sort(list(DISTINCT chapter)) AS chapters, CAST(count(DISTINCT chapter) AS INTEGER) AS chapter_count
FROM current_verses GROUP BY book"""
)
