"""Readers: text files tagged with their path and an increasing line id."""

from __future__ import annotations
from quire.sources.readers import collection, text_lines


def test_lines_of_split_files_are_numbered_from_one(spark, tmp_path):
    # Made-up lines that say their own number, read in splits of about 1 KB.
    for name, n in (("long", 900), ("short", 7)):
        (tmp_path / f"{name}.txt").write_text("".join(f"{i + 1}\n" for i in range(n)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")
    try:
        lines = text_lines(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert lines.count() == 907 and lines.where("line_no != cast(line as bigint)").count() == 0


def test_collection_source(spark):
    df = collection(spark, [(1, "Ira"), (2, "Noor")], "key int, value string")
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Ira"), (2, "Noor")]


def test_job_catalog_lists_runnable_jobs():
    from quire.jobs import available

    jobs = available()
    assert "search.top_words" in jobs and "verses.load_report" in jobs and "events.event_log_stream" in jobs
    assert not any(name.split(".")[1].startswith("read_") for name in jobs)


def test_delimited_file_keeps_values_as_written(spark, tmp_path):
    from quire.plans.verses import book_names
    from quire.sources.readers import delimited_file

    # A made-up code list in the usual headerless, tab-separated shape.
    (tmp_path / "codes.tsv").write_text("Aaa\tFirst Book \nBbb\tSecond Böok \n")
    codes = delimited_file(spark, str(tmp_path / "codes.tsv"), "code string, name string")
    assert sorted(tuple(r) for r in codes.collect()) == [("Aaa", "First Book "), ("Bbb", "Second Böok ")]
    assert sorted(tuple(r) for r in book_names(codes).collect()) == [("aaa", "First Book"), ("bbb", "Second Böok")]


def test_numbering_lines_does_not_shuffle_them(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = text_lines(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
