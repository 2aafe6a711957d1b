"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from quire.plans import messages, people, search, verses


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_key_lookup_reaches_the_scan(spark, sf001):
    text = plan_text(people.id_lookup(spark, sf001))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,45)]" in text


def test_key_range_filter_reaches_the_scan(spark, sf001):
    text = plan_text(messages.messages_in_range(spark, sf001))
    assert "EqualTo(ch,app)" in text and "GreaterThanOrEqual(dt,20260201)" in text


def test_dedup_limits_before_the_shuffle(spark, sf001):
    text = plan_text(verses.chapter_summary(spark, sf001))
    assert "WindowGroupLimit" in text and ", Partial" in text


def test_load_report_scans_once(spark, sf001):
    text = plan_text(verses.load_report(spark, sf001), mode="simple")
    assert text.count("FileScan parquet") == 1 and "Expand" in text


def test_single_load_table_reads_without_shuffle(spark, sf001):
    text = plan_text(people.people_upsert(spark, sf001), mode="simple")
    assert "Exchange" not in text and "Window" not in text
