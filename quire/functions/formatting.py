"""Display columns: record strings and window labels.

Timestamps are rendered in UTC whatever the session time zone: the value is
first turned into its UTC wall-clock time (``TIMESTAMP_NTZ``), then formatted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


RECORD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def utc_wall_clock(ts: Column) -> Column:
    """``ts`` as a ``TIMESTAMP_NTZ`` holding its UTC date and time."""
    # Counted from the epoch: local time repeats an hour when clocks go back.
    since = F.make_dt_interval(secs=(F.unix_micros(ts) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def utc_text(ts: Column, fmt: str = RECORD_TIME_FORMAT) -> Column:
    return F.date_format(utc_wall_clock(ts), fmt)


def format_record(label: str, fields: Sequence[tuple[str, Column]], timestamps: Sequence[str] = ()) -> Column:
    """``Label{a=1, b=x, c=null}``: values unquoted, nulls as ``null``.

    Fields named in ``timestamps`` are rendered as ``yyyy-MM-dd HH:mm:ss`` in
    UTC, fractions of a second dropped.
    """
    parts: list[Column] = []
    for i, (name, value) in enumerate(fields):
        text = utc_text(value) if name in timestamps else value.cast("string")
        parts.append(F.lit(("" if i == 0 else ", ") + name + "="))
        parts.append(F.coalesce(text, F.lit("null")))
    return F.concat(F.lit(label + "{"), *parts, F.lit("}"))


def time_label(ts: Column) -> Column:
    """Day of year, hour, minute and second in UTC, unpadded and run together.

    2026-03-02 01:02:10 gives ``611210``.  Different times can share a label
    (day 1 at 11:01:10 and day 11 at 01:01:10 both give ``111110``).
    """
    wall = utc_wall_clock(ts)
    return F.concat(
        F.dayofyear(wall).cast("string"),
        F.hour(wall).cast("string"),
        F.minute(wall).cast("string"),
        F.second(wall).cast("string"),
    )
