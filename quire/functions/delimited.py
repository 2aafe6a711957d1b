"""Parsing of pipe-delimited verse records.

A verse line looks like ``Book|chapter|verse| body``.  Two loaders exist and
they disagree on details, so both rule sets are offered:

Common rules
    The whole line is lower-cased and split on a pipe together with any white
    space next to it (Java ``\\s``: space, tab, LF, VT, FF, CR).  As with
    Java's ``String.split``, trailing empty fields are dropped, a line with no
    pipe at all is one field, and a leading empty field is kept.  A record
    needs at least four fields; fields 2 and 3 must be an optional sign and
    decimal digits within 32-bit range (leading zeros allowed).  Text after a
    fourth pipe is lost.

``trimmed=False`` (first loader)
    Nothing else is trimmed: a byte-order mark or a non-breaking space stays
    part of the book code.  A line made only of pipes and white space is
    malformed.

``trimmed=True`` (second loader)
    Book and body lose leading and trailing characters at or below U+0020.
    A line made only of pipes and white space has no field left and is
    skipped rather than reported.

Spark's ``split`` keeps trailing empty strings, so the Java rule is spelled out
with array functions; everything stays a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import WHITESPACE_CLASS

# Field separator: a pipe with any adjacent Java white space.
SEPARATOR = WHITESPACE_CLASS + "*\\|" + WHITESPACE_CLASS + "*"

# An optional sign followed by ASCII decimal digits, nothing else.
INTEGER_TEXT = "^[+-]?[0-9]+\\z"

# Leading or trailing characters at or below U+0020, as Java's trim removes.
CONTROL_EDGES = "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z"

STATUS_OK = "ok"
STATUS_BAD = "bad"
STATUS_SKIP = "skip"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst copies a projected expression into every filter pushed below it,
    so a derived array used several times would be recomputed per use; a
    one-element ``transform`` binds it once instead.
    """
    return F.get(F.transform(F.array(value), body), 0)


def java_split(text: Column) -> Column:
    """Fields of ``text`` split on :data:`SEPARATOR` with Java's rules."""

    def drop_trailing_empty(parts: Column) -> Column:
        # 1-based position, counted from the end, of the last non-empty field.
        from_end = F.array_position(F.reverse(F.transform(parts, lambda p: p != F.lit(""))), F.lit(True))
        keep = F.when(from_end > 0, F.size(parts) - from_end + 1).otherwise(F.lit(0))
        return F.slice(parts, F.lit(1), keep)

    return F.when(F.instr(text, "|") == 0, F.array(text)).otherwise(let(F.split(text, SEPARATOR), drop_trailing_empty))


def java_int(text: Column) -> Column:
    """``text`` as INT when it is a sign and digits within range, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def strip_control(text: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(text, CONTROL_EDGES, "")


def _record(fields: Column, trimmed: bool) -> Column:
    """Status and values of one record from its split ``fields``."""
    chapter = java_int(F.get(fields, 1))
    verse = java_int(F.get(fields, 2))
    n = F.size(fields)
    ok = (n >= 4) & chapter.isNotNull() & verse.isNotNull()
    status = F.when(n == 0, F.lit(STATUS_SKIP)).when(ok, F.lit(STATUS_OK)).otherwise(F.lit(STATUS_BAD))
    book = F.get(fields, 0)
    body = F.get(fields, 3)
    if trimmed:
        book, body = strip_control(book), strip_control(body)
    return F.struct(
        status.alias("status"),
        F.when(ok, book).alias("book"),
        F.when(ok, chapter).alias("chapter"),
        F.when(ok, verse).alias("verse"),
        F.when(ok, body).alias("body"),
    )


def parse_verse_lines(lines: DataFrame, line_col: str = "line", trimmed: bool = False) -> DataFrame:
    """Add ``status, book, chapter, verse, body`` parsed from ``line_col``.

    ``status`` is ``ok``, ``bad`` (malformed) or ``skip`` (no field left; the
    first loader counts such lines as malformed).  The four value columns are
    null unless ``status`` is ``ok``.  The line is split once per row; the
    record is built from that one array, and it is produced by ``inline``, a
    generator: filters on its columns (``status = 'ok'``) stay above it
    instead of being pushed below with a copy of the whole parse.
    """
    record = let(java_split(F.lower(F.col(line_col))), lambda f: _record(f, trimmed))
    return lines.select("*", F.inline(F.array(record)))
