"""Jobs that run user-supplied Python functions over the text tables.

They show the three shapes of user function on real inputs: a record per
line (:func:`line_shape`), any number of rows per line
(:func:`sentences`), and a fold per key with a binary function.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import word_count
from quire.operators.user_functions import flat_map_rows, map_rows, reduce_values
from quire.sources.readers import read_table

_JAVA_SPACE = re.compile("[ \t\n\x0b\f\r]+")
_SENTENCE_END = re.compile(r"(?<=[.!?])[ \t\n\x0b\f\r]+")


def line_shape(line: str) -> dict:
    """Characters, words and capitalized words of one line."""
    words = [w for w in _JAVA_SPACE.split(line) if w]
    return {"chars": len(line), "words": len(words), "capitalized": sum(1 for w in words if w[:1].isupper())}


def sentences(row: dict) -> Iterator[dict]:
    """The sentences of a line: pieces after ``.``, ``!`` or ``?`` and white space."""
    text = row["line"].strip(" \t\n\x0b\f\r")
    if not text:
        return
    for n, piece in enumerate(_SENTENCE_END.split(text), start=1):
        yield {"filename": row["filename"], "line_no": row["line_no"], "n": n, "sentence": piece}


def add_line(a: dict, b: dict) -> dict:
    """Words of both parts together, and the longer of their longest lines."""
    return {"words": a["words"] + b["words"], "longest_line": max(a["longest_line"], b["longest_line"])}


def user_map_function(spark: SparkSession, folder: str) -> DataFrame:
    """Each novel line mapped by :func:`line_shape` to a record."""
    lines = read_table(spark, folder, "novel_lines").select("filename", "line_no", "line")
    shaped = map_rows(lines, "line", line_shape, "struct<chars:int, words:int, capitalized:int>", name="shape")
    return shaped.select("filename", "line_no", "shape.chars", "shape.words", "shape.capitalized")


def user_flat_map_function(spark: SparkSession, folder: str) -> DataFrame:
    """Each novel line split by :func:`sentences` into one row per sentence."""
    lines = read_table(spark, folder, "novel_lines").select("filename", "line_no", "line")
    return flat_map_rows(lines, sentences, "filename string, line_no long, n int, sentence string")


def user_reduce_function(spark: SparkSession, folder: str) -> DataFrame:
    """Words per file folded with a user addition, next to the longest line.

    One fold with a user function over pairs: word counts add up, and of the
    lengths the larger one stays.
    """
    lines = read_table(spark, folder, "novel_lines").select(
        "filename",
        F.struct(word_count("line").cast("long").alias("words"), F.length("line").cast("long").alias("longest_line")).alias("line"),
    )
    folded = reduce_values(lines, "line", add_line, "struct<words:long,longest_line:long>", key=["filename"])
    return folded.select("filename", "result.words", "result.longest_line")
