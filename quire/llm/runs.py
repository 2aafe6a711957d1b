"""Periodic runs in texts: stretches of words that repeat themselves at once, four times or more.

A word that equals the one ``q`` places before it lies on the diagonal of lag
``q``.  A run of period ``q`` is an unbroken stretch of that diagonal.  Words
are read from left to right; each adds to the match lengths of the lags at
which it and the words after it occurred before, and a diagonal that ends with
enough matches gives a run at once.

Common words occur everywhere, so a lag counts only if a whole phrase from
that word on stood there before.  Inside a run of period ``q`` the nearest
earlier occurrence of a phrase of ``2q - 1`` to ``3q`` words is exactly ``q``
places back, so looking at nearest occurrences of phrases of growing length
misses no run, finds none under a multiple of its period, and leaves a handful
of lags per word even in a text that repeats one word a million times.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run holds at least this many words, and its period at least this often.
SHORTEST_RUN = 6
FEWEST_PERIODS = 4
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, n_words bigint, collapsed string"


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's number and the distance to the nearest earlier equal key (0: none)."""
    order = np.argsort(keys, kind="stable")
    placed = keys[order]
    same = placed[1:] == placed[:-1]
    numbers, back = np.empty(len(keys), np.int64), np.zeros(len(keys), np.int64)
    numbers[order] = np.concatenate([[0], np.cumsum(~same)])
    back[order[1:][same]] = np.diff(order)[same]
    return numbers, back


def _repeats(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """``(places, lags, phrase length)`` of phrases that stood ``lag`` words earlier, by rising lag."""
    phrase, length, lag = words, 1, 1
    while lag * FEWEST_PERIODS <= len(words):
        # Grow the phrases to the length that suits the most lags from here on; each step at most doubles them.
        for longer in (2, 4, 5) if length == 1 else (min(2 * length, 3 * lag),):
            if longer > len(words):
                return
            step, length = longer - length, longer
            phrase, back = _numbered(phrase[:-step] * len(words) + phrase[step:])
        if not back.any():  # no phrase of this length repeats, so no longer one does
            return
        last = (length + 1) // 2
        places = np.flatnonzero((back >= lag) & (back <= last))
        yield places, back[places], length
        lag = last + 1


def find_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period.

    A run can't be extended on either side, and its period is its smallest one.
    """
    index: dict[str, int] = {}
    numbers = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    found = []

    def close(lag: int, first: int, end: int) -> None:
        length = end - first + lag
        if length >= max(SHORTEST_RUN, FEWEST_PERIODS * lag):
            found.append((first - lag, length, lag))

    for places, lags, phrase in _repeats(numbers):
        active: dict[int, tuple[int, int]] = {}  # lag: first match and end of the matches so far
        for place, lag in zip(places.tolist(), lags.tolist()):
            first, end = active.get(lag, (place, place))
            if place > end:
                close(lag, first, end)
                first = place
            active[lag] = first, place + phrase
        for lag, (first, end) in active.items():
            close(lag, first, end)
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words without the repeats: of every run only the first period stays."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [w for w, k in zip(words, kept.tolist()) if k] if runs else words


def periodic_runs(text: Column) -> Column:
    """Struct of a text's ``runs`` (start, length, period; words from 0), ``n_words`` and ``collapsed`` text.

    Words are runs of anything but ASCII white space.  A null or empty text
    has no words and no runs.
    """

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = list(pa.schema([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            runs, sizes, texts = [], [], []
            for value in batch:
                words = _WORD.findall(value.as_py() or "")
                found = find_runs(words)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                sizes.append(len(words))
                texts.append(" ".join(collapse(words, found)))
            columns = [pa.array(runs, pa.list_(pa.struct(fields))), pa.array(sizes, pa.int64()), pa.array(texts, pa.string())]
            yield pa.StructArray.from_arrays(columns, names=["runs", "n_words", "collapsed"])

    return F.arrow_udf(find, _FOUND)(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's longest run, with digests of all its runs and of its text without the repeats.

    ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256``.  Of equally long runs the first one counts, then the
    one with the smaller period.  Rows are independent: null or repeated ids
    change nothing.
    """
    runs = F.col("r.runs")
    # Longest first, then smallest start and period.
    best = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("by"), r["start"], r["period"])))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("r")).select("*", best.alias("best"))
    return found.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        (-F.col("best.by")).alias("length"),
        F.col("best.period").alias("period"),
        F.expr("(-best.by * 1000) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("r.collapsed", 256).alias("collapsed_sha256"),
    )
