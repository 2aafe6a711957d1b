"""Quality rules whose cutoffs are chosen from labelled documents, with a guarantee on false rejections.

A rule rejects a document if one of its measures, a share between 0 and 1 or
a ratio, exceeds a cutoff.  For every stratum (a language) and measure, the
labelled good documents tell how many a cutoff would reject wrongly.  A cutoff
is allowed only if an exact binomial test shows that its true rate of false
rejections is below the limit, with the error level divided by the number of
tests made.  The strictest allowed cutoff is used; a stratum with too few
labels gets none, so its documents are kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.columns import let, settled, words
from quire.sources.readers import read_table
from quire.storage import ensure_checkpoint_dir

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
#: Good documents that the rules together may reject in a stratum, and the chance that this promise fails.
FALSE_REJECTIONS = 0.04
ERROR_LEVEL = 0.05
MEASURES = ("symbols", "duplicate_lines", "repeated_words", "capitals")
#: Cutoffs that are tried for every measure.
CUTOFFS = tuple(round(0.05 * i, 2) for i in range(1, 21))


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window of ``window`` words found twice or more, the first time included.

    Windows are compared by 64-bit hash.  Sorting them brings equal ones
    together, so the work is near-linear however often a passage is repeated.
    """
    size = F.size(tokens)
    starts = F.when(size >= window, F.sequence(F.lit(0), size - window)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i + 1, window)))

    def covered(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(
            pairs,
            lambda p: F.transform(
                p,
                lambda x, j: F.when(
                    F.coalesce(F.get(p, j - 1)["h"] == x["h"], F.lit(False))
                    | F.coalesce(F.get(p, j + 1)["h"] == x["h"], F.lit(False)),
                    x["i"],
                ),
            ),
        )
        # Each start covers the words up to the next start, and no more than a window.
        return let(
            F.sort_array(F.array_compact(again)),
            lambda s: F.aggregate(
                F.transform(s, lambda x, j: F.least(F.coalesce(F.get(s, j + 1) - x, F.lit(window)), F.lit(window))),
                F.lit(0),
                lambda a, b: a + b,
            ),
        )

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measures(docs: DataFrame) -> DataFrame:
    """Counts of every document's whole text; a null text counts as empty.

    ``doc_id, stratum, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_capitals``, the counts as longs.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    counts = let(words(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    rows = docs.select(
        "doc_id",
        F.col("lang").alias("stratum"),
        counts.alias("counts"),
        without(r"[\x20\x09-\x0D]+").alias("word_chars"),
        without(r"[^#*$%&|<>]+").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        without(r"\P{Lu}+").alias("n_capitals"),
    )
    return rows.select(
        "doc_id",
        "stratum",
        F.col("counts.n_words").cast("long").alias("n_words"),
        *(F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines")),
        F.col("counts.n_repeat_words").cast("long").alias("n_repeat_words"),
        F.col("n_capitals").cast("long").alias("n_capitals"),
    )


def ratios() -> dict[str, Column]:
    """The measures that rules cut, by name."""
    per = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return {
        "symbols": per("n_symbols", "n_words"),
        "duplicate_lines": per("n_dup_lines", "n_words"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "capitals": per("n_capitals", "word_chars"),
    }


def _log_factorial(n: Column) -> Column:
    """Logarithm of n! to about 12 digits: Stirling's series from n + 8 on, then divided down."""
    x = n + 8
    series = (x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    down = F.log(n + 1)
    for i in range(2, 9):
        down = down + F.log(n + i)
    return series - down


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """Chance of ``k`` or fewer hits in ``n`` trials at ``rate``, for ``k`` up to ``n * rate``; 1 beyond that."""
    log_top = _log_factorial(n.cast("double")) - _log_factorial(k.cast("double")) - _log_factorial((n - k).cast("double"))
    top = F.exp(log_top + k * math.log(rate) + (n - k) * math.log1p(-rate))
    # Terms below the top one, each from the one above it.
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k),
        F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda a, i: F.struct(
            (a["sum"] + a["term"]).alias("sum"),
            (a["term"] * (k - i) / (n - k + i + 1) * ((1 - rate) / rate)).alias("term"),
        ),
        lambda a: a["sum"],
    )
    return F.when(k <= n * rate, F.least(top * total, F.lit(1.0))).otherwise(1.0)


def cutoffs(good: DataFrame, limit: float = FALSE_REJECTIONS, level: float = ERROR_LEVEL) -> DataFrame:
    """``stratum`` and one cutoff per measure, null where no cutoff is safe.

    ``good`` holds the measures of documents labelled good.  ``limit`` is
    shared out among the measures, and ``level`` among all tests made.
    """
    tried = F.explode(
        F.array(*(F.struct(F.lit(n).alias("measure"), r.alias("value")) for n, r in ratios().items()))
    )
    rows = good.select("stratum", tried.alias("m")).select("stratum", "m.measure", "m.value")
    above = [F.count_if(F.col("value") > c).alias(f"over_{i}") for i, c in enumerate(CUTOFFS)]
    # One row per stratum and measure, kept because the number of tests must be known before any is made.
    counted = settled(rows.groupBy("stratum", "measure").agg(F.count("*").alias("n"), *above), "rules")
    n_tests = counted.count() * len(CUTOFFS)
    tests = counted.select(
        "stratum",
        "measure",
        "n",
        F.explode(F.array(*(F.struct(F.lit(c).alias("cutoff"), F.col(f"over_{i}").alias("k")) for i, c in enumerate(CUTOFFS)))).alias("t"),
    ).select("stratum", "measure", "n", "t.cutoff", "t.k")
    tail = binomial_tail(F.col("k"), F.col("n"), limit / len(MEASURES))
    safe = tests.where(tail <= level / max(n_tests, 1))
    return safe.groupBy("stratum").agg(
        *(F.min(F.when(F.col("measure") == m, F.col("cutoff"))).alias(f"most_{m}") for m in MEASURES)
    )


def judged(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    limits = settled(limits.withColumnRenamed("stratum", "_stratum"), "rules")
    rows = measured.join(limits, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    over = F.lit(False)
    for name, ratio in ratios().items():
        over = over | F.coalesce(ratio > F.col(f"most_{name}"), F.lit(False))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & ~over).drop(
        "_stratum", *(f"most_{m}" for m in MEASURES)
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and decision for every document.

    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, stratum, n_capitals``.
    """
    docs = read_table(spark, folder, "documents")
    ensure_checkpoint_dir(spark)
    measured = measures(docs).checkpoint()
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    rows = judged(measured, cutoffs(measured.join(good, "doc_id", "left_semi")))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rows.select(*first, "stratum", "n_capitals")
