"""Mix the sources of a corpus to target weights, through a tree such as domain, language, source.

Every node gets a token budget.  Children share their parent's budget by
weight; a child that can't fill its share, even with all repetitions allowed,
gives the rest to its siblings.  As a parent's budget never exceeds what its
subtree can fill, a shortage leaves a family only when all siblings are full.

Each leaf then takes whole epochs of its documents, and of one last epoch the
documents that come first in a seeded order, as long as their tokens fit.  The
end of that prefix is one number per leaf, so the selection is a filter on the
documents: their texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.columns import SPACES, settled
from quire.sources.readers import read_table
from quire.storage import ensure_checkpoint_dir

Weights = Mapping[str, Mapping[str, float]]

LEVELS = ("domain", "lang", "source")
#: The bulk crawl among the sources; all others are curated collections.
CRAWLS = ("src0",)
WEIGHTS: Weights = {"domain": {"crawl": 1.0, "curated": 3.0}}
SEED = 20
#: The seeded order of a leaf is cut into this many equal ranges to find the end of its prefix.
RANGE_BITS = 12


def domain(source: Column, crawls: Sequence[str] = CRAWLS) -> Column:
    return F.when(source.isin(*crawls), "crawl").otherwise("curated")


def n_tokens(text: Column) -> Column:
    """Words of a text; a null or empty text has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")).cast("long")


def _path(levels: Sequence[str]) -> Column:
    """One key for a node of the tree, in which a null differs from an empty name."""
    return F.to_json(F.struct(F.lit(0).alias("tree"), *levels))


def _weight(level: str, weights: Weights) -> Column:
    given = weights.get(level)
    if not given:
        return F.lit(1.0)
    pairs = F.create_map(*[F.lit(x) for name, w in given.items() for x in (name, float(w))])
    return F.coalesce(F.try_element_at(pairs, F.col(level)), F.lit(1.0))


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Weights, share: float, epochs: float) -> DataFrame:
    """``leaf, tokens, budget`` for leaves given as ``*levels, tokens``.

    The whole budget is ``share`` of all tokens; no leaf gets more than
    ``epochs`` times its own.
    """
    leaves = leaves.withColumn("room", F.col("tokens") * F.lit(float(epochs)))
    parents = leaves.agg((F.sum("tokens") * F.lit(float(share))).alias("given")).select(
        F.to_json(F.struct(F.lit(0).alias("tree"))).alias("parent"), "given"
    )
    for depth in range(1, len(levels) + 1):
        nodes = leaves.groupBy(*levels[:depth]).agg(F.sum("room").alias("room"), F.sum("tokens").alias("tokens"))
        nodes = nodes.select(
            _path(levels[: depth - 1]).alias("parent"),
            _path(levels[:depth]).alias("node"),
            _weight(levels[depth - 1], weights).alias("weight"),
            "room",
            "tokens",
        ).join(parents, "parent")
        # Siblings that fill up soonest come first; `level` is what one unit of weight gets if all before are full.
        order = Window.partitionBy("parent").orderBy(F.try_divide("room", "weight").asc_nulls_last(), "node")
        full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", F.try_divide(F.col("given") - full, left))
        short = F.when(F.col("room") > F.col("weight") * F.col("level"), F.col("level"))
        level = F.max(short).over(Window.partitionBy("parent"))
        filled = F.when(F.col("weight") > 0, F.least("room", F.col("weight") * F.coalesce(level, F.lit(float("inf")))))
        nodes = nodes.withColumn("given", F.greatest(F.coalesce(filled, F.lit(0.0)), F.lit(0.0)))
        parents = nodes.select(F.col("node").alias("parent"), "given", "tokens")
        if depth < len(levels):
            parents = parents.drop("tokens")
    return parents.select(F.col("parent").alias("leaf"), "tokens", F.col("given").alias("budget"))


def _order(doc_id: str, seed: int) -> Column:
    """Place of a document in its leaf's last epoch; every epoch and seed gives another order."""
    return F.xxhash64(F.col(doc_id), F.lit(seed), F.col("whole"))


def plan(
    sizes: DataFrame, levels: Sequence[str], weights: Weights, share: float, epochs: float, seed: int
) -> DataFrame:
    """``leaf, whole, last``: each leaf's whole epochs, and the greatest order value of its last epoch's prefix.

    ``sizes`` has ``doc_id``, the levels and ``tokens``.  Rows with the same id
    in one leaf have one place in the order and stay together.
    """
    leaves = sizes.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    shares = budgets(leaves, levels, weights, share, epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int")
    shares = shares.withColumn("whole", whole)
    shares = settled(shares.withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")), "mixing")
    placed = (
        sizes.withColumn("leaf", _path(levels))
        .join(shares.select("leaf", "whole", "rest"), "leaf")
        .withColumn("place", _order("doc_id", seed))
        .select("leaf", "rest", "place", "tokens", F.shiftright("place", 64 - RANGE_BITS).alias("range"))
    )
    ranges = placed.groupBy("leaf", "range").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    before = Window.partitionBy("leaf").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("used", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    # The prefix ends in the first range whose tokens no longer fit.
    ends = ranges.where("used <= rest and used + tokens > rest").groupBy("leaf").agg(
        F.min("range").alias("range"), F.min("used").alias("used")
    )
    within = Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cut = placed.join(settled(ends, "mixing"), ["leaf", "range"]).withColumn(
        "sum", F.col("used") + F.sum("tokens").over(within)
    )
    cut = cut.groupBy("leaf").agg(
        F.max(F.when(F.col("sum") <= F.col("rest"), F.col("place"))).alias("fits"), F.min("range").alias("range")
    )
    # If none of that range fits, the prefix ends before it.
    start = F.shiftleft(F.col("range").cast("long"), 64 - RANGE_BITS)
    lowest = F.lit(-(2**63))
    last = F.coalesce("fits", F.when(start > lowest, start - 1))
    cut = cut.select("leaf", last.alias("last"), F.lit(True).alias("cut"))
    found = shares.join(cut, "leaf", "left")
    everything = F.when(F.col("cut").isNull() & (F.col("rest") > 0), F.lit(2**63 - 1))
    return settled(found.select("leaf", "whole", F.coalesce("last", everything).alias("last")), "mixing")


def select(docs: DataFrame, chosen: DataFrame, levels: Mapping[str, Column], seed: int) -> DataFrame:
    """``doc, epoch`` for the documents of a plan: all columns as one struct, a row for each epoch that takes them."""
    path = F.to_json(F.struct(F.lit(0).alias("tree"), *(c.alias(n) for n, c in levels.items())))
    rows = docs.select(F.struct("*").alias("doc"), path.alias("leaf")).join(chosen, "leaf")
    copies = F.col("whole") + F.coalesce((_order("doc.doc_id", seed) <= F.col("last")).cast("int"), F.lit(0))
    rows = rows.select("doc", copies.alias("copies")).where("copies > 0")
    return rows.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("epoch"))


def levels_of(docs: DataFrame) -> dict[str, Column]:
    """Domain, language and source of the documents."""
    return {"domain": domain(docs["source"]), "lang": docs["lang"], "source": docs["source"]}


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, domain, lang, source, tokens``, written once so that texts are read once."""
    ensure_checkpoint_dir(docs.sparkSession)
    levels = [c.alias(n) for n, c in levels_of(docs).items()]
    return docs.select("doc_id", *levels, n_tokens(docs["text"]).alias("tokens")).checkpoint()


def source_mixture(
    spark: SparkSession, folder: str, weights: Weights = WEIGHTS, share: float = 1.0, epochs: float = 4.0, seed: int = SEED
) -> DataFrame:
    """A training set as large as the corpus, with the domains, languages and sources at their target weights.

    Returns ``doc_id, domain, lang, source, tokens, epoch``, one row for each
    time a document is used.
    """
    sizes = measured(read_table(spark, folder, "documents"))
    chosen = plan(sizes, LEVELS, weights, share, epochs, seed)
    return select(sizes, chosen, {n: sizes[n] for n in LEVELS}, seed).select("doc.*", "epoch")


def rebalance(docs: DataFrame, weights: Weights = WEIGHTS, share: float = 0.9, seed: int = SEED) -> DataFrame:
    """``share`` of the corpus's tokens at the target weights, no document twice, columns unchanged.

    Only leaves above their target lose documents.
    """
    chosen = plan(measured(docs), LEVELS, weights, share, 1.0, seed)
    return select(docs, chosen, levels_of(docs), seed).select("doc.*")
