"""Mix sources to target weights with whole blocks of words.

Each source is dealt into shards of bounded size.  Sainte-Laguë apportionment
gives every shard a whole number of equal blocks: the next block always goes to
the highest quotient ``votes / (2 * blocks so far + 1)``.  A shard's documents,
in a seeded order, then supply its blocks, from the start again if it needs more
words than it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapgrid.functions.frames import bounded_broadcast
from swapgrid.session import Scratch

BLOCK_WORDS = 128
SHARD_WORDS = 2_000_000
#: A document is used at most so many times.
MAX_REPEATS = 3
SEED = 20240607


def word_count(text: Column) -> Column:
    """Number of words between ASCII blanks; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """``(source, source_size, target)``: words that each source is to give.

    Sources in order of their names, NULL last, weigh 1, 2, 3 and again.  They
    share the total by weight; a share stops at ``MAX_REPEATS`` times the
    source, and the others take over the excess.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", (MAX_REPEATS * F.col("source_size")).alias("most"),
        ((F.row_number().over(by_name) - 1) % 3 + 1).alias("weight"))
    # Sources fill up in this order; those before the first that stays below its limit are full.
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))) / \
        F.sum("weight").over(onward)
    marked = sources.withColumn("full", level * F.col("weight") >= F.col("most"))
    left = F.sum("source_size").over(every) - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(every)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    return marked.select("source", "source_size", F.when(F.col("full"), F.col("most").cast("double")).otherwise(
        left * F.col("weight") / open_weight).alias("target"))


def apportion(cells: DataFrame, blocks: int) -> DataFrame:
    """``cells`` with ``blocks`` seats dealt by Sainte-Laguë, as column ``seats``.

    ``cells`` has ``cell`` (unique) and ``votes``.  A bound on the final divisor
    settles all but about two seats for each cell; only those are ranked.
    """
    n, total = cells.agg(F.count("*"), F.sum("votes")).first()
    if not total:
        return cells.withColumn("seats", F.lit(0).cast("long"))
    sure = F.greatest(F.lit(0), F.floor(F.col("votes") * ((blocks - n / 2) / total) + 0.5) - 1).cast("long")
    most = F.floor(F.col("votes") * ((blocks + n / 2) / total) + 0.5).cast("long") + 1
    bounded = cells.withColumns({"sure": sure, "most": most})
    rest = blocks - bounded.agg(F.sum("sure")).first()[0]
    ranked = bounded.select("cell", "votes", F.explode(F.sequence("sure", "most")).alias("held"))
    won = ranked.orderBy((F.col("votes") / (2 * F.col("held") + 1)).desc(), "cell").limit(rest)
    won = won.groupBy("cell").agg(F.count("*").alias("won"))
    return bounded.join(won, "cell", "left").select(
        *cells.columns, (F.col("sure") + F.coalesce("won", F.lit(0))).alias("seats"))


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``docs``.

    ``taken`` is the number of the document's words in the mix, repeats counted,
    at most ``MAX_REPEATS`` times its size.  Documents without words give none, and
    the NULL source is one of its own.  The order is seeded by ``doc_id``, so
    reruns agree; rows that are equal in id, source and size share their words in any order.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = scratch.save(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = scratch.save(source_targets(sized), "targets")
    named = bounded_broadcast(targets.withColumnRenamed("source", "of"))
    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS))
    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = sized.join(named, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", order.alias("draw"),
        F.struct("source", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), shards).alias("shard")).alias("cell"))
    cells = scratch.save(dealt.groupBy("cell").agg(
        F.sum("size").alias("words"), F.max("source_size").alias("all"), F.max("target").alias("target")).select(
        "cell", "words", F.coalesce(F.try_divide(F.col("target") * F.col("words"), "all"), F.lit(0.0)).alias("votes")),
        "cells")
    wanted = cells.agg(F.sum("votes")).first()[0] or 0.0
    quotas = scratch.save(apportion(cells, round(wanted / BLOCK_WORDS)), "quotas").select(
        F.col("cell").alias("in_cell"), "words",
        F.least(F.col("seats") * BLOCK_WORDS, F.col("words") * MAX_REPEATS).alias("quota"))
    stream = Window.partitionBy("cell").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("end", F.sum("size").over(stream)).join(
        bounded_broadcast(quotas), F.col("cell").eqNullSafe(F.col("in_cell")))
    rounds = F.coalesce(F.expr("quota div nullif(words, 0)"), F.lit(0))
    rest = F.col("quota") - rounds * F.col("words")
    part = F.greatest(F.lit(0), F.least(F.col("end"), rest) - (F.col("end") - F.col("size")))
    return placed.select("doc_id", "size", "source_size", "target",
                         (rounds * F.col("size") + part).cast("long").alias("taken"))
