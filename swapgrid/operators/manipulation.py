"""Manipulated trading: sandwich attacks with their victims, and rings of wash traders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapgrid.functions.rounding import r6
from swapgrid.operators.components import connected_components
from swapgrid.session import Scratch, materialize

#: A wash trade is undone within so many blocks, ...
RING_BLOCKS = 50
#: ... at an amount that differs by this share at most, ...
RING_TOLERANCE = 0.02
#: ... and two wallets do so at least so often in each direction.
RING_RETURNS = 2


def sandwich_losses(trades: DataFrame) -> DataFrame:
    """One row for each sandwich attack and victim, with what the victim lost.

    An attack is two neighbouring trades of one trader in a block and pool, of different
    transactions and opposite directions.  Its victims stand in between, trade the same
    way as the first and belong to neither transaction.  ``received_ratio`` compares the
    victim's rate with the attacker's first one.  Groups are one block and pool.
    """
    place = ["chain", "block_number", "pool_address"]
    order = ["log_index", "tx_hash"]
    placed = materialize(trades.select(
        *place, *order, "trader", "direction", "amount_sold", "amount_bought", "volume_quote_stable",
        F.row_number().over(Window.partitionBy(*place).orderBy(*order)).alias("n")), "placed-trades")
    own = Window.partitionBy(*place, "trader").orderBy("n")
    following = F.lead(F.struct("n", "tx_hash", "log_index", "direction")).over(own)
    rate = F.try_divide("amount_bought", "amount_sold")
    attacks = placed.withColumn("back", following).where(
        "trader is not null and back.tx_hash <> tx_hash and back.n > n + 1 and "
        "array(direction, back.direction) in (array('0_to_1', '1_to_0'), array('1_to_0', '0_to_1'))").select(
        *place, F.col("trader").alias("attacker"), F.col("tx_hash").alias("front_tx_hash"),
        F.col("log_index").alias("front_log_index"), F.col("back.tx_hash").alias("back_tx_hash"),
        F.col("back.log_index").alias("back_log_index"), "direction", F.col("n").alias("first"),
        F.col("back.n").alias("last"), rate.alias("front_rate"))
    hit = attacks.join(placed, [*place, "direction"]).where(
        "n > first and n < last and tx_hash <> front_tx_hash and tx_hash <> back_tx_hash")
    hit = hit.withColumn("received_ratio", F.try_divide(rate, "front_rate"))
    loss = F.col("volume_quote_stable") * (F.try_divide(F.lit(1.0), "received_ratio") - 1)
    return hit.select("chain", "pool_address", "block_number", "attacker", "front_tx_hash", "front_log_index",
                      "back_tx_hash", "back_log_index", "tx_hash", "log_index", "trader", "received_ratio",
                      r6(loss).alias("loss_stable"))


def wash_trading_rings(trades: DataFrame) -> DataFrame:
    """Groups of wallets that keep undoing each other's trades in a pool, largest volume first in each.

    A trade is returned if the pool's next trade of about the same size is another wallet's,
    goes the other way and follows soon: then both wallets, taken together, hold what they
    held before.  Wallets that return each other's trades repeatedly, both ways, are linked,
    and linked wallets form a ring.  Per ring: its wallets, the trades they returned to each
    other, the stable volume of these and its share in all volume of the pool.
    ``ring_id`` is the ring's smallest address.
    """
    pool = ["chain", "pool_address"]
    scratch = Scratch(trades.sparkSession, "rings")
    # Sizes in token0, on a scale whose steps are the tolerance; a size near a step's end belongs to both steps.
    step = F.log(F.col("volume_token0")) / F.log1p(F.lit(RING_TOLERANCE))
    sized = scratch.save(trades.where("volume_token0 > 0 and trader is not null").select(
        *pool, "block_number", "log_index", "tx_hash", "trader", "direction", "volume_token0",
        F.coalesce("volume_quote_stable", F.lit(0.0)).alias("volume"), step.alias("step")), "sized")
    both = sized.select("*", F.explode(F.array(F.floor("step"), F.floor(F.col("step") + 0.5) + 0.5)).alias("size"))
    near = Window.partitionBy(*pool, "size").orderBy("block_number", "log_index", "tx_hash")
    after = F.lead(F.struct("trader", "direction", "block_number", "volume", "tx_hash", "log_index")).over(near)
    returned = both.withColumn("next", after).where(
        f"next.trader <> trader and next.block_number - block_number <= {RING_BLOCKS} and "
        "array(direction, next.direction) in (array('0_to_1', '1_to_0'), array('1_to_0', '0_to_1'))")
    soonest = Window.partitionBy(*pool, "tx_hash", "log_index").orderBy(
        "next.block_number", "next.log_index", "next.tx_hash")
    returned = returned.withColumn("_n", F.row_number().over(soonest)).where("_n = 1").select(
        *pool, "trader", F.col("next.trader").alias("partner"), (F.col("volume") + F.col("next.volume")).alias("volume"))
    pairs = returned.groupBy(*pool, F.least("trader", "partner").alias("low"),
                             F.greatest("trader", "partner").alias("high")).agg(
        F.count_if(F.col("trader") < F.col("partner")).alias("there"),
        F.count_if(F.col("trader") > F.col("partner")).alias("back"), F.sum("volume").alias("volume"))
    pairs = scratch.save(pairs.where(f"there >= {RING_RETURNS} and back >= {RING_RETURNS}"), "pairs")

    name = lambda wallet: F.concat_ws(" ", *pool, wallet)       # wallets of different pools stay apart
    roots = connected_components(pairs.select(name("low").alias("a"), name("high").alias("b")), scratch)
    of_root = pairs.join(roots, name("low") == F.col("node"))
    rings = of_root.groupBy(*pool, "root").agg(
        F.sum(F.col("there") + F.col("back")).alias("returned_trades"), F.sum("volume").alias("returned_volume"))
    sizes = roots.groupBy("root").agg(F.count("*").alias("wallets"))
    totals = sized.groupBy(*pool).agg(F.sum("volume").alias("pool_volume"))
    return rings.join(sizes, "root").join(totals, pool).select(
        *pool, F.element_at(F.split("root", " "), -1).alias("ring_id"), "wallets", "returned_trades",
        "returned_volume", F.try_divide("returned_volume", "pool_volume").alias("volume_share"))
