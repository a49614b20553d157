"""Stable-coin values of trades, and what later prices say about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapgrid.functions.rounding import r6

#: Blocks bound the trades in a range, so a range of one token fits a task whatever the history's length.
RANGE_BLOCKS = 2_000
#: Seconds between a trade and the price that judges it.
MARKOUT_SECONDS = 300


def carry_forward(rows: DataFrame, keys: list[str], value: str, order: list[str], span: int = RANGE_BLOCKS,
                  backward: bool = False) -> DataFrame:
    """Fill each NULL ``value`` with the latest earlier one of the same ``keys``, however old.

    With ``backward`` it is the first later one.  ``order`` starts with a number, such as a
    block or a time, and rows are cut into ranges of ``span`` of it.  The last value of
    every range is carried to the ranges after it, where it enters as a row in front; then
    each range is filled on its own.  So no window spans a key's history.
    """
    ranged = rows.withColumn("_range", F.coalesce(F.floor(F.col(order[0]) / span), F.lit(-1)))
    rising, falling = [F.col(c).asc_nulls_first() for c in order], [F.col(c).desc_nulls_last() for c in order]
    onward = F.col("_range").desc() if backward else F.col("_range").asc()
    if backward:
        rising, falling = falling, rising
    latest = Window.partitionBy(*keys, "_range").orderBy(F.col(value).isNull(), *falling)
    last = ranged.withColumn("_n", F.row_number().over(latest)).where("_n = 1").select(*keys, "_range", value)
    before = Window.partitionBy(*keys).orderBy(onward).rowsBetween(Window.unboundedPreceding, -1)
    carried = last.withColumn(value, F.last(value, ignorenulls=True).over(before)).where(F.col(value).isNotNull())
    entries = ranged.withColumn("_own", F.lit(True)).unionByName(
        carried.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    passed = Window.partitionBy(*keys, "_range").orderBy("_own", *rising)
    return (entries.withColumn(value, F.last(value, ignorenulls=True).over(passed))
            .where("_own").select(rows.columns))


def _other_side(quote_token: Column, of_token0: str, of_token1: str) -> Column:
    return F.when(quote_token == "token0", F.col(of_token1)).when(quote_token == "token1", F.col(of_token0))


def value_trades(trades: DataFrame) -> DataFrame:
    """``stable_value`` of every labelled swap and where it comes from (``value_source``).

    A trade with a stable side is worth that side ('pool').  Such trades, if clean, also
    price the pool's other token.  Any other trade is worth what it sold, or failing that
    what it bought, at the token's latest earlier price on the chain ('sold', 'bought').
    Both columns are NULL where no price is known.  ``trades`` is read several times.
    """
    key = ["chain", "tx_hash", "log_index"]
    order = ["block_number", "log_index", "tx_hash"]
    volume = F.col("volume_quote_stable")
    prices = trades.where(F.col("is_clean") & (volume > 0) & (F.col("amount0_abs") > 0) & (F.col("amount1_abs") > 0))
    prices = prices.select(
        "chain", *order, _other_side(F.col("quote_token"), "token0_symbol", "token1_symbol").alias("token"),
        (volume / _other_side(F.col("quote_token"), "amount0_abs", "amount1_abs")).alias("price"))
    wanted = trades.where(volume.isNull()).select("chain", *order, F.explode(F.array(
        F.struct(F.lit("sold").alias("side"), F.col("token_sold").alias("token"), F.col("amount_sold").alias("amount")),
        F.struct(F.lit("bought").alias("side"), F.col("token_bought").alias("token"),
                 F.col("amount_bought").alias("amount")))).alias("leg")).select("chain", *order, "leg.*")
    priced = carry_forward(wanted.unionByName(prices.where("token is not null"), allowMissingColumns=True),
                           ["chain", "token"], "price", order).where("side is not null")
    worth = F.when(F.col("token").isNotNull(), F.col("amount") * F.col("price"))
    legs = priced.groupBy(*key).agg(F.max(F.when(F.col("side") == "sold", worth)).alias("sold"),
                                    F.max(F.when(F.col("side") == "bought", worth)).alias("bought"))
    source = F.when(F.col("sold").isNotNull(), F.lit("sold")).when(F.col("bought").isNotNull(), F.lit("bought"))
    return (trades.where(volume.isNotNull())
            .select(*key, volume.alias("stable_value"), F.lit("pool").alias("value_source"))
            .unionByName(legs.select(*key, F.coalesce("sold", "bought").alias("stable_value"),
                                     source.alias("value_source"))))


def trade_markouts(trades: DataFrame, seconds: int = MARKOUT_SECONDS) -> DataFrame:
    """What each trade gained or lost against its pool's price some minutes later.

    ``trades`` are labelled swaps with ``block_timestamp``.  The later price is that of the
    first clean trade of the pool at least ``seconds`` after the trade.  ``markout_ratio``
    is what was bought, turned back into the sold token at that price, over what was sold:
    above 1 the trader gained.  ``markout_stable`` is the gain in the stable quote token.
    """
    key, pool = ["chain", "tx_hash", "log_index"], ["chain", "pool_address"]
    price, at = F.col("price_token1_per_token0"), F.col("block_timestamp")
    amounts = ["direction", "amount_sold", "amount_bought", "quote_token", "volume_quote_stable"]
    rows = trades.select(*key, "pool_address", "block_number", at.alias("traded_at"), *amounts,
                         (at + seconds).alias("time"), F.lit(0).alias("is_price"))
    prices = trades.where(F.col("is_clean") & price.isNotNull() & at.isNotNull()).select(
        *key, "pool_address", "block_number", at.alias("time"), F.lit(1).alias("is_price"),
        F.struct(price.alias("price"), at.alias("time")).alias("later"))
    judged = carry_forward(
        rows.where("time is not null").unionByName(prices, allowMissingColumns=True), pool, "later",
        ["time", "is_price", "block_number", "log_index", "tx_hash"], span=3600, backward=True).where("is_price = 0")
    judged = judged.unionByName(rows.where("time is null"), allowMissingColumns=True)

    later, sold, bought = F.col("later.price"), F.col("amount_sold"), F.col("amount_bought")
    sells_0 = F.col("direction") == "0_to_1"
    known = F.col("direction").isin("0_to_1", "1_to_0")
    back = F.when(sells_0, F.try_divide(bought, later)).when(known, bought * later)
    ratio = F.try_divide(back, sold)
    gain = back - sold                                              # in the sold token
    in_quote = (F.when(sells_0 == (F.col("quote_token") == "token0"), gain)
                .when(sells_0, gain * later).otherwise(F.try_divide(gain, later)))
    valued = ratio.isNotNull() & F.col("volume_quote_stable").isNotNull()
    return judged.select(*key, later.alias("later_price"), (F.col("later.time") - F.col("traded_at")).alias("delay_s"),
                         ratio.alias("markout_ratio"), F.when(valued, r6(in_quote)).alias("markout_stable"))
