"""Protocol marts and their one-row totals.

Every mart is a hash aggregate with a partial (map-side) step, so a shuffle
moves one row per group and task, however large the trade table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapgrid.functions.frames import count_if
from swapgrid.functions.rounding import r4


def _vol() -> Column:
    return F.col("volume_quote_stable")



def _flag(name: str) -> Column:
    return F.col(name) == F.lit(True)


def volume_by_protocol(trades: DataFrame) -> DataFrame:
    """Counts, noise counts, total and clean stable volume (NULL when nothing to sum), block range."""
    return trades.groupBy("chain", "protocol").agg(
        F.count(F.lit(1)).alias("trade_count"),
        count_if(_flag("is_clean")).alias("clean_trade_count"),
        count_if(_flag("is_dust")).alias("dust_trade_count"),
        count_if(_flag("is_self_churn")).alias("self_churn_trade_count"),
        F.sum(_vol()).alias("volume_quote_stable"),
        F.sum(F.when(_flag("is_clean"), _vol())).alias("clean_volume_quote_stable"),
        F.min("block_number").alias("min_block"),
        F.max("block_number").alias("max_block"),
    )


def orderflow_signals(trades: DataFrame) -> DataFrame:
    """Order-flow pattern counts, volumes (0 when empty) and rates per chain and protocol."""
    agg = trades.groupBy("chain", "protocol").agg(
        F.count(F.lit(1)).alias("trade_count"),
        count_if(_flag("is_multi_swap_tx")).alias("multi_swap_trades"),
        count_if(_flag("is_same_block_pool_burst")).alias("burst_trades"),
        count_if(_flag("is_potential_sandwich_leg")).alias("sandwich_proxy_trades"),
        count_if(_flag("is_orderflow_interesting")).alias("interesting_trades"),
        count_if(_flag("is_clean")).alias("clean_trades"),
        F.coalesce(F.sum(_vol()), F.lit(0.0)).alias("total_volume_quote_stable"),
        F.coalesce(F.sum(F.when(_flag("is_clean"), _vol())), F.lit(0.0)).alias("clean_volume_quote_stable"),
        F.coalesce(F.sum(F.when(_flag("is_orderflow_interesting"), _vol())), F.lit(0.0))
        .alias("interesting_volume_quote_stable"),
    )
    return agg.withColumns({
        "interesting_trade_rate": r4(F.col("interesting_trades") / F.col("trade_count")),
        "interesting_volume_share": F.when(
            F.col("total_volume_quote_stable") != 0,
            r4(F.col("interesting_volume_quote_stable") / F.col("total_volume_quote_stable"))),
    })


def noise_summary(trades: DataFrame) -> DataFrame:
    """Dashboard noise table: counts and stable volumes per chain and protocol, 0 when empty."""
    return trades.groupBy("chain", "protocol").agg(
        F.count(F.lit(1)).alias("trades"),
        count_if(_flag("is_clean")).alias("clean_trades"),
        count_if(_flag("is_dust")).alias("dust_trades"),
        count_if(_flag("is_self_churn")).alias("self_churn_trades"),
        F.coalesce(F.sum(_vol()), F.lit(0.0)).alias("volume_stable"),
        F.coalesce(F.sum(F.when(_flag("is_clean"), _vol())), F.lit(0.0)).alias("clean_volume_stable"),
    )


def volume_totals(volume_mart: DataFrame) -> DataFrame:
    return volume_mart.agg(
        F.sum("trade_count").alias("trades"),
        F.sum("clean_trade_count").alias("clean_trades"),
        F.sum("volume_quote_stable").alias("volume_stable"),
        F.sum("clean_volume_quote_stable").alias("clean_volume_stable"),
    )


def trade_stats(trades: DataFrame) -> DataFrame:
    return trades.agg(
        F.count(F.lit(1)).alias("trade_rows"),
        count_if(_flag("is_clean")).alias("clean_rows"),
        count_if(_flag("is_dust")).alias("dust_rows"),
        count_if(_flag("is_self_churn")).alias("self_churn_rows"),
        F.sum(_vol()).alias("volume_stable"),
        F.sum(F.when(_flag("is_clean"), _vol())).alias("clean_volume_stable"),
    )


def signal_totals(signals: DataFrame) -> DataFrame:
    return signals.agg(
        F.sum("trade_count").alias("trades"),
        F.sum("interesting_trades").alias("interesting_trades"),
        F.sum("sandwich_proxy_trades").alias("sandwich_proxy_trades"),
        F.sum("interesting_volume_quote_stable").alias("interesting_volume"),
        F.sum("clean_volume_quote_stable").alias("clean_volume"),
        F.sum("total_volume_quote_stable").alias("total_volume"),
    )


def rank_protocols(mart: DataFrame, by: str) -> DataFrame:
    """Rows of a (chain, protocol) mart ranked by ``by`` descending, NULLs last.

    A mart holds one row per chain and protocol of the pool catalogue, so the
    single ordered window runs over a catalogue-sized table.
    """
    order = [F.col(by).desc_nulls_last(), F.col("chain").asc_nulls_last(), F.col("protocol").asc_nulls_last()]
    ranked = mart.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.orderBy(*order)


def pool_hourly_volume(trades: DataFrame) -> DataFrame:
    """Per chain, pool and UTC hour (epoch seconds of the hour start; NULL when the block time is
    unknown): trades, stable volume (NULL when nothing to sum), clean volume and order-flow trades."""
    hour = (F.floor(F.col("block_timestamp") / 3600) * 3600).cast("bigint")
    return trades.groupBy("chain", "pool_address", "pool", hour.alias("hour_epoch")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(_vol()).alias("volume_quote_stable"),
        F.sum(F.when(_flag("is_clean"), _vol())).alias("clean_volume_quote_stable"),
        count_if(_flag("is_orderflow_interesting")).alias("interesting_trades"),
    )


def pool_price_drift(trades: DataFrame) -> DataFrame:
    """Per chain, pool and UTC hour: the least and greatest trade price, their difference and ratio.

    A wide spread flags a thin or manipulated pool.  ``clean_spread_ratio`` leaves
    dust and self-churn out.  The hour is NULL when the block time is unknown, and
    prices are NULL when no trade has one.
    """
    # Built from whole hours since 1970, so the session's time zone has no part in it.
    hour = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, cast(block_timestamp div 3600 as int))")
    price = F.col("price_token1_per_token0")
    clean = F.when(_flag("is_clean"), price)
    return trades.groupBy("chain", "pool_address", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("trades"), F.count(price).alias("priced_trades"),
        F.min(price).alias("low_price"), F.max(price).alias("high_price"),
        (F.max(price) - F.min(price)).alias("price_spread"),
        F.try_divide(F.max(price), F.min(price)).alias("spread_ratio"),
        F.try_divide(F.max(clean), F.min(clean)).alias("clean_spread_ratio"))


def builder_orderflow_rates(trades: DataFrame) -> DataFrame:
    """Per chain and block builder ('unknown' when the block is unknown): trades, order-flow and
    sandwich-leg counts, their rates (r4) and stable volume (0 when none)."""
    builder = F.coalesce(F.col("fee_recipient"), F.lit("unknown"))
    agg = trades.groupBy("chain", builder.alias("builder")).agg(
        F.count(F.lit(1)).alias("trades"),
        count_if(_flag("is_orderflow_interesting")).alias("interesting_trades"),
        count_if(_flag("is_potential_sandwich_leg")).alias("sandwich_legs"),
        F.coalesce(F.sum(_vol()), F.lit(0.0)).alias("volume_quote_stable"),
    )
    return agg.withColumns({
        "interesting_rate": r4(F.col("interesting_trades") / F.col("trades")),
        "sandwich_rate": r4(F.col("sandwich_legs") / F.col("trades")),
    })


def trader_churn_ranking(trades: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` traders per chain by self-churn trades (then multi-swap trades, then address).

    Per (chain, trader) counts are a partial aggregate; the per-chain ranking is
    a row_number filter, which Spark turns into a partial group limit before
    the shuffle, so a chain with millions of traders ships at most ``top`` rows
    per task.  The limit is the report's purpose: a top-k list.
    """
    per_trader = trades.groupBy("chain", "trader").agg(
        F.count(F.lit(1)).alias("trades"),
        count_if(_flag("is_self_churn")).alias("self_churn_trades"),
        count_if(_flag("is_multi_swap_tx")).alias("multi_swap_trades"),
        F.coalesce(F.sum(_vol()), F.lit(0.0)).alias("volume_quote_stable"),
    )
    order = [F.col("self_churn_trades").desc(), F.col("multi_swap_trades").desc(), F.col("trader").asc()]
    ranked = per_trader.withColumn("rank", F.row_number().over(Window.partitionBy("chain").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("int"))


def transaction_routes(trades: DataFrame) -> DataFrame:
    """Token path of every transaction with two or more trades, and what a closed path returned.

    Trades are taken in log order.  A route is linked if each trade sells what the
    one before it bought; unlinked ones have no path.  A linked route that ends in
    its first token is a cycle, and ``return_ratio`` is what came back over what
    went in.  A group is one transaction, which a block bounds.
    """
    steps = F.array_sort(F.collect_list(F.struct(
        "log_index", "token_sold", "token_bought", "amount_sold", "amount_bought",
        (F.col("direction") == "unknown").alias("unknown"))))
    routes = trades.where("is_multi_swap_tx").groupBy("chain", "tx_hash").agg(
        F.count(F.lit(1)).alias("swaps"), F.count_distinct("pool_address").alias("pools"), steps.alias("steps"))
    first, last = F.get("steps", 0), F.element_at("steps", -1)
    joints = F.zip_with(F.slice("steps", 1, F.size("steps") - 1), F.slice("steps", 2, F.size("steps")),
                        lambda a, b: F.coalesce(a["token_bought"] == b["token_sold"], F.lit(False)))
    known = ~F.exists("steps", lambda s: F.coalesce(s["unknown"], F.lit(False)))
    routes = routes.withColumn("is_linked", known & F.forall(joints, lambda same: same))
    cycle = F.col("is_linked") & F.coalesce(first["token_sold"] == last["token_bought"], F.lit(False))
    return routes.select(
        "chain", "tx_hash", "swaps", "pools", "is_linked",
        F.when(F.col("is_linked"), F.concat(F.array(first["token_sold"]), F.col("steps.token_bought"))).alias("path"),
        cycle.alias("is_cycle"),
        F.when(cycle, F.try_divide(last["amount_bought"], first["amount_sold"])).alias("return_ratio"))
