"""Browsable trade listings and dashboard views over the quality marts.

Listings are total orders (a distributed range-partitioned sort); the order
is part of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapgrid.operators.quality import KPI_DEFINITIONS

LISTING_COLUMNS = [
    "chain", "chain_id", "protocol", "pool", "pool_address", "block_number", "tx_hash", "log_index",
    "trader", "token_sold", "token_bought", "amount_sold", "amount_bought", "amount_sold_raw",
    "amount_bought_raw", "price_token1_per_token0", "volume_token0", "volume_quote_stable", "is_dust",
    "is_self_churn", "is_clean", "is_multi_swap_tx", "is_same_block_pool_burst",
    "is_potential_sandwich_leg", "is_orderflow_interesting", "fee_recipient", "direction", "fee_tier",
]
ORDERFLOW_COLUMNS = [
    "chain", "protocol", "pool", "pool_address", "block_number", "tx_hash", "log_index", "trader",
    "volume_quote_stable", "price_token1_per_token0", "fee_tier", "is_clean", "is_multi_swap_tx",
    "is_same_block_pool_burst", "is_potential_sandwich_leg", "is_orderflow_interesting", "direction",
    "fee_recipient",
]
FLAGGED_COLUMNS = [
    "chain", "protocol", "pool", "pool_address", "block_number", "tx_hash", "log_index", "trader",
    "volume_quote_stable", "price_token1_per_token0", "fee_tier", "multi_swap", "burst",
    "sandwich_proxy", "fee_recipient", "direction",
]


def _newest_first(block: Column, log_ascending: bool = False) -> list[Column]:
    log = F.col("log_index").asc_nulls_first() if log_ascending else F.col("log_index").desc_nulls_last()
    return [F.col("chain").asc_nulls_first(), block.desc_nulls_last(), log, F.col("tx_hash").asc_nulls_first()]


def trade_listing(trades: DataFrame) -> DataFrame:
    """Every trade, display-ready: block as text, NULL price as 0, NULL builder as ''."""
    shown = trades.withColumns({
        "price_token1_per_token0": F.coalesce(F.col("price_token1_per_token0"), F.lit(0.0)),
        "fee_recipient": F.coalesce(F.col("fee_recipient"), F.lit("")),
        "_block": F.col("block_number"),
        "block_number": F.col("block_number").cast("string"),
    })
    return shown.orderBy(*_newest_first(F.col("_block"))).select(*LISTING_COLUMNS)


def orderflow_trades(trades: DataFrame) -> DataFrame:
    """Trades with an order-flow pattern only; price stays NULL, NULL builder as ''."""
    shown = trades.where(F.col("is_orderflow_interesting") == F.lit(True)).withColumns({
        "fee_recipient": F.coalesce(F.col("fee_recipient"), F.lit("")),
        "_block": F.col("block_number"),
        "block_number": F.col("block_number").cast("string"),
    })
    return shown.orderBy(*_newest_first(F.col("_block"))).select(*ORDERFLOW_COLUMNS)


def flagged_trades(orderflow: DataFrame) -> DataFrame:
    """Order-flow trades with 0/1 pattern flags, log index ascending within a block."""
    shown = orderflow.withColumns({
        "multi_swap": F.when(F.col("is_multi_swap_tx"), 1).otherwise(0),
        "burst": F.when(F.col("is_same_block_pool_burst"), 1).otherwise(0),
        "sandwich_proxy": F.when(F.col("is_potential_sandwich_leg"), 1).otherwise(0),
        "_block": F.col("block_number").cast("bigint"),
    })
    return shown.orderBy(*_newest_first(F.col("_block"), log_ascending=True)).select(*FLAGGED_COLUMNS)


KPI_ORDER = [metric for metric, _, _ in KPI_DEFINITIONS]


def kpis_in_order(kpis: DataFrame, order=KPI_ORDER) -> DataFrame:
    """KPIs in the page's fixed order; metrics not in the order go last, by name."""
    position = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("metric"))
    rank = F.when(position > 0, position).otherwise(F.lit(len(order) + 1))
    return kpis.orderBy(rank, F.col("metric"))


def share_kpis(kpis: DataFrame) -> DataFrame:
    return kpis.where(F.col("unit") == "share").orderBy("metric")


def tests_by_name(tests: DataFrame) -> DataFrame:
    return tests.orderBy("test_name")


def sweep_by_threshold(sweep: DataFrame) -> DataFrame:
    return sweep.orderBy("dust_usdc_threshold")


def qc_views(kpis: DataFrame, tests: DataFrame, sweep: DataFrame) -> DataFrame:
    """The four dashboard views in one long table: (view, ordinal, label, value, unit)."""
    def numbered(df: DataFrame, view: str, label: Column, value: Column, unit: Column,
                 ordinal: Column) -> DataFrame:
        return df.select(F.lit(view).alias("view"), ordinal.cast("int").alias("ordinal"), label.alias("label"),
                         value.cast("double").alias("value"), unit.alias("unit"))

    position = F.array_position(F.array(*[F.lit(m) for m in KPI_ORDER]), F.col("metric"))
    kpi_view = numbered(kpis, "kpis", F.col("metric"), F.col("value"), F.col("unit"),
                        F.when(position > 0, position).otherwise(len(KPI_ORDER) + 1))
    shares = numbered(kpis.where(F.col("unit") == "share"), "shares", F.col("metric"), F.col("value"),
                      F.col("unit"), F.lit(0))
    test_view = numbered(tests, "tests", F.col("test_name"), F.col("statistic"),
                         F.lit(None).cast("string"), F.lit(0))
    sweep_view = numbered(sweep, "sweep", F.format_string("%.1f", F.col("dust_usdc_threshold")),
                          F.col("clean_rate"), F.lit("share"), F.col("dust_usdc_threshold") * 10)
    views = kpi_view.unionByName(shares).unionByName(test_view).unionByName(sweep_view)
    return views.select("view", "ordinal", "label", "value", "unit").orderBy(
        F.array_position(F.array(*[F.lit(v) for v in ("kpis", "shares", "tests", "sweep")]), F.col("view")),
        "ordinal", "label")
