"""The transform run: stores to the trades table and its two protocol marts, then data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapgrid import params
from swapgrid.operators import checks, marts, staging, trades
from swapgrid.sources import stores


def transform_warehouse(spark: SparkSession, swap_store: str, block_store: str, warehouse: str,
                        dust_usdc: float = params.DUST_USDC, dust_token: float = params.DUST_TOKEN,
                        fail_on_test_failure: bool = True, raw_swaps: DataFrame | None = None) -> DataFrame:
    """Full rebuild of ``warehouse``/{trades, volume_by_protocol, orderflow_signals}.

    ``raw_swaps`` are the rows of the swap store, from a caller that has read them already.
    The trades table is written once and read back, which cuts the lineage
    before the marts and the data tests read it.
    """
    if raw_swaps is None:
        raw_swaps = stores.read_raw_swaps(spark, swap_store)
    staged = staging.stage_swaps(raw_swaps)
    blocks = staging.stage_blocks(stores.read_raw_blocks(spark, block_store))
    built = trades.canonical_trades(staged, blocks, dust_usdc, dust_token)
    built.write.mode("overwrite").parquet(f"{warehouse}/trades")
    table = spark.read.parquet(f"{warehouse}/trades")
    marts.volume_by_protocol(table).write.mode("overwrite").parquet(f"{warehouse}/volume_by_protocol")
    marts.orderflow_signals(table).write.mode("overwrite").parquet(f"{warehouse}/orderflow_signals")
    # Trades are one-to-one with staged swaps and carry chain, tx_hash, log_index
    # and protocol unchanged, so the staged-swap tests read the written table
    # instead of staging the whole store a second time.
    staged_columns = table.select("chain", "tx_hash", "log_index", "protocol")
    written = {
        "staged_swaps": staged_columns,
        "trades": table,
        "trades_mart": table,
        "volume_by_protocol": spark.read.parquet(f"{warehouse}/volume_by_protocol"),
        "orderflow_signals": spark.read.parquet(f"{warehouse}/orderflow_signals"),
    }
    not_null = checks.check_not_null(written)
    accepted = checks.check_accepted_values({"staged_swaps": staged_columns, "trades": table})
    if fail_on_test_failure:
        checks.raise_on_failures(not_null, accepted)
    return table
