"""The canonical trade table: one labelled row per deduplicated stored swap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid import params
from swapgrid.operators import labels
from swapgrid.schemas import TRADE_COLUMNS


def attach_fee_recipient(swaps: DataFrame, staged_blocks: DataFrame, with_timestamp: bool = False) -> DataFrame:
    """Left match on (chain, block_number); NULL fee_recipient when the block is unknown.

    No broadcast hint: the block table grows with history.  AQE turns the join
    into a broadcast at run time only when the measured block side is small.
    """
    columns = ["chain", "block_number", "fee_recipient"] + (["block_timestamp"] if with_timestamp else [])
    return swaps.join(staged_blocks.select(*columns), ["chain", "block_number"], "left")


def price_swaps(staged: DataFrame, dust_usdc: float = params.DUST_USDC,
                dust_token: float = params.DUST_TOKEN) -> DataFrame:
    """What a swap says on its own: amounts, price, volumes and the dust flag."""
    df = labels.quote_volume(labels.trade_price(labels.scale_amounts(staged)))
    return df.withColumn("is_dust", labels.dust_flag(dust_usdc, dust_token))


def with_published_names(df: DataFrame) -> DataFrame:
    """Add the pool's display name and the block time, which is always NULL."""
    return df.withColumns({
        "pool": F.concat(F.col("token0_symbol"), F.lit("/"), F.col("token1_symbol")),
        "block_time": F.lit(None).cast("timestamp_ntz"),
    })


def label_staged_swaps(staged: DataFrame, dust_usdc: float = params.DUST_USDC,
                       dust_token: float = params.DUST_TOKEN) -> DataFrame:
    """Amounts, price, volumes and all labels over staged swaps (non-strict self-churn).

    ``staged`` arrives hash-partitioned on (chain, tx_hash) from deduplication,
    so the self-churn and multi-swap windows add no exchange; one more exchange
    on (chain, block_number) serves the burst and sandwich windows and the
    block join.
    """
    df = labels.with_self_churn(price_swaps(staged, dust_usdc, dust_token), strict=False)
    df = labels.with_multi_swap(df)
    df = df.repartition("chain", "block_number")
    df = labels.with_block_pool_flags(df)
    return labels.with_outcome_flags(df)


def canonical_trades(staged_swaps: DataFrame, staged_blocks: DataFrame | None,
                     dust_usdc: float = params.DUST_USDC,
                     dust_token: float = params.DUST_TOKEN, with_block_timestamp: bool = False) -> DataFrame:
    """34 columns in the published order; no staged swap is dropped and no flag is NULL.

    ``with_block_timestamp`` appends the staged block's epoch-second timestamp
    (NULL when the block is unknown) from the same join.  With
    ``staged_blocks=None`` the block join is skipped and ``fee_recipient`` is
    NULL: for a consumer that never reads the builder this is the same table
    at the cost of one scan, one shuffle and one join less, since a left join
    on the block key never adds or drops a trade.
    """
    df = label_staged_swaps(staged_swaps, dust_usdc, dust_token)
    if staged_blocks is None:
        df = df.withColumns({"fee_recipient": F.lit(None).cast("string"),
                             "block_timestamp": F.lit(None).cast("bigint")})
    else:
        df = attach_fee_recipient(df, staged_blocks, with_timestamp=with_block_timestamp)
    return with_published_names(df).select(*TRADE_COLUMNS, *(["block_timestamp"] if with_block_timestamp else []))
