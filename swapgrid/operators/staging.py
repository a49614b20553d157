"""Deduplication and typing of the swap and block stores, and block-header parsing.

The swap store is written at least once per log and may hold reorg replays of a
log at a lower block; the block store may hold refetched and reorganised
headers.  Staging reduces both to one row per natural key with exact types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapgrid.functions.frames import bounded_broadcast
from swapgrid.functions.hexint import hex_to_long

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def exact_integer(text: Column, type_name: str) -> Column:
    """Integer text to ``type_name``; non-integers and out-of-range values give NULL."""
    return F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast(type_name))


# Stored rows equal in these columns are copies of one write (at-least-once landing).
COPY_KEY = ["chain", "tx_hash", "log_index", "block_number", "ingested_date"]


def dedupe_swaps(raw_swaps: DataFrame) -> DataFrame:
    """One stored row per (chain, tx_hash, log_index): the highest block wins, then the latest write.

    Exact copies are collapsed first by a partial (map-side) hash aggregate,
    so even a swap landed millions of times reaches the shuffle as one row per
    task.  Rows equal on the copy key are copies, identical in every column, so
    a whole-row distinct collapses exactly them, with an empty aggregation
    buffer (a hash aggregate, no map-side sort).  The survivors are then
    hash-partitioned on (chain, tx_hash); every later window keyed by a
    superset of it (self-churn, multi-swap) reuses that exchange.
    """
    w = Window.partitionBy("chain", "tx_hash", "log_index").orderBy(
        F.col("block_number").desc_nulls_last(), F.col("ingested_date").desc_nulls_last())
    return (raw_swaps.distinct().repartition("chain", "tx_hash")
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def stage_swaps(raw_swaps: DataFrame) -> DataFrame:
    """Deduplicate the store and cast it to the staged swap schema."""
    return typed_swaps(dedupe_swaps(raw_swaps))


def typed_swaps(raw_swaps: DataFrame) -> DataFrame:
    """Stored rows, one by one, under the staged swap schema."""
    amount = {c: exact_integer(F.col(c), "decimal(38,0)")
              for c in ("amount0_raw", "amount1_raw", "amount_sold_raw", "amount_bought_raw")}
    return raw_swaps.select(
        "chain", F.col("chain_id").cast("int").alias("chain_id"), "protocol",
        F.lower("pool_address").alias("pool_address"),
        F.col("block_number").cast("bigint").alias("block_number"),
        F.col("log_index").cast("bigint").alias("log_index"),
        "tx_hash", F.lower("trader").alias("trader"), F.lower("sender").alias("sender"),
        "token0_symbol", "token1_symbol",
        F.col("token0_decimals").cast("int").alias("token0_decimals"),
        F.col("token1_decimals").cast("int").alias("token1_decimals"),
        amount["amount0_raw"].alias("amount0_raw"), amount["amount1_raw"].alias("amount1_raw"),
        "token_sold", "token_bought",
        amount["amount_sold_raw"].alias("amount_sold_raw"),
        amount["amount_bought_raw"].alias("amount_bought_raw"),
        F.col("sold_decimals").cast("int").alias("sold_decimals"),
        F.col("bought_decimals").cast("int").alias("bought_decimals"),
        "direction", "quote_token", F.col("quote_is_stable").cast("boolean").alias("quote_is_stable"),
        exact_integer(F.col("fee_tier").cast("string"), "int").alias("fee_tier"),
    )


def parse_block_headers(headers: DataFrame, chains: DataFrame) -> DataFrame:
    """Fetched headers to block rows: hex number and timestamp, builder falling back to the miner."""
    chain_ids = bounded_broadcast(
        chains.select(F.col("name").alias("chain"), F.col("chain_id").cast("int").alias("chain_id")))
    recipient = F.when(F.col("feeRecipient").isNotNull() & (F.col("feeRecipient") != ""),
                       F.col("feeRecipient")).otherwise(F.col("miner"))
    return headers.join(chain_ids, "chain", "left").select(
        "chain", "chain_id",
        hex_to_long(F.col("number")).alias("block_number"),
        F.lower(recipient).alias("fee_recipient"),
        F.col("hash").alias("block_hash"),
        hex_to_long(F.col("timestamp")).alias("timestamp"),
    )


def swap_block_keys(raw_swaps: DataFrame) -> DataFrame:
    """Distinct non-NULL (chain, block_number) pairs of stored swaps."""
    return (raw_swaps.select("chain", "block_number")
            .where(F.col("block_number").isNotNull()).distinct())


def swap_blocks(raw_swaps: DataFrame, headers: DataFrame) -> DataFrame:
    """Fetched headers of blocks that hold at least one stored swap, repeats kept."""
    parsed = headers.withColumn("block_number", hex_to_long(F.col("number")))
    return parsed.join(swap_block_keys(raw_swaps), ["chain", "block_number"], "left_semi").select(
        "chain", "number", "block_number", "feeRecipient", "miner", "hash", "timestamp")


def _latest_block_row(blocks: DataFrame) -> DataFrame:
    w = Window.partitionBy("chain", "block_number").orderBy(
        F.col("timestamp").desc_nulls_last(), F.col("block_hash").asc_nulls_last(),
        F.col("fee_recipient").asc_nulls_last())
    return (blocks.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def dedupe_blocks(blocks: DataFrame) -> DataFrame:
    """One block row per (chain, block_number): latest timestamp, NULLs last, then smallest hash."""
    return _latest_block_row(blocks).select(
        "chain", "chain_id", "block_number", "fee_recipient", "block_hash",
        F.col("timestamp").alias("block_timestamp"))


def stage_blocks(blocks: DataFrame) -> DataFrame:
    """Deduplicated, typed block table with lower-cased fee recipient."""
    typed = blocks.select(
        "chain", F.col("chain_id").cast("int").alias("chain_id"),
        F.col("block_number").cast("bigint").alias("block_number"),
        F.lower("fee_recipient").alias("fee_recipient"), "block_hash",
        F.col("timestamp").cast("bigint").alias("timestamp"))
    return dedupe_blocks(typed)
