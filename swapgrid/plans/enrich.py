"""The enrich run: write the parsed headers of swap blocks as each chain's block table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapgrid.operators import staging
from swapgrid.sources import stores


def block_store_rows(raw_swaps: DataFrame, headers: DataFrame, chains: DataFrame) -> DataFrame:
    """Parsed headers of blocks that hold a stored swap, repeats kept (staging deduplicates)."""
    return staging.parse_block_headers(staging.swap_blocks(raw_swaps, headers).drop("block_number"), chains)


def enrich_blocks(spark: SparkSession, raw_swaps: DataFrame, headers: DataFrame, chains: DataFrame,
                  block_store: str) -> DataFrame:
    """Write every chain's block rows (replacing only those chains) and read the store back."""
    stores.write_blocks(block_store_rows(raw_swaps, headers, chains), block_store)
    return stores.read_raw_blocks(spark, block_store)
