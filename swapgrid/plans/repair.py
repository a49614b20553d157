"""The repair run: rewrite the swap store without redundant copies and with complete quote settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapgrid.functions.frames import bounded_broadcast
from swapgrid.operators import staging
from swapgrid.sources import stores


def fill_from_catalogue(swaps: DataFrame, pools: DataFrame) -> DataFrame:
    """Fill a missing quote token or fee tier with the catalogue's, unless it names none or several.

    Rows written before these columns existed lack them, and without a quote token a
    trade has no stable volume.  A stored value always stays.
    """
    fields = {"quote_token": F.col("quote_token"), "fee_tier": F.col("fee_tier").cast("string")}
    known = pools.groupBy("chain", F.lower("address").alias("_address")).agg(
        *[F.when(F.min(value) == F.max(value), F.min(value)).alias(f"_{name}") for name, value in fields.items()])
    filled = swaps.withColumn("_address", F.lower("pool_address")).join(
        bounded_broadcast(known), ["chain", "_address"], "left")
    return filled.withColumns({name: F.coalesce(name, f"_{name}") for name in fields}).select(swaps.columns)


def repair_swap_store(spark: SparkSession, store: str, pools: DataFrame) -> DataFrame:
    """Rewrite the store with one complete row for each swap, and read it back.

    Readers see the old store until the new one is written.  Repairing twice changes nothing.
    """
    swaps = staging.dedupe_swaps(stores.read_raw_swaps(spark, store))
    stores.replace_swap_store(fill_from_catalogue(swaps, pools), store)
    return stores.read_raw_swaps(spark, store)
