"""Noise and order-flow labels, written once and shared by every job.

Labels never drop rows; each adds boolean columns that are never NULL.

- dust:         stable volume under ``dust_usdc`` or both amounts under ``dust_token``
- self-churn:   one trader swapping both ways in one pool within one transaction
- multi-swap:   a transaction with two or more swaps (any pool of its chain)
- burst:        a block and pool with two or more swaps from two or more transactions
- sandwich leg: part of an A, B, A run of adjacent known directions in a block and pool

Windows are keyed by one transaction or by one block and pool, so every window
partition is bounded by what fits in a block, whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapgrid import params
from swapgrid.schemas import LABEL_COLUMNS

KNOWN = list(params.KNOWN_DIRECTIONS)


def scale_amounts(staged: DataFrame) -> DataFrame:
    """Human amounts: raw / 10^decimals as doubles; the two pool legs unsigned."""
    def scaled(raw: str, decimals: str) -> Column:
        return F.col(raw).cast("double") / F.pow(F.lit(10.0), F.col(decimals).cast("double"))
    return staged.withColumns({
        "amount_sold": scaled("amount_sold_raw", "sold_decimals"),
        "amount_bought": scaled("amount_bought_raw", "bought_decimals"),
        "amount0_abs": F.abs(scaled("amount0_raw", "token0_decimals")),
        "amount1_abs": F.abs(scaled("amount1_raw", "token1_decimals")),
    })


def trade_price(df: DataFrame) -> DataFrame:
    """price_token1_per_token0 = amount1_abs / amount0_abs when both are above 0."""
    return df.withColumn(
        "price_token1_per_token0",
        F.when((F.col("amount0_abs") > 0) & (F.col("amount1_abs") > 0),
               F.col("amount1_abs") / F.col("amount0_abs")))


def quote_volume(df: DataFrame) -> DataFrame:
    """volume_token0 and, for stable-quoted pools, the stable side's volume."""
    stable = F.col("quote_is_stable") == F.lit(True)
    return df.withColumns({
        "volume_token0": F.col("amount0_abs"),
        "volume_quote_stable": F.when(stable & (F.col("quote_token") == "token0"), F.col("amount0_abs"))
                                .when(stable & (F.col("quote_token") == "token1"), F.col("amount1_abs")),
    })


def dust_flag(dust_usdc: float = params.DUST_USDC, dust_token: float = params.DUST_TOKEN,
              volume: str = "volume_quote_stable") -> Column:
    """Strict comparisons; NULL or NaN operands make their condition false."""
    vol = F.col(volume)
    stable_dust = ((F.col("quote_is_stable") == F.lit(True)) & vol.isNotNull() & ~F.isnan(vol)
                   & (vol < F.lit(dust_usdc)))
    micro = (F.col("amount_sold") < F.lit(dust_token)) & (F.col("amount_bought") < F.lit(dust_token))
    return F.coalesce(stable_dust, F.lit(False)) | F.coalesce(micro, F.lit(False))


def with_self_churn(df: DataFrame, strict: bool, keys=("chain", "tx_hash", "pool_address", "trader"),
                    detail: bool = False) -> DataFrame:
    """is_self_churn per (chain, tx_hash, pool_address, trader).

    Non-strict: two or more swaps and two or more distinct non-NULL directions
    ('unknown' counts), and the row's own direction is known.  Strict: the
    group holds both known directions.
    """
    w = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(w)
    own_known = F.coalesce(F.col("direction").isin(*KNOWN), F.lit(False))
    if strict:
        both = (F.max((F.col("direction") == KNOWN[0]).cast("int")).over(w) == 1) & \
               (F.max((F.col("direction") == KNOWN[1]).cast("int")).over(w) == 1)
        df = df.withColumn("is_self_churn", F.coalesce((n >= 2) & both & own_known, F.lit(False)))
        return df
    distinct = F.size(F.collect_set("direction").over(w)).cast("bigint")
    df = df.withColumns({"swaps_in_tx_pool": n, "distinct_directions": distinct})
    df = df.withColumn("is_self_churn", F.coalesce(
        (F.col("swaps_in_tx_pool") >= 2) & (F.col("distinct_directions") >= 2) & own_known, F.lit(False)))
    if not detail:
        df = df.drop("swaps_in_tx_pool", "distinct_directions")
    return df


def with_multi_swap(df: DataFrame, keys=("chain", "tx_hash")) -> DataFrame:
    w = Window.partitionBy(*keys)
    df = df.withColumn("same_tx_swap_count", F.count(F.lit(1)).over(w))
    return df.withColumn("is_multi_swap_tx", F.col("same_tx_swap_count") >= 2)


def _burst_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("is_same_block_pool_burst",
                         (F.col("same_block_pool_swap_count") >= 2) & (F.col("same_block_pool_tx_count") >= 2))


def _sandwich_middle(direction: Column, prev: Column, nxt: Column) -> Column:
    return F.coalesce(direction.isin(*KNOWN) & prev.isin(*KNOWN) & (prev == nxt) & (prev != direction),
                      F.lit(False))


def with_block_pool_flags(df: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Burst counts and sandwich legs over (chain, block_number, pool_address).

    Both share one exchange on (chain, block_number) and one sort; the later
    join to blocks on (chain, block_number) reuses that partitioning.
    """
    keys = ["chain", "block_number", "pool_address"]
    order = order or [F.col("log_index").asc_nulls_first(), F.col("tx_hash").asc_nulls_first()]
    group = Window.partitionBy(*keys)
    ordered = Window.partitionBy(*keys).orderBy(*order)
    df = df.withColumns({
        "same_block_pool_swap_count": F.count(F.lit(1)).over(group),
        "same_block_pool_tx_count": F.size(F.collect_set("tx_hash").over(group)).cast("bigint"),
        "_middle": _sandwich_middle(F.col("direction"), F.lag("direction").over(ordered),
                                    F.lead("direction").over(ordered)),
    })
    df = df.withColumn("is_potential_sandwich_leg",
                       F.col("_middle") | F.coalesce(F.lag("_middle").over(ordered), F.lit(False))
                       | F.coalesce(F.lead("_middle").over(ordered), F.lit(False)))
    return _burst_flag(df.drop("_middle"))


def with_outcome_flags(df: DataFrame) -> DataFrame:
    """is_clean and is_orderflow_interesting from the component flags."""
    return df.withColumns({
        "is_clean": ~F.col("is_dust") & ~F.col("is_self_churn"),
        "is_orderflow_interesting": F.coalesce(
            F.col("is_multi_swap_tx") | F.col("is_same_block_pool_burst")
            | F.col("is_potential_sandwich_leg") | F.col("is_self_churn"), F.lit(False)),
    })


# Copies of one exported row are regenerated in slices of this many rows.
COPY_SLICE = 4096


def _sandwich_copies(df: DataFrame, order: list[Column]) -> DataFrame:
    """Flagged sandwich copies per distinct row (``_k`` of its ``_m`` copies).

    Copies of a row sit next to each other in (block, pool) order.  A row with
    two or more copies cannot be a run's middle (a neighbour has its own
    direction), so only its first copy (after a middle) and its last copy
    (before a middle) can be flagged; a single copy is flagged when it or a
    neighbour is a middle.
    """
    keys = ["chain", "block_number", "pool_address"]
    w = Window.partitionBy(*keys).orderBy(*order)
    df = df.withColumn("_mid", (F.col("_m") == 1) & _sandwich_middle(
        F.col("direction"), F.lag("direction").over(w), F.lead("direction").over(w)))
    prev_mid = F.coalesce(F.lag("_mid").over(w), F.lit(False))
    next_mid = F.coalesce(F.lead("_mid").over(w), F.lit(False))
    single = F.when(F.col("_mid") | prev_mid | next_mid, 1).otherwise(0)
    several = prev_mid.cast("int") + next_mid.cast("int")
    return df.withColumn("_k", F.when(F.col("_m") == 1, single).otherwise(several).cast("bigint")).drop("_mid")


def regenerate_copies(df: DataFrame, flag: str = "is_potential_sandwich_leg") -> DataFrame:
    """Turn (row, _m copies, _k flagged) back into _m rows, the first _k with ``flag`` true.

    Copies come back in slices of COPY_SLICE, so no row ever carries an array
    larger than one slice, however many times it was repeated.
    """
    last_slice = F.floor((F.col("_m") - 1) / COPY_SLICE).cast("int")
    df = df.select("*", F.explode(F.sequence(F.lit(0), last_slice)).alias("_slice"))
    start = F.col("_slice").cast("bigint") * COPY_SLICE
    in_slice = F.least(F.lit(COPY_SLICE).cast("bigint"), F.col("_m") - start)
    flagged = F.greatest(F.lit(0).cast("bigint"), F.least(in_slice, F.col("_k") - start))
    copies = F.concat(F.array_repeat(F.lit(True), flagged.cast("int")),
                      F.array_repeat(F.lit(False), (in_slice - flagged).cast("int")))
    return df.select("*", F.explode(copies).alias(flag)).drop("_slice")


def annotate_trades(trades: DataFrame, dust_usdc: float = params.DUST_USDC,
                    dust_token: float = params.DUST_TOKEN, peers: bool = False) -> DataFrame:
    """Add the ten label columns to trades that already carry human amounts.

    Strict self-churn; repeats count as separate trades; rows without a block
    group together for burst counts and take no part in sandwiches; a NULL log
    index sorts as 0.

    Exact repeats are first collapsed into (row, multiplicity) by a partial
    aggregate, so a row repeated any number of times reaches every shuffle and
    window as one row; counts sum the multiplicities, and the copies are
    regenerated at the end.  Rows without a block may form one large group, so
    their burst counts come from a two-level aggregate joined back instead of a
    window (one stats row per chain and pool; AQE broadcasts it when small).
    With ``peers``, the output also carries ``peer_count`` and
    ``has_reverse_peer`` of each row's (chain, tx_hash, pool_address, trader)
    group, from the same window.
    """
    base = trades
    if "amount_sold" not in base.columns:
        base = base.withColumn("amount_sold", F.lit(0.0))
    if "amount_bought" not in base.columns:
        base = base.withColumn("amount_bought", F.lit(0.0))
    if "quote_is_stable" not in base.columns:
        base = base.withColumn("quote_is_stable", F.lit(True))
    if "volume_quote_stable" not in base.columns:
        base = base.withColumn("volume_quote_stable", F.lit(None).cast("double"))
    columns = base.columns
    distinct = base.groupBy(*columns).agg(F.count(F.lit(1)).alias("_m"))

    placed = distinct.where(F.col("block_number").isNotNull()).repartition("chain", "block_number")
    group = Window.partitionBy("chain", "block_number", "pool_address")
    placed = placed.withColumns({
        "same_block_pool_swap_count": F.sum("_m").over(group).cast("bigint"),
        "same_block_pool_tx_count": F.size(F.collect_set("tx_hash").over(group)).cast("bigint"),
    })
    placed = _sandwich_copies(placed, [F.coalesce(F.col("log_index"), F.lit(0)).asc(),
                                       F.col("tx_hash").asc_nulls_first()])

    pending = distinct.where(F.col("block_number").isNull())
    per_tx = pending.groupBy("chain", "pool_address", "tx_hash").agg(F.sum("_m").alias("_n"))
    stats = per_tx.groupBy("chain", "pool_address").agg(
        F.sum("_n").cast("bigint").alias("same_block_pool_swap_count"),
        F.count(F.lit(1)).alias("same_block_pool_tx_count"))
    stats = stats.select(F.col("chain").alias("_c"), F.col("pool_address").alias("_p"),
                         "same_block_pool_swap_count", "same_block_pool_tx_count")
    pending = (pending.join(stats, pending["chain"].eqNullSafe(stats["_c"])
                            & pending["pool_address"].eqNullSafe(stats["_p"]), "left")
               .drop("_c", "_p")
               .withColumn("_k", F.lit(0).cast("bigint")))

    cols = columns + ["_m", "_k", "same_block_pool_swap_count", "same_block_pool_tx_count"]
    labelled = placed.select(cols).unionByName(pending.select(cols)).repartition("chain", "tx_hash")
    labelled = _burst_flag(labelled)
    labelled = labelled.withColumn("is_dust", dust_flag(dust_usdc, dust_token))
    churn_group = Window.partitionBy("chain", "tx_hash", "pool_address", "trader")
    both = (F.max((F.col("direction") == KNOWN[0]).cast("int")).over(churn_group) == 1) & \
           (F.max((F.col("direction") == KNOWN[1]).cast("int")).over(churn_group) == 1)
    own_known = F.coalesce(F.col("direction").isin(*KNOWN), F.lit(False))
    labelled = labelled.withColumns({
        "peer_count": F.sum("_m").over(churn_group).cast("bigint"),
        "has_reverse_peer": F.coalesce(both, F.lit(False)).cast("int"),
        "same_tx_swap_count": F.sum("_m").over(Window.partitionBy("chain", "tx_hash")).cast("bigint"),
    })
    labelled = labelled.withColumns({
        "is_self_churn": F.coalesce((F.col("peer_count") >= 2) & both & own_known, F.lit(False)),
        "is_multi_swap_tx": F.col("same_tx_swap_count") >= 2,
    })
    labelled = regenerate_copies(labelled)
    labelled = with_outcome_flags(labelled)
    extra = ["peer_count", "has_reverse_peer"] if peers else []
    return labelled.select(*columns, *LABEL_COLUMNS, *extra)
