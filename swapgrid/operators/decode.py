"""Decoding landed Swap event logs into raw swap rows.

A log is a swap of catalogue pool P when P is enabled on a known chain, the
log's lower-cased address is P's and its first topic is the Swap topic of P's
layout (V2 for ``uniswap_v2``, V3 for the concentrated-liquidity protocols).
The pool catalogue is tiny and is broadcast after a size check, so decoding
is a map-only scan of the logs: no shuffle.  Malformed swaps (under three
topics, or data shorter than the layout's words) are set aside with a reason
instead of stopping the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapgrid import params, schemas
from swapgrid.functions import hexint
from swapgrid.functions.frames import bounded_broadcast, spread_for_cpu

LOG_COLUMNS = [f.name for f in schemas.SWAP_LOG.fields]


class UnsupportedProtocolError(ValueError):
    """An enabled catalogue pool names a protocol the decoder does not know."""


def topic0() -> Column:
    return F.lower(F.get(F.col("topics"), 0))


def topic_address(index: int) -> Column:
    """'0x' + the last 40 hex digits of topic ``index``, lower-cased; NULL when absent."""
    topic = F.get(F.col("topics"), index)
    return F.when(topic.isNotNull(), F.concat(F.lit("0x"), F.lower(F.substring(topic, -40, 40))))


def family_of_topic(topic: Column) -> Column:
    return (F.when(topic == params.V2_SWAP_TOPIC, F.lit("v2"))
            .when(topic == params.V3_SWAP_TOPIC, F.lit("v3")))


def family_of_protocol(protocol: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, family in params.PROTOCOL_FAMILY.items():
        expr = F.when(protocol == name, F.lit(family)).otherwise(expr)
    return expr


def parse_logs(logs: DataFrame) -> DataFrame:
    """Logs whose first topic is a Swap topic, with positions and addresses parsed."""
    family = family_of_topic(topic0())
    return logs.where(family.isNotNull()).select(
        "chain", F.lower("address").alias("pool_address"), family.alias("family"),
        hexint.hex_to_long(F.col("blockNumber")).alias("block_number"),
        hexint.hex_to_long(F.col("logIndex")).alias("log_index"),
        F.col("transactionHash").alias("tx_hash"),
        topic_address(1).alias("sender"), topic_address(2).alias("trader"))


def enabled_pools(pools: DataFrame, chains: DataFrame) -> DataFrame:
    """Enabled pools on known chains with chain id and layout family (catalogue-sized)."""
    known = chains.select(F.col("name").alias("chain"), F.col("chain_id").cast("int").alias("chain_id"))
    return (pools.where(F.col("enabled") == F.lit(True))
            .join(known, "chain", "inner")
            .select("chain", "chain_id", F.lower("address").alias("pool_address"), "protocol",
                    family_of_protocol(F.col("protocol")).alias("family"),
                    "token0_symbol", "token1_symbol",
                    F.col("token0_decimals").cast("int").alias("token0_decimals"),
                    F.col("token1_decimals").cast("int").alias("token1_decimals"),
                    "quote_token", "quote_is_stable", F.col("fee_tier").cast("int").alias("fee_tier")))


def check_supported_protocols(pools: DataFrame) -> None:
    """Fail when an enabled pool names an unsupported protocol (a catalogue-sized check)."""
    bad = (pools.where((F.col("enabled") == F.lit(True))
                       & ~F.col("protocol").isin(*params.SUPPORTED_PROTOCOLS))
           .select("name", "protocol").limit(20).collect())
    if bad:
        listed = ", ".join(f"{r['name']} ({r['protocol']})" for r in bad)
        raise UnsupportedProtocolError(f"enabled pools with unsupported protocols: {listed}")


def attach_pool_metadata(logs: DataFrame, pools: DataFrame, chains: DataFrame) -> DataFrame:
    """Logs of enabled catalogue pools with the pool's chain id, protocol, tokens and quote settings."""
    catalogue = bounded_broadcast(enabled_pools(pools, chains).drop("family"))
    keyed = logs.withColumn("pool_address", F.lower("address"))
    return keyed.join(catalogue, ["chain", "pool_address"], "inner").select(
        "chain", "chain_id", "pool_address", "protocol", "token0_symbol", "token1_symbol",
        "token0_decimals", "token1_decimals", "quote_token", "quote_is_stable", "fee_tier",
        hexint.hex_to_long(F.col("blockNumber")).alias("block_number"),
        hexint.hex_to_long(F.col("logIndex")).alias("log_index"),
        F.col("transactionHash").alias("tx_hash"))


def match_swap_logs(logs: DataFrame, pools: DataFrame, chains: DataFrame) -> DataFrame:
    """Swap logs of enabled pools with the pool's metadata and a ``malformed`` reason (or NULL)."""
    check_supported_protocols(pools)
    catalogue = bounded_broadcast(enabled_pools(pools, chains))
    keyed = spread_for_cpu(logs).withColumn("pool_address", F.lower("address"))
    joined = keyed.join(catalogue, ["chain", "pool_address"], "inner")
    topic = topic0()
    swap_topic = (F.when(F.col("family") == "v2", F.lit(params.V2_SWAP_TOPIC))
                  .otherwise(F.lit(params.V3_SWAP_TOPIC)))
    words = F.when(F.col("family") == "v2", F.lit(params.FAMILY_WORDS["v2"])) \
        .otherwise(F.lit(params.FAMILY_WORDS["v3"]))
    malformed = (F.when(F.coalesce(F.size("topics"), F.lit(0)) < 3, F.lit("missing_topics"))
                 .when(F.coalesce(F.length("data"), F.lit(0)) < F.lit(2) + F.lit(64) * words,
                       F.lit("short_data")))
    return joined.where(topic == swap_topic).withColumn("malformed", malformed)


def quarantined_logs(matched: DataFrame) -> DataFrame:
    """The malformed swap logs as landed, with their reason."""
    return matched.where(F.col("malformed").isNotNull()).select(*LOG_COLUMNS, "malformed")


def _signed(text: Column, negative: Column) -> Column:
    return F.when(negative, F.concat(F.lit("-"), text)).otherwise(text)


def decode_matched(matched: DataFrame) -> DataFrame:
    """Decode well-formed matched swap logs into the 25 raw swap columns.

    V2 words are unsigned (in0, in1, out0, out1); V3 words are two's-complement
    (amount0, amount1).  Directions come from the hex (sign digit, all zeros), so
    an amount too large for any numeric type keeps its direction.
    """
    df = matched.where(F.col("malformed").isNull())
    v2 = F.col("family") == "v2"
    v3 = F.col("family") == "v3"
    w = [hexint.abi_word(F.col("data"), i) for i in range(4)]
    df = df.withColumns({"_w0": w[0], "_w1": w[1], "_w2": F.when(v2, w[2]), "_w3": F.when(v2, w[3])})
    df = df.withColumns({
        "_n0": v3 & hexint.word_is_negative(F.col("_w0")),
        "_n1": v3 & hexint.word_is_negative(F.col("_w1")),
        "_z0": hexint.word_is_zero(F.col("_w0")), "_z1": hexint.word_is_zero(F.col("_w1")),
        "_z2": hexint.word_is_zero(F.col("_w2")), "_z3": hexint.word_is_zero(F.col("_w3")),
    })
    df = df.withColumns({
        f"_m{i}": F.when(F.col(f"_n{i}"), hexint.complement_word(F.col(f"_w{i}"))).otherwise(F.col(f"_w{i}"))
        for i in (0, 1)})
    df = df.withColumns({
        "_ta": hexint.word_text("_m0", "_n0"), "_tb": hexint.word_text("_m1", "_n1"),
        "_tc": hexint.word_text("_w2"), "_td": hexint.word_text("_w3"),
    })
    z0, z1, z2, z3 = (F.col(f"_z{i}") for i in range(4))
    n0, n1 = F.col("_n0"), F.col("_n1")
    ta, tb, tc, td = (F.col(f"_t{x}") for x in "abcd")
    net0, net1 = hexint.difference_text("_w2", "_w0"), hexint.difference_text("_w3", "_w1")   # out - in
    dir_v2 = (F.when(~z0 & ~z3, F.lit(params.DIR_0_TO_1))
              .when(~z1 & ~z2, F.lit(params.DIR_1_TO_0)).otherwise(F.lit(params.DIR_UNKNOWN)))
    dir_v3 = (F.when(~n0 & ~z0 & n1, F.lit(params.DIR_0_TO_1))
              .when(~n1 & ~z1 & n0, F.lit(params.DIR_1_TO_0)).otherwise(F.lit(params.DIR_UNKNOWN)))
    df = df.withColumn("direction", F.when(v2, dir_v2).otherwise(dir_v3))
    d = F.col("direction")
    a_to_b, b_to_a = d == params.DIR_0_TO_1, d == params.DIR_1_TO_0
    sold_v2 = F.when(a_to_b, ta).when(b_to_a, tb).when(~z0, ta).otherwise(tb)
    bought_v2 = F.when(a_to_b, td).when(b_to_a, tc).when(~z2, tc).otherwise(td)
    amount0_v2 = F.when(a_to_b, hexint.negate_text(ta)).when(b_to_a, tc).otherwise(net0)
    amount1_v2 = F.when(a_to_b, td).when(b_to_a, hexint.negate_text(tb)).otherwise(net1)
    sold_v3 = F.when(b_to_a, tb).otherwise(ta)
    bought_v3 = F.when(b_to_a, ta).otherwise(tb)
    df = df.withColumns({
        "amount0_raw": F.when(v2, amount0_v2).otherwise(_signed(ta, n0)),
        "amount1_raw": F.when(v2, amount1_v2).otherwise(_signed(tb, n1)),
        "amount_sold_raw": F.when(v2, sold_v2).otherwise(sold_v3),
        "amount_bought_raw": F.when(v2, bought_v2).otherwise(bought_v3),
        "token_sold": F.when(b_to_a, F.col("token1_symbol")).otherwise(F.col("token0_symbol")),
        "token_bought": F.when(b_to_a, F.col("token0_symbol")).otherwise(F.col("token1_symbol")),
        "sold_decimals": F.when(b_to_a, F.col("token1_decimals")).otherwise(F.col("token0_decimals")),
        "bought_decimals": F.when(b_to_a, F.col("token0_decimals")).otherwise(F.col("token1_decimals")),
    })
    return df.select(
        "chain", "chain_id", "protocol", "pool_address",
        hexint.hex_to_long(F.col("blockNumber")).alias("block_number"),
        hexint.hex_to_long(F.col("logIndex")).alias("log_index"),
        F.col("transactionHash").alias("tx_hash"),
        topic_address(2).alias("trader"), topic_address(1).alias("sender"),
        "token0_symbol", "token1_symbol", "token0_decimals", "token1_decimals",
        "amount0_raw", "amount1_raw", "token_sold", "token_bought", "amount_sold_raw",
        "amount_bought_raw", "sold_decimals", "bought_decimals", "direction", "quote_token",
        "quote_is_stable", F.col("fee_tier").cast("string").alias("fee_tier"),
        "family")


class MalformedSwapLogError(ValueError):
    """A swap log of an enabled pool has too few topics or too little data."""


def decode_swaps(logs: DataFrame, pools: DataFrame, chains: DataFrame,
                 on_malformed: str = "quarantine") -> DataFrame:
    """The 25 raw swap columns for every well-formed swap log of an enabled pool (repeats kept).

    ``on_malformed='quarantine'`` (the default) leaves malformed swap logs out
    (see :func:`quarantined_logs`); ``'fail'`` raises when any exists.
    """
    matched = match_swap_logs(logs, pools, chains)
    if on_malformed == "fail":
        bad = matched.where(F.col("malformed").isNotNull()).select("transactionHash", "malformed").limit(5).collect()
        if bad:
            raise MalformedSwapLogError("malformed swap logs: " + ", ".join(
                f"{r['transactionHash']} ({r['malformed']})" for r in bad))
    elif on_malformed != "quarantine":
        raise ValueError(f"on_malformed must be 'quarantine' or 'fail', not {on_malformed!r}")
    return decode_matched(matched).drop("family")


DECODED_WORD_COLUMNS = ["chain", "tx_hash", "log_index", "block_number", "direction", "amount0_raw",
                        "amount1_raw", "amount_sold_raw", "amount_bought_raw", "token_sold",
                        "token_bought", "sold_decimals", "bought_decimals"]


def decode_family(logs: DataFrame, pools: DataFrame, chains: DataFrame, family: str) -> DataFrame:
    """Decoded amount columns of one layout's swap logs."""
    decoded = decode_matched(match_swap_logs(logs, pools, chains))
    return decoded.where(F.col("family") == family).select(*DECODED_WORD_COLUMNS)
