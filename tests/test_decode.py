"""Decoding Swap logs built in the test from known amounts."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from swapgrid import params, schemas
from swapgrid.operators import decode

POOLS_COLUMNS = schemas.POOL.simpleString()[len("struct<"):-1].replace(":", " ")
SENDER = "0x" + "11" * 20
RECIPIENT = "0x" + "22" * 20


def _word(value: int) -> str:
    return format(value % (1 << 256), "064x")


def _topic(address: str) -> str:
    return "0x" + "0" * 24 + address[2:]


def _log(address, topic0, words, tx="0xabc", block="0x10", index="0x1", chain="ethereum", topics=None):
    """A made-up landed Swap log (addresses and hashes invented for the test)."""
    data = "0x" + "".join(_word(w) for w in words)
    return (chain, address, topics if topics is not None else [topic0, _topic(SENDER), _topic(RECIPIENT)],
            data, block, tx, index, datetime(2026, 3, 5))


def _catalogue(spark, protocol_v3="uniswap_v3", extra=()):
    pools = spark.createDataFrame([
        ("v3pool", "ethereum", "0xAAAA00000000000000000000000000000000aaaa", protocol_v3, True, 500,
         "USDC", "WETH", 6, 18, "0x1", "0x2", True, "token0"),
        ("v2pool", "ethereum", "0xbbbb00000000000000000000000000000000BBBB", "uniswap_v2", True, 30,
         "USDC", "WETH", 6, 18, "0x1", "0x2", True, "token0"),
        ("off", "ethereum", "0xcccc00000000000000000000000000000000cccc", "uniswap_v2", False, 30,
         "USDC", "WETH", 6, 18, "0x1", "0x2", True, "token0"),
        *extra], schemas.POOL)
    chains = spark.createDataFrame([("ethereum", 1, 12)], schemas.CHAIN)
    return pools, chains


V3 = "0xaaaa00000000000000000000000000000000aaaa"
V2 = "0xBBBB00000000000000000000000000000000bbbb"


def _decode(spark, logs, **kw):
    pools, chains = _catalogue(spark, **kw)
    df = spark.createDataFrame(logs, schemas.SWAP_LOG)
    return {r.tx_hash: r for r in decode.decode_swaps(df, pools, chains).collect()}


def test_v3_both_directions(spark):
    t3 = params.V3_SWAP_TOPIC
    rows = _decode(spark, [_log(V3, t3, [10 ** 6, -10 ** 18, 0, 0, 0], tx="0xa"),
                           _log(V3, t3, [-10 ** 6, 10 ** 18, 0, 0, 0], tx="0xb")])
    a = rows["0xa"]
    assert (a.direction, a.token_sold, a.token_bought) == ("0_to_1", "USDC", "WETH")
    assert (a.amount_sold_raw, a.amount_bought_raw, a.amount0_raw, a.amount1_raw) == \
        ("1000000", "1000000000000000000", "1000000", "-1000000000000000000")
    assert (a.sold_decimals, a.bought_decimals, a.trader, a.sender) == (6, 18, RECIPIENT, SENDER)
    assert a.pool_address == V3 and a.protocol == "uniswap_v3" and a.fee_tier == "500"
    b = rows["0xb"]
    assert (b.direction, b.token_sold, b.amount_sold_raw, b.amount_bought_raw) == \
        ("1_to_0", "WETH", "1000000000000000000", "1000000")
    assert (b.sold_decimals, b.bought_decimals) == (18, 6)


def test_v2_both_directions_and_unknown(spark):
    t2 = params.V2_SWAP_TOPIC
    rows = _decode(spark, [
        _log(V2, t2, [2 * 10 ** 6, 0, 0, 10 ** 18], tx="0xa"),
        _log(V2, t2, [0, 10 ** 18, 3 * 10 ** 6, 0], tx="0xb"),
        _log(V2, t2, [0, 7, 0, 9], tx="0xc"),
        _log(V2, t2, [5, 0, 0, 0], tx="0xd"),
    ])
    a, b, c, d = (rows[k] for k in ("0xa", "0xb", "0xc", "0xd"))
    assert (a.direction, a.amount_sold_raw, a.amount_bought_raw, a.amount0_raw, a.amount1_raw) == \
        ("0_to_1", "2000000", "1000000000000000000", "-2000000", "1000000000000000000")
    assert a.trader == RECIPIENT
    assert (b.direction, b.token_sold, b.amount_sold_raw, b.amount_bought_raw, b.amount0_raw, b.amount1_raw) == \
        ("1_to_0", "WETH", "1000000000000000000", "3000000", "3000000", "-1000000000000000000")
    # Unknown: sold falls back to in1, bought to out1; token0 -> token1 labels are kept.
    assert (c.direction, c.token_sold, c.amount_sold_raw, c.amount_bought_raw, c.amount0_raw, c.amount1_raw) == \
        ("unknown", "USDC", "7", "9", "0", "2")
    assert (d.direction, d.amount_sold_raw, d.amount_bought_raw, d.amount0_raw, d.amount1_raw) == \
        ("unknown", "5", "0", "-5", "0")


def test_large_and_unclear_v3_amounts(spark):
    t3 = params.V3_SWAP_TOPIC
    big = 10 ** 38
    rows = _decode(spark, [_log(V3, t3, [big, -(big - 1), 0, 0, 0], tx="0xa"),
                           _log(V3, t3, [5, 7, 0, 0, 0], tx="0xb"),
                           _log(V3, t3, [0, -7, 0, 0, 0], tx="0xc"),
                           _log(V3, t3, [-(2 ** 255), 2 ** 255 - 1, 0, 0, 0], tx="0xd")])
    assert (rows["0xa"].direction, rows["0xa"].amount_sold_raw, rows["0xa"].amount1_raw) == \
        ("0_to_1", str(big), str(-(big - 1)))
    assert (rows["0xb"].direction, rows["0xb"].amount_sold_raw, rows["0xb"].amount_bought_raw) == ("unknown", "5", "7")
    assert (rows["0xc"].direction, rows["0xc"].amount_sold_raw, rows["0xc"].amount_bought_raw) == ("unknown", "0", "7")
    assert (rows["0xd"].direction, rows["0xd"].amount0_raw, rows["0xd"].amount1_raw) == \
        ("1_to_0", str(-(2 ** 255)), str(2 ** 255 - 1))


def test_filters_and_quarantine(spark):
    t2, t3 = params.V2_SWAP_TOPIC, params.V3_SWAP_TOPIC
    logs = [
        _log(V3, t3.upper().replace("0X", "0x"), [1, -1, 0, 0, 0], tx="0xupper"),
        _log(V3, t2, [1, 0, 0, 1], tx="0xwrongfamily"),
        _log(V3, "0x" + "ab" * 32, [1, -1, 0, 0, 0], tx="0xother"),
        _log("0xcccc00000000000000000000000000000000cccc", t2, [1, 0, 0, 1], tx="0xdisabled"),
        _log("0x" + "99" * 20, t2, [1, 0, 0, 1], tx="0xunknownpool"),
        _log(V3, t3, [1, -1, 0, 0], tx="0xshort"),
        _log(V3, t3, [1, -1, 0, 0, 0], tx="0xtwotopics", topics=[t3, _topic(SENDER)]),
        _log(V3, t3, [1, -1, 0, 0, 0], tx="0xpending", block=None, index=None),
    ]
    pools, chains = _catalogue(spark)
    df = spark.createDataFrame(logs, schemas.SWAP_LOG)
    decoded = {r.tx_hash: r for r in decode.decode_swaps(df, pools, chains).collect()}
    assert set(decoded) == {"0xupper", "0xpending"}
    assert decoded["0xpending"].block_number is None
    matched = decode.match_swap_logs(df, pools, chains)
    reasons = {r.transactionHash: r.malformed for r in decode.quarantined_logs(matched).collect()}
    assert reasons == {"0xshort": "short_data", "0xtwotopics": "missing_topics"}
    with pytest.raises(decode.MalformedSwapLogError, match="0xshort|0xtwotopics"):
        decode.decode_swaps(df, pools, chains, on_malformed="fail")


def test_unsupported_enabled_protocol_fails(spark):
    bad = ("curvy", "ethereum", "0xdddd00000000000000000000000000000000dddd", "curve_stableswap", True, 4,
           "A", "B", 6, 6, "0x1", "0x2", True, "token0")
    pools, chains = _catalogue(spark, extra=(bad,))
    df = spark.createDataFrame([_log(V3, params.V3_SWAP_TOPIC, [1, -1, 0, 0, 0])], schemas.SWAP_LOG)
    with pytest.raises(decode.UnsupportedProtocolError):
        decode.decode_swaps(df, pools, chains)


def test_decoded_logs_equal_stored_swaps(spark, sf_small):
    """Logs that were also stored decode to the stored direction and exact amounts."""
    from swapgrid import jobs
    from swapgrid.sources.tables import read_table
    decoded = jobs.decode_swaps(spark, sf_small).alias("a")
    stored = read_table(spark, sf_small, "raw_swaps").alias("b")
    joined = decoded.join(stored, ["chain", "tx_hash", "log_index", "block_number"])
    assert joined.count() > 0
    for column in ("direction", "amount0_raw", "amount1_raw", "amount_sold_raw", "amount_bought_raw",
                   "token_sold", "token_bought", "sold_decimals", "bought_decimals"):
        assert joined.where(~F.col(f"a.{column}").eqNullSafe(F.col(f"b.{column}"))).count() == 0, column
    assert joined.where(F.col("a.trader") != F.lower(F.col("b.trader"))).count() == 0
