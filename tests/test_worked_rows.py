"""Decoding, staging, pricing and reports on single made-up rows worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import POOL_A, POOL_B, catalogue, swap_log
from swapgrid import params, schemas
from swapgrid.operators import checks, decode, listings, marts, staging, trades

# One swap of 2.5 USDC (6 decimals) for 0.001 WETH (18 decimals), as it is stored.
SWAP = dict(
    chain="ethereum", chain_id=1, protocol="uniswap_v3", pool_address="0xPool", block_number=100, log_index=3,
    tx_hash="0xT", trader="0xAnn", sender="0xRouter", token0_symbol="USDC", token1_symbol="WETH", token0_decimals=6,
    token1_decimals=18, amount0_raw="2500000", amount1_raw="-1000000000000000", token_sold="USDC", token_bought="WETH",
    amount_sold_raw="2500000", amount_bought_raw="1000000000000000", sold_decimals=6, bought_decimals=18,
    direction="0_to_1", quote_token="token0", quote_is_stable=True, fee_tier="500", pool="0xpool",
    ingested_date=date(2026, 3, 1))


def _stored(spark, *changes):
    rows = [SWAP | change for change in changes]
    return spark.createDataFrame([tuple(r[c] for c in schemas.RAW_SWAP_STORED.fieldNames()) for r in rows],
                                 schemas.RAW_SWAP_STORED)


def _headers(spark, *rows):
    return spark.createDataFrame([("ethereum", *r) for r in rows], schemas.BLOCK_HEADER)


def test_the_highest_block_then_the_latest_write_stays(spark):
    table = _stored(spark, {}, {}, {"block_number": 99, "ingested_date": date(2026, 3, 9)},
                    {"ingested_date": date(2026, 3, 2), "fee_tier": "x"}, {"log_index": 4, "amount0_raw": "1" + "0" * 38})
    rows = {r.log_index: r for r in staging.stage_swaps(table).collect()}
    assert len(rows) == 2 and rows[3].block_number == 100
    assert (rows[3].fee_tier, rows[3].pool_address, rows[3].trader, rows[3].tx_hash) == (None, "0xpool", "0xann", "0xT")
    assert (rows[3].amount0_raw, rows[4].amount0_raw) == (Decimal(2500000), None)


def test_amounts_price_and_volumes(spark):
    table = _stored(
        spark, {}, {"log_index": 4, "quote_token": "token1"}, {"log_index": 5, "quote_is_stable": False},
        {"log_index": 6, "amount0_raw": "0"}, {"log_index": 7, "quote_token": None})
    blocks = staging.stage_blocks(spark.createDataFrame([("ethereum", 1, 100, "0xBuilder", "0xh", 7200)], schemas.BLOCK))
    rows = {r.log_index: r for r in trades.canonical_trades(staging.stage_swaps(table), blocks).collect()}
    first = rows[3]
    assert (first.amount_sold, first.amount_bought, first.pool) == (2.5, 0.001, "USDC/WETH")
    assert first.price_token1_per_token0 == pytest.approx(0.0004)
    assert (first.volume_token0, first.volume_quote_stable) == (2.5, 2.5)
    assert (first.fee_recipient, first.block_time, first.same_tx_swap_count) == ("0xbuilder", None, 5)
    assert rows[4].volume_quote_stable == 0.001 and rows[4].is_dust and not first.is_dust
    assert rows[5].volume_quote_stable is None and rows[7].volume_quote_stable is None
    assert rows[6].price_token1_per_token0 is None and rows[6].volume_token0 == 0.0


def test_hourly_volume_and_protocol_volume(spark):
    table = _stored(spark, {}, {"tx_hash": "0xU", "amount0_raw": "500000"}, {"tx_hash": "0xV", "block_number": 101})
    blocks = staging.stage_blocks(spark.createDataFrame([("ethereum", 1, 100, "0xb", "0xh", 7300)], schemas.BLOCK))
    made = trades.canonical_trades(staging.stage_swaps(table), blocks, with_block_timestamp=True)
    hours = {r.hour_epoch: r for r in marts.pool_hourly_volume(made).collect()}
    assert {h: (r.trades, r.volume_quote_stable, r.clean_volume_quote_stable, r.interesting_trades)
            for h, r in hours.items()} == {7200: (2, 3.0, 2.5, 2), None: (1, 2.5, 2.5, 0)}
    mart, = marts.volume_by_protocol(made).collect()
    found = mart.asDict()
    assert (found["chain"], found["protocol"]) == ("ethereum", "uniswap_v3")
    assert sorted(v for v in found.values() if isinstance(v, float))[-2:] == [5.0, 5.5]     # clean, all


def test_hours_do_not_follow_the_session_clock(spark):
    table = spark.createDataFrame([("eth", "0xp", 7200, 2.0, True)], "chain string, pool_address string, "
                                  "block_timestamp long, price_token1_per_token0 double, is_clean boolean")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert marts.pool_price_drift(table).first().hour == datetime(1970, 1, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_headers_of_swap_blocks(spark):
    headers = _headers(spark, ("0x64", "0xBuilder", "0xM", "0xh1", "0x10"), ("0x64", "", "0xMiner", "0xh2", "0x11"),
                       ("0x64", None, "0xM", "0xh0", None), ("0x65", "0xB", "0xM", "0xh3", "0x12"))
    _, chains = catalogue(spark)
    kept = staging.swap_blocks(_stored(spark, {}), headers)
    assert sorted(r.hash for r in kept.collect()) == ["0xh0", "0xh1", "0xh2"]
    parsed = staging.parse_block_headers(headers, chains)
    assert {tuple(r) for r in parsed.collect()} >= {("ethereum", 1, 100, "0xminer", "0xh2", 17),
                                                    ("ethereum", 1, 100, "0xm", "0xh0", None)}
    assert {tuple(r) for r in staging.stage_blocks(parsed).collect()} == {
        ("ethereum", 1, 100, "0xminer", "0xh2", 17), ("ethereum", 1, 101, "0xb", "0xh3", 18)}


def test_logs_are_parsed_and_matched(spark):
    at = datetime(2026, 3, 5)
    other = list(swap_log(POOL_A, 7, 1, "0xother", at))
    other[2] = ["0xfeed"]
    upper = list(swap_log("0x" + "C" * 40, 255, 16, "0xU", at))
    upper[2] = [params.V3_SWAP_TOPIC.upper().replace("0X", "0x"), upper[2][1]]
    logs = spark.createDataFrame([swap_log(POOL_B, None, None, "0xwait", at), tuple(other), tuple(upper)],
                                 schemas.SWAP_LOG)
    parsed = {r.tx_hash: r.asDict() for r in decode.parse_logs(logs).collect()}
    assert parsed == {
        "0xwait": dict(chain="ethereum", pool_address=POOL_B, family="v2", block_number=None, log_index=None,
                       tx_hash="0xwait", sender="0x" + "11" * 20, trader="0x" + "22" * 20),
        "0xU": dict(chain="ethereum", pool_address="0x" + "c" * 40, family="v3", block_number=255, log_index=16,
                    tx_hash="0xU", sender="0x" + "11" * 20, trader=None)}
    attached = {r.tx_hash: (r.protocol, r.chain_id, r.fee_tier, r.block_number)
                for r in decode.attach_pool_metadata(logs, *catalogue(spark)).collect()}
    assert attached == {"0xwait": ("uniswap_v2", 1, 30, None), "0xother": ("uniswap_v3", 1, 500, 7)}


def test_catalogue_problems_and_listings(spark):
    pools, chains = catalogue(spark)
    bad = pools.limit(1).withColumns({"name": F.lit("lost"), "chain": F.lit("moon"), "token0_decimals": F.lit(24)})
    found = checks.check_pool_catalog(pools.union(bad), chains).collect()
    assert found and {r["name"] for r in found} == {"lost"}
    table = _stored(spark, {}, {"tx_hash": "0xU", "block_number": 102}, {"tx_hash": "0xU", "log_index": 9, "block_number": 102})
    made = trades.canonical_trades(staging.stage_swaps(table), None)
    assert [(r.tx_hash, r.block_number) for r in listings.trade_listing(made).collect()][-1] == ("0xT", "100")
    assert {r.tx_hash for r in listings.orderflow_trades(made).collect()} == {"0xU"}
