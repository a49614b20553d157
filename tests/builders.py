"""Made-up catalogue, header and log rows for ingest and streaming tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from swapgrid import params, schemas

POOL_A = "0xaaaa00000000000000000000000000000000aaaa"
POOL_B = "0xbbbb00000000000000000000000000000000bbbb"


def word(value: int) -> str:
    return format(value % (1 << 256), "064x")


def catalogue(spark):
    pools = spark.createDataFrame([
        ("a", "ethereum", POOL_A.upper().replace("0X", "0x"), "uniswap_v3", True, 500, "USDC", "WETH", 6, 18,
         "0x1", "0x2", True, "token0"),
        ("b", "ethereum", POOL_B, "uniswap_v2", True, 30, "USDC", "WETH", 6, 18, "0x1", "0x2", True, "token0"),
    ], schemas.POOL)
    chains = spark.createDataFrame([("ethereum", 1, 12)], schemas.CHAIN)
    return pools, chains


def headers(spark, tip: int, start: int = 1):
    rows = [("ethereum", hex(n), "0xBUILDER", "0xminer", f"0xh{n}", hex(1_700_000_000 + n)) for n in range(start, tip + 1)]
    return spark.createDataFrame(rows, schemas.BLOCK_HEADER)


def swap_log(pool: str, block: int, index: int, tx: str, landed: datetime, short: bool = False):
    if pool == POOL_B:
        topic, words = params.V2_SWAP_TOPIC, [5, 0, 0, 7]
    else:
        topic, words = params.V3_SWAP_TOPIC, [5, -7, 1, 1, 1]
    data = "0x" + "".join(word(w) for w in words)
    if short:
        data = data[:100]
    topics = [topic, "0x" + "0" * 24 + "11" * 20, "0x" + "0" * 24 + "22" * 20]
    return ("ethereum", pool, topics, data, hex(block) if block is not None else None, tx,
            hex(index) if index is not None else None, landed)


def logs(spark, blocks, pool=POOL_A, start=datetime(2026, 3, 5)):
    rows = [swap_log(pool, b, i % 50, f"0xtx{pool[-4:]}{b}_{i}", start + timedelta(seconds=i))
            for i, b in enumerate(blocks)]
    return spark.createDataFrame(rows, schemas.SWAP_LOG)
