"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "boolean": T.BooleanType(), "double": T.DoubleType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "decimal(38,0)": T.DecimalType(38, 0),
    "array<string>": T.ArrayType(T.StringType()),
}


def _struct(spec: str) -> T.StructType:
    """A schema from "name type, name type, ..." text (types from a fixed list)."""
    fields = []
    for item in spec.replace("decimal(38,0)", "decimal(38;0)").split(","):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip().replace(";", ",")], True))
    return T.StructType(fields)


SWAP_LOG = _struct(
    "chain string, address string, topics array<string>, data string, blockNumber string, "
    "transactionHash string, logIndex string, landed_at timestamp_ntz"
)

# The 25 decoded swap columns, amounts as exact decimal text.
RAW_SWAP_COLUMNS = (
    "chain string, chain_id int, protocol string, pool_address string, block_number bigint, "
    "log_index bigint, tx_hash string, trader string, sender string, token0_symbol string, "
    "token1_symbol string, token0_decimals int, token1_decimals int, amount0_raw string, "
    "amount1_raw string, token_sold string, token_bought string, amount_sold_raw string, "
    "amount_bought_raw string, sold_decimals int, bought_decimals int, direction string, "
    "quote_token string, quote_is_stable boolean, fee_tier string"
)
RAW_SWAP = _struct(RAW_SWAP_COLUMNS)
# The swap store adds its partition columns.
RAW_SWAP_STORED = _struct(RAW_SWAP_COLUMNS + ", pool string, ingested_date date")
SWAP_STORE_PARTITIONS = ("chain", "pool", "ingested_date")

STAGED_SWAP = _struct(
    "chain string, chain_id int, protocol string, pool_address string, block_number bigint, "
    "log_index bigint, tx_hash string, trader string, sender string, token0_symbol string, "
    "token1_symbol string, token0_decimals int, token1_decimals int, amount0_raw decimal(38,0), "
    "amount1_raw decimal(38,0), token_sold string, token_bought string, "
    "amount_sold_raw decimal(38,0), amount_bought_raw decimal(38,0), sold_decimals int, "
    "bought_decimals int, direction string, quote_token string, quote_is_stable boolean, "
    "fee_tier int"
)

BLOCK_HEADER = _struct(
    "chain string, number string, feeRecipient string, miner string, hash string, timestamp string"
)
BLOCK = _struct(
    "chain string, chain_id int, block_number bigint, fee_recipient string, block_hash string, "
    "timestamp bigint"
)
STAGED_BLOCK = _struct(
    "chain string, chain_id int, block_number bigint, fee_recipient string, block_hash string, "
    "block_timestamp bigint"
)

POOL = _struct(
    "name string, chain string, address string, protocol string, enabled boolean, fee_tier int, "
    "token0_symbol string, token1_symbol string, token0_decimals int, token1_decimals int, "
    "token0_address string, token1_address string, quote_is_stable boolean, quote_token string"
)
CHAIN = _struct("name string, chain_id int, confirmations int")
CHECKPOINT = _struct("chain string, pool_address string, last_block bigint")

TRADE_COLUMNS = [
    "chain", "chain_id", "protocol", "pool_address", "pool", "block_number", "block_time",
    "tx_hash", "log_index", "trader", "token_sold", "token_bought", "amount_sold",
    "amount_bought", "amount_sold_raw", "amount_bought_raw", "price_token1_per_token0",
    "volume_token0", "volume_quote_stable", "is_dust", "is_self_churn", "is_clean",
    "same_tx_swap_count", "is_multi_swap_tx", "same_block_pool_swap_count",
    "same_block_pool_tx_count", "is_same_block_pool_burst", "is_potential_sandwich_leg",
    "is_orderflow_interesting", "fee_recipient", "token0_symbol", "token1_symbol",
    "direction", "fee_tier",
]

# Exported trades with human amounts (evaluation input).
EVAL_TRADE = _struct(
    "chain string, tx_hash string, pool_address string, trader string, direction string, "
    "amount_sold double, amount_bought double, volume_quote_stable double, "
    "quote_is_stable boolean, block_number bigint, log_index bigint, fee_recipient string"
)

LABEL_COLUMNS = [
    "is_dust", "is_self_churn", "is_clean", "same_tx_swap_count", "is_multi_swap_tx",
    "same_block_pool_swap_count", "same_block_pool_tx_count", "is_same_block_pool_burst",
    "is_potential_sandwich_leg", "is_orderflow_interesting",
]

# Scoring columns of a stored trades table.
LABELLED_TRADE_COLUMNS = [
    "chain", "tx_hash", "log_index", "pool_address", "trader", "direction", "amount_sold",
    "amount_bought", "volume_quote_stable", "block_number", "fee_recipient", "is_dust",
    "is_self_churn", "is_clean", "is_multi_swap_tx", "is_same_block_pool_burst",
    "is_potential_sandwich_leg", "is_orderflow_interesting",
]

TEST_ROW = _struct(
    "test_name string, statistic double, p_value double, estimate double, ci_low double, "
    "ci_high double, n bigint"
)
STAT_TEST = _struct(
    "test_name string, hypothesis string, statistic double, p_value double, estimate double, "
    "ci_low double, ci_high double, n bigint, interpretation string"
)
