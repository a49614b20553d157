"""Readers: declared-schema validation for exported trades (Parquet and JSON)."""

import json
import os

import pytest
from pyspark.sql import functions as F

from swapgrid import schemas
from swapgrid.session import new_run_dir
from swapgrid.sources import tables


def _local(path: str) -> str:
    return path.replace("file:", "")


def test_eval_schema_validation(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    df = tables.validate_schema(spark.read.parquet(tables.table_path(folder, "eval_trades")), schemas.EVAL_TRADE)
    assert df.columns == schemas.EVAL_TRADE.fieldNames()
    with pytest.raises(ValueError, match="missing column trader"):
        tables.validate_schema(spark.read.parquet(tables.table_path(folder, "eval_trades")).drop("trader"),
                               schemas.EVAL_TRADE)
    wrong = spark.read.parquet(tables.table_path(folder, "eval_trades")).withColumn("amount_sold", F.lit("x"))
    with pytest.raises(ValueError, match="amount_sold"):
        tables.validate_schema(wrong, schemas.EVAL_TRADE)


def test_trades_json_array_only(spark):
    folder = _local(new_run_dir(spark, "json"))
    os.makedirs(folder)
    # Made-up trades for the test.
    trades = [{"chain": "eth", "tx_hash": "0x1", "pool_address": "0xp", "trader": "0xa", "direction": "0_to_1",
               "amount_sold": 1.5, "amount_bought": 2.0, "volume_quote_stable": None, "quote_is_stable": False,
               "block_number": 7, "log_index": 1, "fee_recipient": None}]
    good = os.path.join(folder, "good.json")
    with open(good, "w") as fh:
        json.dump(trades, fh, indent=2)
    rows = tables.read_trades_json(spark, good).collect()
    assert len(rows) == 1 and rows[0].amount_sold == 1.5 and rows[0].volume_quote_stable is None
    bad = os.path.join(folder, "object.json")
    with open(bad, "w") as fh:
        json.dump({"trades": trades}, fh)
    with pytest.raises(ValueError, match="JSON array"):
        tables.read_trades_json(spark, bad)
