"""Readers of the input tables under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swapgrid import schemas
from swapgrid.functions.frames import conform

DECLARED = {
    "swap_logs": schemas.SWAP_LOG,
    "raw_swaps": schemas.RAW_SWAP_STORED,
    "block_headers": schemas.BLOCK_HEADER,
    "pools": schemas.POOL,
    "chains": schemas.CHAIN,
    "checkpoints": schemas.CHECKPOINT,
    "eval_trades": schemas.EVAL_TRADE,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    schema = DECLARED[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def validate_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fail when a declared column is missing or has an incompatible type; else conform."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
            continue
        have, want = actual[field.name], field.dataType
        if have == want:
            continue
        numeric = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
        widening = (isinstance(want, T.LongType) and isinstance(have, numeric)) or (
            isinstance(want, T.DoubleType) and isinstance(have, numeric + (T.FloatType,)))
        if not widening:
            problems.append(f"column {field.name} is {have.simpleString()}, "
                            f"expected {want.simpleString()}")
    if problems:
        raise ValueError("input does not match the declared schema: " + "; ".join(problems))
    return conform(df, schema)


def read_labelled_trades(spark: SparkSession, path: str) -> DataFrame:
    """Scoring columns of a stored trades table; fails when ``is_clean`` is absent.

    Only the listed columns are read (column pruning reaches the scan); other
    absent columns read as NULL.
    """
    df = spark.read.parquet(path)
    if "is_clean" not in df.columns:
        raise ValueError(f"{path} has no is_clean column; it is not a labelled trades table")
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(None).alias(c)
                       for c in schemas.LABELLED_TRADE_COLUMNS])


def read_trades_json(spark: SparkSession, path: str) -> DataFrame:
    """Exported trades from a JSON file holding one array of trade objects.

    The file is parsed whole-file (multi-line) in FAILFAST mode under the
    declared schema; a top level that is not an array, or a malformed record,
    fails the read.
    """
    first = spark.read.text(path, wholetext=True).select(
        F.ltrim(F.col("value")).substr(1, 1).alias("c")).where(F.col("c") != "[")
    if first.limit(1).count():
        raise ValueError(f"{path} does not hold a JSON array of trades")
    df = (spark.read.schema(schemas.EVAL_TRADE).option("multiLine", True).option("mode", "FAILFAST")
          .json(path))
    return df.select(*schemas.EVAL_TRADE.fieldNames())
