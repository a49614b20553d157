"""Data tests over staged swaps, trades and marts, and the pool catalogue check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid import params
from swapgrid.functions.frames import count_if

# The not-null tests: (table, column) pairs, in reporting order.
NOT_NULL_TESTS = [
    ("staged_swaps", "chain"), ("staged_swaps", "tx_hash"), ("staged_swaps", "log_index"),
    ("trades", "chain"), ("trades", "tx_hash"), ("trades", "log_index"), ("trades", "is_clean"),
    ("trades", "is_orderflow_interesting"), ("trades", "is_potential_sandwich_leg"),
    ("trades_mart", "chain"), ("trades_mart", "is_clean"),
    ("volume_by_protocol", "trade_count"),
    ("orderflow_signals", "trade_count"), ("orderflow_signals", "interesting_trade_rate"),
]


class DataTestFailure(RuntimeError):
    """A data test found failing rows."""


def check_not_null(tables: dict[str, DataFrame], tests=NOT_NULL_TESTS) -> DataFrame:
    """One row per (table, column) test: NULL row count and pass flag; one aggregate per table."""
    parts = []
    for table in dict.fromkeys(t for t, _ in tests):
        columns = [c for t, c in tests if t == table]
        counts = tables[table].agg(*[count_if(F.col(c).isNull()).alias(c) for c in columns])
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(c).cast("bigint").alias("null_rows")) for c in columns])
        parts.append(counts.select(F.inline(rows)))
    result = reduce(DataFrame.unionByName, parts)
    return result.withColumn("passed", F.col("null_rows") == 0)


def check_accepted_values(tables: dict[str, DataFrame], column: str = "protocol",
                          accepted=params.SUPPORTED_PROTOCOLS) -> DataFrame:
    """Per table: rows whose value is not NULL and not accepted, and those values sorted."""
    parts = []
    for table, df in tables.items():
        bad = F.col(column).isNotNull() & ~F.col(column).isin(*accepted)
        parts.append(df.agg(
            count_if(bad).alias("offending_rows"),
            F.array_sort(F.collect_set(F.when(bad, F.col(column)))).alias("offending_values"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                 "offending_rows", "offending_values"))
    result = reduce(DataFrame.unionByName, parts)
    return result.withColumn("passed", F.col("offending_rows") == 0)


def check_pool_catalog(pools: DataFrame, chains: DataFrame) -> DataFrame:
    """One row per (pool, problem): unknown chain, decimals outside 0-18, unsupported protocol."""
    known = chains.select(F.col("name").alias("chain")).distinct().withColumn("_known", F.lit(True))
    df = pools.join(known, "chain", "left")
    problems = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_chain")),
        F.when(F.coalesce((F.col("token0_decimals") < 0) | (F.col("token0_decimals") > 18)
                          | (F.col("token1_decimals") < 0) | (F.col("token1_decimals") > 18), F.lit(False)),
               F.lit("decimals_out_of_range")),
        F.when(~F.col("protocol").isin(*params.SUPPORTED_PROTOCOLS), F.lit("unsupported_protocol")),
    )
    return (df.select("name", "chain", "protocol", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull()))


def raise_on_failures(not_null: DataFrame, accepted: DataFrame) -> None:
    """Fail the run when any data test failed (both results are a handful of rows)."""
    failed = [f"{r['table_name']}.{r['column_name']} not null" for r in not_null.where(~F.col("passed")).collect()]
    failed += [f"{r['table_name']}.{r['column_name']} accepted values"
               for r in accepted.where(~F.col("passed")).collect()]
    if failed:
        raise DataTestFailure("data tests failed: " + ", ".join(failed))
