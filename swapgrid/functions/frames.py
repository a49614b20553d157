"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Catalogue-sized tables (pools, chains, per-pool ranges) pass the check and
    are shipped to every task; anything larger falls back to a shuffled join
    chosen by the planner and AQE.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


#: Most rows of a key filter.  Each has eight 64-bit words, so all have 2^27 bits, or some 25 MB.
FILTER_ROWS = 1 << 18


def mark_matches(df: DataFrame, keys: DataFrame, columns: list[str], mark: str) -> DataFrame:
    """Add ``mark``: true wherever ``columns`` occur in ``keys``, and false nearly everywhere else.

    Every key sets one bit by its hash, and only these bits are sent to the tasks.  So a few
    rows of a large table are found without shuffling it, however many keys there are.
    Rows that are equal in ``columns`` get the same mark, also where it is true by chance.
    """
    hashed = F.xxhash64(*columns)
    row = F.shiftrightunsigned(hashed, 9).bitwiseAND(F.lit(FILTER_ROWS - 1))
    word = F.shiftrightunsigned(hashed, 6).bitwiseAND(F.lit(7)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), hashed.bitwiseAND(F.lit(63)).cast("int"))
    words = [f"_word{i}" for i in range(8)]
    bits = keys.groupBy(row.alias("_row")).agg(
        *[F.bit_or(F.when(word == i, bit)).alias(name) for i, name in enumerate(words)])
    found = F.get(F.array(*words), word).bitwiseAND(bit) != 0
    return (df.withColumn("_row", row).join(F.broadcast(bits), "_row", "left")
            .select(*df.columns, F.coalesce(found, F.lit(False)).alias(mark)))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false), as a bigint aggregate."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def conform(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types; absent columns become NULL."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a scanned input of a CPU-heavy, map-only step over every core.

    Meant for scan-level inputs (no shuffle below), whose partition count is
    known without running anything.  A large input already arrives in many scan
    splits and passes through unchanged; only a small input (a single file or
    row group) is round-robin repartitioned.  Streaming inputs are left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def side_by_side(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several single-row aggregates.

    The rows are stacked (missing columns NULL) and folded with first-non-NULL,
    which puts them side by side without a join.
    """
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])
