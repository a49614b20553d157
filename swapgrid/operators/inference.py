"""Statistical tests over labelled trades, each a few aggregate passes.

- Wilson score intervals for clean, interesting and dust rates.
- Percentile bootstrap (800 resamples) of the mean stable volume and of the
  noise share of volume.  Resampling uses Poisson(1) row weights (the Poisson
  bootstrap), drawn from a seeded hash of the row key and the replicate, and
  aggregated map-side: a task ships one partial row per replicate group, never
  its rows.
- Mann-Whitney U of stable volume, interesting against other trades, with
  mid-ranks from bucketed prefix sums over the distinct values (no global sort
  in one task) and exact medians from the same cumulative counts.
- Chi-square independence of order-flow interest and block builder.

p-values use Commons Math (bundled with Spark) through ``java_method``.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapgrid import params, schemas
from swapgrid.functions.frames import bounded_broadcast, count_if, side_by_side
from swapgrid.functions.rounding import r4, r6

TEST_COLUMNS = [f.name for f in schemas.TEST_ROW.fields]
KEY = ["chain", "tx_hash", "log_index"]


def _java(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("java_method", F.lit(cls), F.lit(method), *args).cast("double")


def erfc(x: Column) -> Column:
    return _java("org.apache.commons.math3.special.Erf", "erfc", x.cast("double"))


def chi2_sf(stat: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution: Q(dof / 2, stat / 2)."""
    return _java("org.apache.commons.math3.special.Gamma", "regularizedGammaQ",
                 (dof / 2.0).cast("double"), (stat / 2.0).cast("double"))


# ---------------------------------------------------------------- Wilson intervals

def wilson_bounds(k: Column, n: Column, z: float = params.WILSON_Z) -> tuple[Column, Column]:
    z2 = z * z
    nd, kd = n.cast("double"), k.cast("double")
    centre = kd + z2 / 2.0
    half = F.lit(z) * F.sqrt(F.when(nd > 0, kd * (nd - kd) / nd).otherwise(0.0) + z2 / 4.0)
    den = nd + z2
    low = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (centre - half) / den))
    high = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (centre + half) / den))
    return (F.when(nd > 0, low).otherwise(0.0), F.when(nd > 0, high).otherwise(0.0))


WILSON_RATES = [("wilson_clean_rate", "is_clean"), ("wilson_interesting_rate", "is_orderflow_interesting"),
                ("wilson_dust_rate", "is_dust")]


def wilson_rates(trades: DataFrame, z: float = params.WILSON_Z) -> DataFrame:
    one = trades.agg(F.count(F.lit(1)).alias("n"),
                     *[count_if(F.col(flag) == F.lit(True)).alias(name) for name, flag in WILSON_RATES])
    n = F.col("n")
    rows = []
    for name, _ in WILSON_RATES:
        k = F.col(name)
        low, high = wilson_bounds(k, n, z)
        est = F.when(n > 0, r6(k / n)).otherwise(0.0)
        rows.append(F.struct(F.lit(name).alias("test_name"), est.alias("statistic"),
                             F.lit(None).cast("double").alias("p_value"), est.alias("estimate"),
                             r6(low).alias("ci_low"), r6(high).alias("ci_high"), n.alias("n")))
    return one.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- Poisson bootstrap

_POISSON_DRAWS_PER_HASH = 4          # four 16-bit uniforms per 64-bit hash
_MAX_POISSON = 12


def _poisson_cdf_thresholds() -> list[float]:
    """Cumulative Poisson(1) probabilities P(W <= k), k = 0.._MAX_POISSON - 1."""
    out, term, total = [], math.exp(-1.0), 0.0
    for k in range(_MAX_POISSON):
        total += term
        out.append(total)
        term /= (k + 1)
    return out


#: Far more than the draws need; rows beyond this number share cells.
BOOTSTRAP_CELLS = 1 << 16


def _poisson_weight(u: Column) -> Column:
    expr = F.lit(_MAX_POISSON)
    for k, cdf in reversed(list(enumerate(_poisson_cdf_thresholds()))):
        expr = F.when(u < F.lit(cdf), F.lit(k)).otherwise(expr)
    return expr.cast("double")


def _replicate_sums(rows: DataFrame, values: dict[str, Column], replicates: int, seed: int,
                    key: list[str]) -> DataFrame:
    """Per replicate r: sum of Poisson(1) weight times each value column.

    Rows are first summed into cells by hash of their key, and the cells are drawn: a
    random grouping leaves the spread of a mean or a share as it is, and the work after
    one pass over the rows no longer grows with their number.  Each cell expands to
    replicates / 4 hash groups; a 64-bit hash gives four 16-bit uniforms.
    """
    groups = math.ceil(replicates / _POISSON_DRAWS_PER_HASH)
    cell = F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(BOOTSTRAP_CELLS))
    base = rows.groupBy(cell.alias("_row")).agg(*[F.sum(v).alias(name) for name, v in values.items()])
    exploded = base.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("_g"))
    exploded = exploded.withColumn("_h", F.xxhash64(F.col("_row"), F.col("_g"), F.lit(seed)))
    aggs = []
    for j in range(_POISSON_DRAWS_PER_HASH):
        u = (F.shiftrightunsigned(F.col("_h"), 16 * j).bitwiseAND(F.lit(0xFFFF)).cast("double")
             + F.lit(0.5)) / F.lit(65536.0)
        exploded = exploded.withColumn(f"_w{j}", _poisson_weight(u))
        for name in values:
            aggs.append(F.sum(F.col(f"_w{j}") * F.col(name)).alias(f"{name}_{j}"))
    sums = exploded.groupBy("_g").agg(*aggs)
    per_rep = F.array(*[F.struct(
        (F.col("_g") * _POISSON_DRAWS_PER_HASH + F.lit(j)).alias("replicate"),
        *[F.coalesce(F.col(f"{name}_{j}"), F.lit(0.0)).alias(name) for name in values])
        for j in range(_POISSON_DRAWS_PER_HASH)])
    return sums.select(F.inline(per_rep)).where(F.col("replicate") < replicates)


def _percentile_bounds(stat: Column) -> list[Column]:
    bounds = F.percentile(stat, F.array(F.lit(0.025), F.lit(0.975)))
    return [bounds[0].alias("_lo"), bounds[1].alias("_hi")]


def bootstrap_mean_ci(trades: DataFrame, replicates: int = params.BOOTSTRAP_REPLICATES,
                      seed: int = params.BOOTSTRAP_SEED, key: list[str] = KEY) -> DataFrame:
    """Mean of finite stable volumes with a 95% percentile bootstrap interval."""
    vol = F.col("volume_quote_stable")
    finite = trades.where(vol.isNotNull() & ~F.isnan(vol))
    exact = finite.agg(F.count(F.lit(1)).alias("values"), F.avg(vol).alias("mean"))
    reps = _replicate_sums(finite, {"wx": vol, "w": F.lit(1.0)}, replicates, seed, key)
    stats = reps.where(F.col("w") > 0).agg(*_percentile_bounds(F.col("wx") / F.col("w")))
    return side_by_side(exact, stats).select(
        F.coalesce(F.col("mean"), F.lit(0.0)).alias("mean"),
        F.when(F.col("values") > 0, F.col("_lo")).otherwise(0.0).alias("ci_low"),
        F.when(F.col("values") > 0, F.col("_hi")).otherwise(0.0).alias("ci_high"),
        "values")


def bootstrap_noise_share(trades: DataFrame, replicates: int = params.BOOTSTRAP_REPLICATES,
                          seed: int = params.BOOTSTRAP_SEED, key: list[str] = KEY) -> DataFrame:
    """1 - clean volume / total volume, with a 95% percentile interval over 800 resamples.

    Rows with zero volume add nothing to either weighted sum, so only rows
    carrying volume are expanded into replicates.
    """
    vol = F.coalesce(F.col("volume_quote_stable"), F.lit(0.0))
    clean_vol = F.when(F.col("is_clean") == F.lit(True), vol).otherwise(0.0)
    exact = trades.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(vol), F.lit(0.0)).alias("_t"),
                       F.coalesce(F.sum(clean_vol), F.lit(0.0)).alias("_c"))
    carrying = trades.where(vol != 0)
    reps = _replicate_sums(carrying, {"t": vol, "c": clean_vol}, replicates, seed, key)
    share = F.when(F.col("t") > 0, F.lit(1.0) - F.col("c") / F.col("t")).otherwise(0.0)
    padded = reps.unionByName(_zero_replicates(trades.sparkSession, replicates)) \
        .groupBy("replicate").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    stats = padded.agg(*_percentile_bounds(share))
    estimate = r6(F.when(F.col("_t") != 0, F.lit(1.0) - F.col("_c") / F.col("_t")).otherwise(0.0))
    return side_by_side(exact, stats).select(
        F.lit("bootstrap_noise_volume_share").alias("test_name"), estimate.alias("statistic"),
        F.lit(None).cast("double").alias("p_value"), estimate.alias("estimate"),
        r6(F.coalesce(F.col("_lo"), F.lit(0.0))).alias("ci_low"),
        r6(F.coalesce(F.col("_hi"), F.lit(0.0))).alias("ci_high"), F.col("n"))


def _zero_replicates(spark: SparkSession, replicates: int) -> DataFrame:
    """One zero row per replicate, so a replicate that drew no volume still counts (share 0)."""
    return spark.range(replicates).select(F.col("id").cast("int").alias("replicate"),
                                          F.lit(0.0).alias("t"), F.lit(0.0).alias("c"))


# ---------------------------------------------------------------- Mann-Whitney U

# Equal-depth buckets over distinct values: at least MIN_RANK_BUCKETS, and enough
# that no bucket's window holds more than VALUES_PER_BUCKET distinct values.
MIN_RANK_BUCKETS = 1024
MAX_RANK_BUCKETS = 65536
VALUES_PER_BUCKET = 2_000_000


def _partition_cumulative_table(m: int, limit: int) -> list[int]:
    """P_m(x) for x = 0..limit: integer points c_0..c_m >= 0 with c_0 + 1 c_1 + ... + m c_m = x,
    i.e. the coefficients of 1 / ((1 - q) (1 - q) (1 - q^2) ... (1 - q^m))."""
    table = [1] * (limit + 1)                 # 1 / (1 - q)
    for part in range(1, m + 1):
        for x in range(part, limit + 1):
            table[x] += table[x - part]
    return table


def _partition_cumulative(m: int, x: int, cache: dict) -> int:
    """P_m(x) exactly for any x, by the quasi-polynomial structure of P_m.

    P_m is a polynomial of degree m on each residue class modulo
    L = lcm(1..m); it is interpolated (exact rationals) from m + 1 small
    values of the class, so the cost does not depend on x.
    """
    if x < 0:
        return 0
    period = math.lcm(*range(1, m + 1))
    points = m + 1
    if "table" not in cache:
        cache["table"] = _partition_cumulative_table(m, period * points)
    table = cache["table"]
    if x < len(table):
        return table[x]
    residue, j = x % period, x // period
    values = [table[residue + k * period] for k in range(points)]
    total = Fraction(0)
    for k in range(points):
        term = Fraction(values[k])
        for other in range(points):
            if other != k:
                term *= Fraction(j - other, k - other)
        total += term
    return int(total)


def _exact_mwu_sf(u: float, m: int, n: int) -> float:
    """P(U >= u) under H0 for sample sizes m, n without ties, exactly.

    The counts of U are the coefficients of the Gaussian binomial
    prod_{i=1..m} (1 - q^(n+i)) / (1 - q^i).  By symmetry
    P(U >= u) = P(U <= m n - u); the cumulative count is an inclusion-exclusion
    over the 2^m numerator terms of P_m (see :func:`_partition_cumulative`),
    so the cost is independent of n.  Used only when min(m, n) <= 8.
    """
    m, n = min(m, n), max(m, n)
    tail = m * n - math.ceil(u - 1e-9)
    if tail < 0:
        return 0.0
    cache: dict = {}
    count = 0
    for size in range(m + 1):
        for subset in itertools.combinations(range(1, m + 1), size):
            shift = sum(n + i for i in subset)
            count += (-1) ** size * _partition_cumulative(m, tail - shift, cache)
    return float(min(Fraction(1), Fraction(count, math.comb(m + n, m))))


def mann_whitney_volume(trades: DataFrame) -> DataFrame:
    """Two-sided U test of stable volume (NULL as 0), interesting trades against the rest."""
    spark = trades.sparkSession
    v = F.coalesce(F.col("volume_quote_stable"), F.lit(0.0)).cast("double")
    g1 = F.col("is_orderflow_interesting") == F.lit(True)
    values = trades.groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("t"), count_if(g1).alias("c1"))
    values = values.withColumn("c2", F.col("t") - F.col("c1")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _mann_whitney_from_values(spark, values)
    finally:
        values.unpersist()


def _mann_whitney_from_values(spark: SparkSession, values: DataFrame) -> DataFrame:
    probs = [i / MIN_RANK_BUCKETS for i in range(1, MIN_RANK_BUCKETS)]
    sizes = values.agg(F.sum("c1").alias("n1"), F.sum("c2").alias("n2"),
                       F.count(F.lit(1)).alias("distinct"),
                       F.percentile_approx("v", probs, 4 * MIN_RANK_BUCKETS).alias("cuts")).collect()[0]
    n1, n2 = int(sizes["n1"] or 0), int(sizes["n2"] or 0)
    if n1 < 3 or n2 < 3:
        return spark.createDataFrame([], schemas.TEST_ROW)
    n = n1 + n2

    # Equal-depth buckets over the distinct values; bucket totals (one row per bucket) give
    # each bucket's offset, and a window inside each bucket gives the rest of the prefix sums.
    # The first pass found cut points for MIN_RANK_BUCKETS buckets; more values need more cuts.
    buckets = min(MAX_RANK_BUCKETS, max(MIN_RANK_BUCKETS, math.ceil(sizes["distinct"] / VALUES_PER_BUCKET)))
    if buckets == MIN_RANK_BUCKETS:
        cuts = sorted(set(sizes["cuts"] or []))
    else:
        finer = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(values.approxQuantile("v", finer, 1.0 / (4 * buckets))))
    splits = [-math.inf] + [c for c in cuts if math.isfinite(c)] + [math.inf]
    splits = sorted(set(splits))
    if len(splits) < 3:
        splits = [-math.inf, 0.0, math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="v", outputCol="bucket",
                          handleInvalid="keep").transform(values)
    totals = bucketed.groupBy("bucket").agg(F.sum("t").alias("bt"), F.sum("c1").alias("b1"),
                                            F.sum("c2").alias("b2"))
    w_all = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bounded_broadcast(totals.select(
        "bucket", *[F.coalesce(F.sum(c).over(w_all), F.lit(0)).alias(f"o{c}") for c in ("bt", "b1", "b2")]))
    w_in = Window.partitionBy("bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(offsets, "bucket").select(
        "v", "t", "c1", "c2",
        (F.col("obt") + F.coalesce(F.sum("t").over(w_in), F.lit(0))).alias("before"),
        (F.col("ob1") + F.coalesce(F.sum("c1").over(w_in), F.lit(0))).alias("before1"),
        (F.col("ob2") + F.coalesce(F.sum("c2").over(w_in), F.lit(0))).alias("before2"))

    def kth(before: str, count: str, k: int) -> Column:
        return F.max(F.when((F.col(before) <= k) & (F.lit(k) < F.col(before) + F.col(count)), F.col("v")))

    # Ranks are summed as exact decimals, doubled because ties can give halves.
    twice_midrank = (2 * F.col("before") + F.col("t") + 1).cast("decimal(19,0)")
    tied = F.col("t").cast("double")
    agg = ranked.agg(
        F.sum(F.col("c1").cast("decimal(19,0)") * twice_midrank).alias("r1"),
        F.sum(tied * tied * tied - tied).alias("ties"),
        kth("before1", "c1", (n1 - 1) // 2).alias("m1a"), kth("before1", "c1", n1 // 2).alias("m1b"),
        kth("before2", "c2", (n2 - 1) // 2).alias("m2a"), kth("before2", "c2", n2 // 2).alias("m2b"),
    ).collect()[0]
    u1 = (int(agg["r1"]) - n1 * (n1 + 1)) / 2
    big_u = max(u1, n1 * n2 - u1)
    if min(n1, n2) <= 8 and agg["ties"] == 0:
        p = min(1.0, 2.0 * _exact_mwu_sf(big_u, n1, n2))
    else:
        sigma = math.sqrt(n1 * n2 / 12.0 * ((n + 1) - agg["ties"] / (n * (n - 1))))
        z = (big_u - n1 * n2 / 2.0 - 0.5) / sigma if sigma > 0 else 0.0
        p = min(1.0, math.erfc(z / math.sqrt(2.0))) if sigma > 0 else 1.0
    median_diff = (agg["m1a"] + agg["m1b"]) / 2.0 - (agg["m2a"] + agg["m2b"]) / 2.0
    row = spark.createDataFrame(
        [("mannwhitney_volume_interesting_vs_other", float(u1), float(p), float(median_diff), n)],
        "test_name string, u double, p double, est double, n bigint")
    return row.select("test_name", r4(F.col("u")).alias("statistic"), r6(F.col("p")).alias("p_value"),
                      r6(F.col("est")).alias("estimate"), F.lit(None).cast("double").alias("ci_low"),
                      F.lit(None).cast("double").alias("ci_high"), "n")


# ---------------------------------------------------------------- builders and chi-square

def builder_crosstab(trades: DataFrame, top: int = params.TOP_BUILDERS) -> DataFrame:
    """Trades by builder (top ``top`` by count, ties by name; the rest 'other') and interest.

    The top-k is a distributed take-ordered over per-builder counts; the
    ``top`` names are then broadcast (a bound of ``top`` rows).
    """
    builder = F.coalesce(F.col("fee_recipient"), F.lit("unknown"))
    interesting = F.col("is_orderflow_interesting") == F.lit(True)
    counted = trades.groupBy(builder.alias("b")).agg(
        F.count(F.lit(1)).alias("n"), count_if(interesting).alias("yes"), count_if(~interesting).alias("no"))
    leaders = F.broadcast(counted.orderBy(F.col("n").desc(), F.col("b").asc()).limit(top)
                          .select("b", F.lit(True).alias("_top")))
    grouped = (counted.join(leaders, "b", "left")
               .withColumn("builder", F.when(F.col("_top"), F.col("b")).otherwise(F.lit("other")))
               .groupBy("builder").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")))
    # At most top + 1 builder rows: presence of each interest value over that tiny table.
    everywhere = Window.partitionBy()
    grouped = grouped.withColumns({"_any_yes": F.sum("yes").over(everywhere) > 0,
                                   "_any_no": F.sum("no").over(everywhere) > 0})
    cells = F.array(
        F.when(F.col("_any_no"), F.struct(F.lit(False).alias("is_orderflow_interesting"),
                                          F.col("no").cast("bigint").alias("trades"))),
        F.when(F.col("_any_yes"), F.struct(F.lit(True).alias("is_orderflow_interesting"),
                                           F.col("yes").cast("bigint").alias("trades"))))
    return (grouped.select("builder", F.explode(cells).alias("cell")).where(F.col("cell").isNotNull())
            .select("builder", "cell.is_orderflow_interesting", "cell.trades"))


def chi2_builder(trades: DataFrame, top: int = params.TOP_BUILDERS) -> DataFrame:
    """Chi-square test of interest against builder on the crosstab (Yates when dof is 1)."""
    table = builder_crosstab(trades, top)
    everywhere = Window.partitionBy()
    by_row = Window.partitionBy("builder")
    by_col = Window.partitionBy("is_orderflow_interesting")
    cells = table.select(
        "trades",
        F.sum("trades").over(by_row).alias("row_total"),
        F.sum("trades").over(by_col).alias("col_total"),
        F.sum("trades").over(everywhere).alias("total"),
        F.size(F.collect_set("builder").over(everywhere)).alias("rows"),
        F.size(F.collect_set("is_orderflow_interesting").over(everywhere)).alias("cols"))
    cells = cells.withColumns({
        "expected": F.col("row_total") * F.col("col_total") / F.col("total"),
        "dof": (F.col("rows") - 1) * (F.col("cols") - 1)})
    gap = F.abs(F.col("trades") - F.col("expected"))
    correction = F.when(F.col("dof") == 1, F.least(F.lit(0.5), gap)).otherwise(0.0)
    one = cells.agg(F.sum((gap - correction) * (gap - correction) / F.col("expected")).alias("stat"),
                    F.max("dof").alias("dof"), F.max("rows").alias("rows"), F.max("cols").alias("cols"),
                    F.max("total").alias("n"))
    return one.where((F.col("rows") >= 2) & (F.col("cols") >= 2)).select(
        F.lit("chi2_interesting_vs_fee_recipient").alias("test_name"),
        r4(F.col("stat")).alias("statistic"),
        r6(chi2_sf(F.col("stat"), F.col("dof"))).alias("p_value"),
        F.col("dof").cast("double").alias("estimate"),
        F.lit(None).cast("double").alias("ci_low"), F.lit(None).cast("double").alias("ci_high"), "n")


# ---------------------------------------------------------------- the test table

HYPOTHESES = {
    "wilson_clean_rate": "Share of trades that are clean (95% Wilson score interval).",
    "wilson_interesting_rate": "Share of trades with an order-flow pattern (95% Wilson score interval).",
    "wilson_dust_rate": "Share of trades that are dust (95% Wilson score interval).",
    "bootstrap_noise_volume_share": "Share of stable volume carried by noisy trades (95% percentile bootstrap).",
    "mannwhitney_volume_interesting_vs_other":
        "H0: stable volume of order-flow trades and of other trades has the same distribution.",
    "chi2_interesting_vs_fee_recipient": "H0: order-flow interest is independent of the block builder.",
}


def _interpretation() -> Column:
    p = F.col("p_value")
    with_p = F.when(p < 0.05, F.format_string("p = %.4f: reject the null hypothesis at the 5%% level.", p)) \
        .otherwise(F.format_string("p = %.4f: no evidence against the null hypothesis at the 5%% level.", p))
    interval = F.format_string("estimate %.6f, 95%% interval [%.6f, %.6f] over %d trades.",
                               F.col("estimate"), F.col("ci_low"), F.col("ci_high"), F.col("n"))
    return F.when(p.isNotNull(), with_p).otherwise(interval)


def stat_tests(trades: DataFrame, seed: int = params.BOOTSTRAP_SEED) -> DataFrame:
    """Wilson rates, bootstrap noise share, Mann-Whitney and chi-square as one table (none when empty)."""
    parts = [wilson_rates(trades), bootstrap_noise_share(trades, seed=seed),
             mann_whitney_volume(trades), chi2_builder(trades)]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part.select(*TEST_COLUMNS))
    hypothesis = F.lit(None).cast("string")
    for name, text in HYPOTHESES.items():
        hypothesis = F.when(F.col("test_name") == name, F.lit(text)).otherwise(hypothesis)
    return table.where(F.col("n") > 0).select(
        "test_name", hypothesis.alias("hypothesis"), "statistic", "p_value", "estimate", "ci_low",
        "ci_high", "n", _interpretation().alias("interpretation"))
