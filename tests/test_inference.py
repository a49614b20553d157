"""Statistical tests: pinned values on hand-built trades and brute-force cross-checks."""

import itertools
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from made_trades import made_trades, trades_frame, volume
from swapgrid.functions.rounding import r4, r6
from swapgrid.operators import inference, labels

TRADE_COLUMNS = "chain string, tx_hash string, log_index bigint, volume_quote_stable double, " \
                "is_orderflow_interesting boolean, is_clean boolean, is_dust boolean, fee_recipient string"


def _sample_trades(spark):
    rows = [dict(r, volume_quote_stable=volume(r) or None) for r in made_trades(7)]      # stored trades hold no NaN
    labelled = labels.annotate_trades(trades_frame(spark, rows))
    return labelled.select("chain", "tx_hash", "log_index", "volume_quote_stable", "is_orderflow_interesting",
                           "is_clean", "is_dust", "fee_recipient")


def test_wilson_pinned(spark):
    trades = _sample_trades(spark)
    rows = {r.test_name: r for r in inference.wilson_rates(trades).collect()}
    labelled = trades.collect()
    for name, flag in (("wilson_clean_rate", "is_clean"), ("wilson_dust_rate", "is_dust")):
        n, p, z = len(labelled), sum(r[flag] for r in labelled) / len(labelled), 1.96
        middle, half = p + z * z / (2 * n), z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
        bounds = (middle - half) / (1 + z * z / n), (middle + half) / (1 + z * z / n)
        assert (rows[name].ci_low, rows[name].ci_high) == pytest.approx(bounds, abs=1e-6)
    twenty = spark.createDataFrame([(i < 5,) for i in range(20)], "is_clean boolean").withColumns(
        {"is_orderflow_interesting": F.lit(False), "is_dust": F.lit(False)})
    got = [r for r in inference.wilson_rates(twenty).collect() if r.test_name == "wilson_clean_rate"][0]
    assert (got.ci_low, got.ci_high) == (0.11186, 0.468705)


def test_wilson_empty_is_zero(spark):
    empty = spark.createDataFrame([], "is_clean boolean, is_orderflow_interesting boolean, is_dust boolean")
    for r in inference.wilson_rates(empty).collect():
        assert (r.statistic, r.ci_low, r.ci_high, r.n) == (0.0, 0.0, 0.0, 0)


def _builders(spark):
    # Invented: volume, whether interesting, and builder.
    rows = [(10.0, True, "x"), (20.0, True, "x"), (5.0, False, "x"),
            (30.0, True, "y"), (15.0, False, "y"), (25.0, False, "y"), (1.0, False, "y")]
    return spark.createDataFrame([("eth", f"0x{i}", i, v, hot, True, False, b) for i, (v, hot, b) in enumerate(rows)],
                                 TRADE_COLUMNS)


def test_builders_worked_by_hand(spark):
    trades = _builders(spark)
    mw = inference.mann_whitney_volume(trades).collect()[0]
    # 2 + 3 + 4 wins; 7 of the 35 ways to pick three of seven do as well or better.
    assert (mw.statistic, mw.p_value, mw.estimate) == (9.0, 0.4, 10.0)
    chi = inference.chi2_builder(trades).collect()[0]
    # 7 (|2 * 3 - 1 * 1| - 3.5)^2 / (3 * 4 * 3 * 4)
    assert (chi.statistic, chi.estimate, chi.n) == (0.1094, 1.0, 7)
    assert chi.p_value == pytest.approx(math.erfc(math.sqrt(0.109375 / 2)), abs=1e-6)
    table = {(r.builder, r.is_orderflow_interesting): r.trades for r in inference.builder_crosstab(trades).collect()}
    assert table == {("x", False): 1, ("x", True): 2, ("y", False): 3, ("y", True): 1}


def test_crosstab_folds_other_and_keeps_zero_cells(spark):
    rows = [("eth", f"0x{i}", 1, 1.0, i % 2 == 0, True, False, b)
            for i, b in enumerate(["a"] * 5 + ["b"] * 4 + ["c"] * 3 + ["d"] * 2 + ["e", "f"] + [None] * 2)]
    table = {(r.builder, r.is_orderflow_interesting): r.trades
             for r in inference.builder_crosstab(spark.createDataFrame(rows, TRADE_COLUMNS)).collect()}
    builders = {b for b, _ in table}
    assert builders == {"a", "b", "c", "d", "other"}   # d and unknown tie at 2; the smaller name wins
    assert sum(table.values()) == 18
    assert len(table) == 10


def test_no_rows_below_three_per_group(spark):
    rows = [("eth", f"0x{i}", 1, float(i), i < 2, True, False, "x") for i in range(10)]
    assert inference.mann_whitney_volume(spark.createDataFrame(rows, TRADE_COLUMNS)).count() == 0
    one_builder = [("eth", f"0x{i}", 1, float(i), i < 5, True, False, "x") for i in range(10)]
    assert inference.chi2_builder(spark.createDataFrame(one_builder, TRADE_COLUMNS)).count() == 0


def _brute_mwu(values, groups):
    df = pd.DataFrame({"v": values, "g": groups})
    df["r"] = df["v"].rank(method="average")
    n1, n2 = int(df.g.sum()), int((~df.g).sum())
    n = n1 + n2
    u1 = df.loc[df.g, "r"].sum() - n1 * (n1 + 1) / 2
    ties = sum(t ** 3 - t for t in df["v"].value_counts())
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1))))
    z = (max(u1, n1 * n2 - u1) - n1 * n2 / 2 - 0.5) / sigma
    est = df.loc[df.g, "v"].median() - df.loc[~df.g, "v"].median()
    return u1, min(1.0, math.erfc(z / math.sqrt(2))), est


def test_mann_whitney_matches_brute_force_with_ties(spark):
    rng = random.Random(3)
    values = [float(rng.choice([0, 0, 0, 1, 2, 3.5, 10, 10, 42])) + (rng.random() if rng.random() < 0.5 else 0)
              for _ in range(400)]
    groups = [rng.random() < 0.4 for _ in values]
    rows = [("eth", f"0x{i}", i, v, g, True, False, "x") for i, (v, g) in enumerate(zip(values, groups))]
    got = inference.mann_whitney_volume(spark.createDataFrame(rows, TRADE_COLUMNS)).collect()[0]
    u1, p, est = _brute_mwu(values, groups)
    r = lambda x, k: math.floor(x * 10 ** k + 0.5) / 10 ** k
    assert got.statistic == r(u1, 4)
    assert got.p_value == pytest.approx(r(p, 6), abs=1.1e-6)
    assert got.estimate == pytest.approx(r(est, 6), abs=1e-9)


@pytest.mark.parametrize("m,n", [(3, 3), (3, 5), (4, 6), (8, 9), (2, 8)])
def test_exact_u_distribution_by_enumeration(m, n):
    counts = {}
    for chosen in itertools.combinations(range(m + n), m):
        u = sum(chosen) - m * (m - 1) / 2
        counts[u] = counts.get(u, 0) + 1
    total = math.comb(m + n, m)
    for u in range(0, m * n + 1):
        expected = sum(c for k, c in counts.items() if k >= u) / total
        assert inference._exact_mwu_sf(u, m, n) == pytest.approx(expected, rel=1e-12, abs=1e-15)


def test_bootstrap_intervals(spark):
    trades = _sample_trades(spark)
    share = inference.bootstrap_noise_share(trades).collect()[0]
    value = lambda r: r.volume_quote_stable or 0.0
    rows = trades.collect()
    noise = sum(value(r) for r in rows if not r.is_clean) / sum(map(value, rows))
    assert share.statistic == share.estimate == pytest.approx(noise, abs=1e-6)
    assert share.ci_low <= share.estimate <= share.ci_high
    again = inference.bootstrap_noise_share(trades).collect()[0]
    assert (again.ci_low, again.ci_high) == (share.ci_low, share.ci_high)
    mean = inference.bootstrap_mean_ci(trades).collect()[0]
    known = [r.volume_quote_stable for r in rows if value(r) > 0]
    assert mean["values"] == len(known)
    assert mean["mean"] == pytest.approx(sum(known) / len(known))
    assert mean.ci_low <= mean["mean"] <= mean.ci_high


def test_bootstrap_matches_resampling_distribution(spark):
    """Percentile bounds land close to a multinomial bootstrap of the same values."""
    rng = random.Random(11)
    values = [rng.lognormvariate(3, 1.2) for _ in range(3000)]
    rows = [("eth", f"0x{i}", i, v, False, rng.random() < 0.8, False, "x") for i, v in enumerate(values)]
    got = inference.bootstrap_mean_ci(spark.createDataFrame(rows, TRADE_COLUMNS)).collect()[0]
    import numpy as np
    gen = np.random.default_rng(42)
    arr = np.array(values)
    means = np.array([arr[gen.integers(0, len(arr), len(arr))].mean() for _ in range(800)])
    low, high = np.percentile(means, [2.5, 97.5])
    width = high - low
    assert abs(got.ci_low - low) <= width / 4
    assert abs(got.ci_high - high) <= width / 4


def test_stat_tests_table(spark):
    table = inference.stat_tests(_sample_trades(spark)).collect()
    names = {r.test_name for r in table}
    assert names == {"wilson_clean_rate", "wilson_interesting_rate", "wilson_dust_rate",
                     "bootstrap_noise_volume_share", "mannwhitney_volume_interesting_vs_other",
                     "chi2_interesting_vs_fee_recipient"}
    assert all(r.hypothesis and r.interpretation for r in table)
    empty = spark.createDataFrame([], TRADE_COLUMNS)
    assert inference.stat_tests(empty).count() == 0


def test_exact_u_tail_for_a_huge_group():
    """The exact tail costs the same for any group size and stays a probability."""
    mid = inference._exact_mwu_sf(4 * 10 ** 9, 8, 10 ** 9)
    assert 0.5 <= mid <= 0.5 + 1e-6
    assert inference._exact_mwu_sf(0, 8, 10 ** 9) == 1.0
    assert inference._exact_mwu_sf(8 * 10 ** 9, 8, 10 ** 9) == pytest.approx(1 / math.comb(10 ** 9 + 8, 8))


def test_large_values_are_not_capped(spark):
    row = spark.createDataFrame([(1.0e13, 2.0e15, 1.2345678)], "a double, b double, c double").select(
        r6(F.col("a")), r4(F.col("b")), r4(F.col("c"))).first()
    assert tuple(row) == (1.0e13, 2.0e15, 1.2346)
