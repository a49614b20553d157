"""Quality scorecards of labelled trades: distributions, volume impact, threshold sweep, KPIs.

Each report is one aggregate pass over the trades.  The threshold sweep relabels
dust for all thresholds inside that same pass instead of re-reading the
trades once per threshold.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapgrid import params
from swapgrid.functions.frames import count_if
from swapgrid.functions.rounding import r4, r6, ratio_or_zero
from swapgrid.operators import labels
from swapgrid.schemas import LABEL_COLUMNS


def _true(name: str) -> Column:
    return F.col(name) == F.lit(True)


def volume_or_zero(col: str = "volume_quote_stable") -> Column:
    """Stable volume with NULL and NaN taken as 0."""
    return F.when(F.col(col).isNull() | F.isnan(F.col(col)), F.lit(0.0)).otherwise(F.col(col))


def label_distribution_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trades"),
        count_if(_true("is_dust")).alias("dust"),
        count_if(_true("is_self_churn")).alias("self_churn"),
        count_if(_true("is_clean")).alias("clean"),
        count_if(_true("is_orderflow_interesting")).alias("orderflow_interesting"),
        count_if(_true("is_potential_sandwich_leg")).alias("potential_sandwich_leg"),
    ]


def label_distribution_columns() -> list[Column]:
    t = F.col("trades")
    return [
        "trades", "dust", "self_churn", "clean", "orderflow_interesting", "potential_sandwich_leg",
        r4(ratio_or_zero(F.col("dust"), t)).alias("dust_rate"),
        r4(ratio_or_zero(F.col("self_churn"), t)).alias("self_churn_rate"),
        r4(ratio_or_zero(F.col("clean"), t)).alias("clean_rate"),
        r4(ratio_or_zero(F.col("orderflow_interesting"), t)).alias("interesting_rate"),
    ]


def volume_impact_aggs() -> list[Column]:
    vol = volume_or_zero()
    return [F.coalesce(F.sum(vol), F.lit(0.0)).alias("_total"),
            F.coalesce(F.sum(F.when(_true("is_clean"), vol)), F.lit(0.0)).alias("_clean")]


def volume_impact_columns() -> list[Column]:
    total, clean = F.col("_total"), F.col("_clean")
    return [
        r6(total).alias("total_volume_quote_stable"),
        r6(clean).alias("clean_volume_quote_stable"),
        r6(total - clean).alias("noisy_volume_quote_stable"),
        r4(ratio_or_zero(total - clean, total)).alias("noise_share_of_volume"),
    ]


def label_distribution(labelled: DataFrame) -> DataFrame:
    return labelled.agg(*label_distribution_aggs()).select(*label_distribution_columns())


def volume_impact(labelled: DataFrame) -> DataFrame:
    return labelled.agg(*volume_impact_aggs()).select(*volume_impact_columns())


def _sweep_aggs(thresholds, dust_token: float, churn: str = "is_self_churn") -> list[Column]:
    vol = volume_or_zero()
    aggs = []
    for i, threshold in enumerate(thresholds):
        dust = labels.dust_flag(threshold, dust_token)
        clean = ~dust & ~F.col(churn)
        aggs += [count_if(clean).alias(f"_clean_{i}"), count_if(dust).alias(f"_dust_{i}"),
                 F.coalesce(F.sum(F.when(clean, vol)), F.lit(0.0)).alias(f"_cvol_{i}")]
    return aggs


def _sweep_rows(thresholds) -> Column:
    n, total = F.col("trades"), F.col("_total")
    rows = [F.struct(
        F.lit(float(th)).alias("dust_usdc_threshold"),
        r4(ratio_or_zero(F.col(f"_clean_{i}"), n)).alias("clean_rate"),
        r4(ratio_or_zero(F.col(f"_dust_{i}"), n)).alias("dust_rate"),
        r6(F.col(f"_cvol_{i}")).alias("clean_volume_quote_stable"),
        r4(ratio_or_zero(total - F.col(f"_cvol_{i}"), total)).alias("noise_share_of_volume"),
    ) for i, th in enumerate(thresholds)]
    return F.array(*rows)


def dust_threshold_sweep(trades: DataFrame, thresholds=params.DUST_SWEEP_THRESHOLDS,
                         dust_token: float = params.DUST_TOKEN) -> DataFrame:
    """Relabel dust at each threshold (strict self-churn) in one aggregate pass."""
    labelled = labels.annotate_trades(trades, dust_token=dust_token)
    one = labelled.agg(F.count(F.lit(1)).alias("trades"), *volume_impact_aggs(),
                       *_sweep_aggs(thresholds, dust_token))
    return one.select(F.inline(_sweep_rows(thresholds)))


def qc_scorecard(trades: DataFrame, thresholds=params.DUST_SWEEP_THRESHOLDS,
                 dust_usdc: float = params.DUST_USDC, dust_token: float = params.DUST_TOKEN,
                 already_labelled: bool = False) -> DataFrame:
    """Label distribution, volume impact and caveats, all from one aggregate pass.

    With ``already_labelled`` the report counts the flags that the trades carry,
    and relabels them for the threshold sweep only.
    """
    if already_labelled:
        stored = {c: f"_stored_{c}" for c in LABEL_COLUMNS if c in trades.columns}
        swept = labels.annotate_trades(trades.withColumnsRenamed(stored), dust_token=dust_token)
        swept = swept.withColumnRenamed("is_self_churn", "_churn").drop(*LABEL_COLUMNS)
        labelled = swept.withColumnsRenamed({held: c for c, held in stored.items()})
    else:
        labelled = labels.annotate_trades(trades, dust_usdc, dust_token).withColumn("_churn", F.col("is_self_churn"))
    one = labelled.agg(*label_distribution_aggs(), *volume_impact_aggs(),
                       *_sweep_aggs(thresholds, dust_token, "_churn"))
    one = one.withColumn("_sweep", _sweep_rows(thresholds))
    report = one.select(*label_distribution_columns(), *volume_impact_columns(), "_sweep")
    clean_rates = F.transform(F.col("_sweep"), lambda r: r["clean_rate"])
    caveats = F.filter(F.array(
        F.when(F.col("noise_share_of_volume") > 0.5, F.lit("noise_share_above_half")),
        F.when(F.size(F.array_distinct(clean_rates)) == 1, F.lit("sweep_clean_rate_constant")),
    ), lambda c: c.isNotNull())
    return report.withColumn("caveats", caveats).drop("_sweep")


def orderflow_summary(trades: DataFrame, already_labelled: bool = False) -> DataFrame:
    """Rates of all seven labels, stable volume by label and volume shares (strict labels)."""
    labelled = trades if already_labelled else labels.annotate_trades(trades)
    vol = volume_or_zero()
    flags = {"dust_rate": "is_dust", "self_churn_rate": "is_self_churn", "clean_rate": "is_clean",
             "multi_swap_rate": "is_multi_swap_tx", "burst_rate": "is_same_block_pool_burst",
             "sandwich_rate": "is_potential_sandwich_leg", "interesting_rate": "is_orderflow_interesting"}
    one = labelled.agg(
        F.count(F.lit(1)).alias("trades"),
        *[count_if(_true(flag)).alias(f"_{name}") for name, flag in flags.items()],
        F.coalesce(F.sum(vol), F.lit(0.0)).alias("_total"),
        F.coalesce(F.sum(F.when(_true("is_clean"), vol)), F.lit(0.0)).alias("_clean"),
        F.coalesce(F.sum(F.when(_true("is_orderflow_interesting"), vol)), F.lit(0.0)).alias("_interesting"),
        F.coalesce(F.sum(F.when(_true("is_potential_sandwich_leg"), vol)), F.lit(0.0)).alias("_sandwich"),
    )
    t = F.col("trades")
    return one.select(
        "trades",
        *[r4(ratio_or_zero(F.col(f"_{name}"), t)).alias(name) for name in flags],
        r4(F.col("_total")).alias("total_volume"), r4(F.col("_clean")).alias("clean_volume"),
        r4(F.col("_interesting")).alias("interesting_volume"), r4(F.col("_sandwich")).alias("sandwich_volume"),
        r4(ratio_or_zero(F.col("_interesting"), F.col("_total"))).alias("interesting_share_of_volume"),
        r4(ratio_or_zero(F.col("_clean"), F.col("_total"))).alias("clean_share_of_volume"),
    )


# KPI table: (metric, unit, definition); rates are shares of trade rows.
KPI_DEFINITIONS = [
    ("trades", "count", "Rows in the trades table."),
    ("clean_rate", "share", "Share of trades that are neither dust nor self-churn."),
    ("dust_rate", "share", "Share of trades below the dust thresholds."),
    ("self_churn_rate", "share", "Share of trades where one trader swaps both ways in one pool and transaction."),
    ("noise_share_of_volume", "share", "Share of stable volume carried by dust or self-churn trades."),
    ("interesting_rate", "share", "Share of trades with any order-flow pattern."),
    ("interesting_volume_share", "share", "Stable volume of order-flow trades over total stable volume."),
    ("sandwich_proxy_rate", "share", "Share of trades in an A, B, A direction run within a block and pool."),
    ("multi_swap_rate", "share", "Share of trades whose transaction holds two or more swaps."),
    ("burst_rate", "share", "Share of trades in a block and pool with swaps from two or more transactions."),
    ("total_volume_quote_stable", "usd", "Total stable-quoted volume."),
    ("clean_volume_quote_stable", "usd", "Stable-quoted volume of clean trades."),
]


def qc_kpis(trades: DataFrame) -> DataFrame:
    """Twelve KPI rows (position, metric, value, unit, definition) from one aggregate pass."""
    vol = F.coalesce(F.col("volume_quote_stable"), F.lit(0.0))
    present = set(trades.columns)

    def rate_of(flag: str) -> Column:
        if flag not in present:
            return F.lit(0).cast("bigint").alias(f"_{flag}")
        return count_if(_true(flag)).alias(f"_{flag}")

    flag_names = ["is_clean", "is_dust", "is_self_churn", "is_orderflow_interesting",
                  "is_potential_sandwich_leg", "is_multi_swap_tx", "is_same_block_pool_burst"]
    one = trades.agg(
        F.count(F.lit(1)).alias("n"),
        *[rate_of(flag) for flag in flag_names],
        F.coalesce(F.sum(vol), F.lit(0.0)).alias("_total"),
        F.coalesce(F.sum(F.when(_true("is_clean"), vol)), F.lit(0.0)).alias("_clean") if "is_clean" in present
        else F.lit(0.0).alias("_clean"),
        F.coalesce(F.sum(F.when(_true("is_orderflow_interesting"), vol)), F.lit(0.0)).alias("_interesting")
        if "is_orderflow_interesting" in present else F.lit(0.0).alias("_interesting"),
    )
    n, total = F.col("n"), F.col("_total")
    values = {
        "trades": n.cast("double"),
        "clean_rate": r4(ratio_or_zero(F.col("_is_clean"), n)),
        "dust_rate": r4(ratio_or_zero(F.col("_is_dust"), n)),
        "self_churn_rate": r4(ratio_or_zero(F.col("_is_self_churn"), n)),
        "noise_share_of_volume": r4(ratio_or_zero(total - F.col("_clean"), total)),
        "interesting_rate": r4(ratio_or_zero(F.col("_is_orderflow_interesting"), n)),
        "interesting_volume_share": r4(ratio_or_zero(F.col("_interesting"), r6(total))),
        "sandwich_proxy_rate": r4(ratio_or_zero(F.col("_is_potential_sandwich_leg"), n)),
        "multi_swap_rate": r4(ratio_or_zero(F.col("_is_multi_swap_tx"), n)),
        "burst_rate": r4(ratio_or_zero(F.col("_is_same_block_pool_burst"), n)),
        "total_volume_quote_stable": r6(total),
        "clean_volume_quote_stable": r6(F.col("_clean")),
    }
    rows = F.array(*[F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(metric).alias("metric"),
                              values[metric].cast("double").alias("value"), F.lit(unit).alias("unit"),
                              F.lit(text).alias("definition"))
                     for i, (metric, unit, text) in enumerate(KPI_DEFINITIONS)])
    return one.select(F.inline(rows))


def run_meta(trades: DataFrame, source: str, source_kind: str, clock: datetime | None = None) -> DataFrame:
    """One-row provenance of a snapshot; the clock is a parameter (UTC now by default)."""
    clock = clock or datetime.now(timezone.utc)
    stamp = clock.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    if source_kind.startswith("seed"):
        notes = "Demo data: the trades are generated, not decoded from chain logs."
    else:
        notes = f"Built from the {source_kind} trades table {source}; labels as stored."
    return trades.agg(F.count(F.lit(1)).alias("trade_count")).select(
        F.lit(stamp).alias("generated_at"), F.lit(source).alias("source"),
        F.lit(source_kind).alias("source_kind"), "trade_count", F.lit(notes).alias("notes"))
