"""Feature frame, stratified split and weak-label classifiers of trades.

The rule-based labels are the weak targets; the classifiers learn them from
13 numeric features so that their holdout agreement shows how learnable the
rules are.  Training uses ``pyspark.ml`` (distributed L-BFGS logistic
regression), and the split picks exact per-class counts without a global sort.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapgrid import params
from swapgrid.functions.frames import count_if
from swapgrid.functions.rounding import r4, ratio_or_zero
from swapgrid.operators import labels
from swapgrid.operators.quality import volume_or_zero

IDENTITY = ["chain", "tx_hash", "pool_address", "trader", "direction", "block_number", "log_index"]
FEATURES = [
    "amount_sold", "amount_bought", "volume_quote_stable", "log1p_volume", "min_amount",
    "quote_is_stable", "dir_0_to_1", "dir_1_to_0", "peer_count", "has_reverse_peer",
    "same_tx_swap_count", "same_block_pool_swap_count", "same_block_pool_tx_count",
]
WEAK_LABELS = ["is_noisy", "is_orderflow_interesting", "is_clean", "is_dust", "is_self_churn"]
SPLIT_BUCKET_BITS = 12
TRAIN_ROWS_PER_PARTITION = 1_000_000


def peer_features(trades: DataFrame) -> DataFrame:
    """peer_count and has_reverse_peer per (chain, tx_hash, pool_address, trader), repeats counting.

    Identical rows are collapsed into (row, multiplicity) by a partial
    aggregate first, so the window sees each distinct row once; the copies are
    regenerated afterwards.
    """
    columns = trades.columns
    distinct = trades.groupBy(*columns).agg(F.count(F.lit(1)).alias("_m"))
    w = Window.partitionBy("chain", "tx_hash", "pool_address", "trader")
    both = (F.max((F.col("direction") == params.DIR_0_TO_1).cast("int")).over(w) == 1) & \
           (F.max((F.col("direction") == params.DIR_1_TO_0).cast("int")).over(w) == 1)
    counted = distinct.withColumns({
        "peer_count": F.sum("_m").over(w).cast("bigint"),
        "has_reverse_peer": F.coalesce(both, F.lit(False)).cast("int"),
        "_k": F.lit(0).cast("bigint"),
    })
    return labels.regenerate_copies(counted, "_copy").select(*IDENTITY, "peer_count", "has_reverse_peer")


def _features() -> list[Column]:
    """The 13 features of a trade with its volume, peer and neighbour counts."""
    vol = volume_or_zero()
    return [
        F.col("amount_sold"), F.col("amount_bought"),
        vol.alias("volume_quote_stable"),
        F.log1p(F.greatest(vol, F.lit(0.0))).alias("log1p_volume"),
        F.least(F.col("amount_sold"), F.col("amount_bought")).alias("min_amount"),
        F.coalesce(F.col("quote_is_stable"), F.lit(False)).cast("int").alias("quote_is_stable"),
        F.coalesce(F.col("direction") == params.DIR_0_TO_1, F.lit(False)).cast("int").alias("dir_0_to_1"),
        F.coalesce(F.col("direction") == params.DIR_1_TO_0, F.lit(False)).cast("int").alias("dir_1_to_0"),
        *[F.col(c) for c in FEATURES[8:]],
    ]


def feature_frame(trades: DataFrame, dust_usdc: float = params.DUST_USDC) -> DataFrame:
    """13 features and 5 weak 0/1 labels per trade (strict labels, repeats count)."""
    df = labels.annotate_trades(trades, dust_usdc=dust_usdc, peers=True)
    return df.select(
        *IDENTITY, *_features(),
        (~F.col("is_clean")).cast("int").alias("is_noisy"),
        F.col("is_orderflow_interesting").cast("int").alias("is_orderflow_interesting"),
        F.col("is_clean").cast("int").alias("is_clean"),
        F.col("is_dust").cast("int").alias("is_dust"),
        F.col("is_self_churn").cast("int").alias("is_self_churn"),
    )


def _allocate(class_sizes: dict, test_share: float) -> dict:
    """Per-class test counts: floor of the share, the remainder to the largest fractions."""
    n = sum(class_sizes.values())
    n_test = math.ceil(test_share * n)
    exact = {c: n_test * size / n for c, size in class_sizes.items()}
    alloc = {c: math.floor(v) for c, v in exact.items()}
    left = n_test - sum(alloc.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - alloc[c]), c))[:left]:
        alloc[c] += 1
    return alloc


def stratified_split(frame: DataFrame, label: str, seed: int, test_share: float = params.TEST_SHARE) -> DataFrame:
    """Add ``split`` ('train'/'test'): exactly ceil(share * n) test rows, class shares kept.

    Identical rows are collapsed into (row, multiplicity) first, so repeats of
    one row never pile into one task.  Distinct rows get a seeded 64-bit hash
    key; multiplicity sums per (class, top-12-bit key bucket), at most
    2 x 4096 rows, locate each class's cut bucket; only distinct rows of that
    bucket are ranked, and the row at the cut may send part of its copies to
    each side.
    """
    columns = frame.columns
    distinct = frame.groupBy(*columns).agg(F.count(F.lit(1)).alias("_m"))
    keyed = distinct.withColumn("_key", F.xxhash64(*[F.col(c) for c in columns], F.lit(seed)))
    keyed = keyed.withColumn("_bucket", F.shiftrightunsigned(F.col("_key"), 64 - SPLIT_BUCKET_BITS))
    counts = [(r[label], r["_bucket"], int(r["rows"]))
              for r in keyed.groupBy(label, "_bucket").agg(F.sum("_m").alias("rows")).collect()]
    sizes: dict = {}
    for cls, _, rows in counts:
        sizes[cls] = sizes.get(cls, 0) + rows
    if len(sizes) < 2:
        raise ValueError(f"stratified split needs two classes of {label}, found {sorted(sizes)}")
    alloc = _allocate(sizes, test_share)
    cut = {}
    for cls, want in alloc.items():
        running = 0
        for _, bucket, rows in sorted((c for c in counts if c[0] == cls), key=lambda c: c[1]):
            if running + rows >= want:
                cut[cls] = (bucket, want - running)
                break
            running += rows
        else:
            cut[cls] = (1 << SPLIT_BUCKET_BITS, 0)
    below = F.lit(False)
    at = F.lit(False)
    quota = F.lit(0).cast("bigint")
    for cls, (bucket, rest) in cut.items():
        is_cls = F.col(label) == F.lit(cls)
        below = below | (is_cls & (F.col("_bucket") < bucket))
        at = at | (is_cls & (F.col("_bucket") == bucket))
        quota = F.when(is_cls, F.lit(rest).cast("bigint")).otherwise(quota)
    keyed = keyed.withColumns({"_below": below, "_at": at, "_quota": quota})
    plain = keyed.where(~F.col("_at")).withColumn(
        "_k", F.when(F.col("_below"), F.col("_m")).otherwise(F.lit(0).cast("bigint")))
    earlier = Window.partitionBy(label, "_bucket").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_m").over(earlier), F.lit(0)).cast("bigint")
    edge = keyed.where(F.col("_at")).withColumn(
        "_k", F.greatest(F.lit(0).cast("bigint"), F.least(F.col("_m"), F.col("_quota") - before)))
    sides = plain.unionByName(edge)
    split = labels.regenerate_copies(sides, "_test")
    return split.select(*columns, F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")).alias("split"))


def split_counts(split_frame: DataFrame, label: str) -> DataFrame:
    return split_frame.groupBy(label, "split").agg(F.count(F.lit(1)).alias("rows"))


def classification_metrics(predictions: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 (0 on a zero denominator) with counts."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    one = predictions.agg(
        count_if((y == 0) & (p == 0)).alias("tn"), count_if((y == 0) & (p == 1)).alias("fp"),
        count_if((y == 1) & (p == 0)).alias("fn"), count_if((y == 1) & (p == 1)).alias("tp"))
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return one.select(
        r4(ratio_or_zero(tp + tn, tp + tn + fp + fn)).alias("accuracy"),
        r4(ratio_or_zero(tp, tp + fp)).alias("precision"),
        r4(ratio_or_zero(tp, tp + fn)).alias("recall"),
        r4(ratio_or_zero(2 * tp, 2 * tp + fp + fn)).alias("f1"),
        "tn", "fp", "fn", "tp")


def rubric_agreement(predictions: DataFrame, label_name: str, n_train: int, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    metrics = classification_metrics(predictions, label, prediction)
    dis = F.col("fp") + F.col("fn")
    n_test = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return metrics.select(
        F.lit(label_name).alias("label"), "accuracy", "precision", "recall", "f1",
        "tn", "fp", "fn", "tp", dis.alias("disagreements"),
        r4(ratio_or_zero(dis, n_test)).alias("disagreement_rate"),
        F.lit(n_train).cast("bigint").alias("n_train"), n_test.cast("bigint").alias("n_test"),
        F.when(F.col("f1") < params.LOW_F1, F.lit(f"f1_below_{params.LOW_F1}")).alias("caveat"))


def score_trades(trades: DataFrame, model: PipelineModel) -> DataFrame:
    """How likely each labelled swap is noise by a fitted noise model, beside its rule-based label.

    ``trades`` are labelled swaps with their pool's ``quote_is_stable``; a missing amount
    or volume counts as 0.  Nothing is fitted, so equal features get equal probabilities.
    """
    peers = Window.partitionBy("chain", "tx_hash", "pool_address", "trader")
    both_ways = [F.max((F.col("direction") == d).cast("int")).over(peers) == 1 for d in params.KNOWN_DIRECTIONS]
    frame = trades.fillna(0.0, ["amount_sold", "amount_bought"]).withColumns({
        "peer_count": F.count(F.lit(1)).over(peers),
        "has_reverse_peer": F.coalesce(both_ways[0] & both_ways[1], F.lit(False)).cast("int"),
    })
    frame = frame.select("chain", "tx_hash", "log_index", (~F.col("is_clean")).cast("int").alias("label"), *_features())
    probability = vector_to_array("probability")[1]
    scored = model.transform(frame).select("chain", "tx_hash", "log_index", "label", probability.alias("probability"))
    prediction = (F.col("probability") > 0.5).cast("int")
    return scored.select("chain", "tx_hash", "log_index", "label", prediction.alias("prediction"), "probability",
                         (prediction != F.col("label")).alias("disagrees"))


def train_label_classifier(frame: DataFrame, label: str, seed: int,
                           test_share: float = params.TEST_SHARE) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit standardised, class-balanced L2 logistic regression on the train side.

    Returns (model, test predictions with ``label`` and ``prediction``, agreement row).
    sklearn's C = 1 objective with balanced weights n / (2 x class size) equals
    Spark's weighted mean loss with regParam = 1 / n_train; the stopping
    tolerance is 1e-4 and the iteration cap 1000, as in sklearn's defaults.
    """
    frame = frame.persist()        # read by the split's bucket counts and again by the split itself
    split = stratified_split(frame, label, seed, test_share).persist()
    train = split.where(F.col("split") == "train").withColumn("label", F.col(label).cast("double"))
    test = split.where(F.col("split") == "test").withColumn("label", F.col(label).cast("double"))
    sizes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    if len(sizes) < 2:
        split.unpersist()
        raise ValueError(f"the train side of {label} holds a single class")
    n_train = sum(sizes.values())
    weights = {cls: n_train / (2.0 * size) for cls, size in sizes.items()}
    weight = F.when(F.col("label") == 1.0, F.lit(weights[1.0])).otherwise(F.lit(weights[0.0]))
    # Every optimizer iteration is one pass over the training rows; size the
    # partitions by rows (about TRAIN_ROWS_PER_PARTITION each) so a small set
    # is not spread over many near-empty tasks.  Never adds a shuffle.
    parts = max(1, math.ceil(n_train / TRAIN_ROWS_PER_PARTITION))
    train = train.withColumn("weight", weight).coalesce(parts)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=1.0 / n_train, elasticNetParam=0.0, standardization=False,
                           maxIter=1000, tol=1e-4),
    ])
    model = pipeline.fit(train)
    predictions = model.transform(test).select("label", "prediction")
    agreement = rubric_agreement(predictions, label, n_train)
    return model, predictions, agreement
