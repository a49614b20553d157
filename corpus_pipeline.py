"""Prepare a document corpus for training, stage by stage.

Toxic documents go, repeated lines are taken out, one document of each group of
near-duplicates stays, documents that hold benchmark passages go, and the rest is
mixed by source.  Each stage is written as Parquet, so a lost executor or a
restart costs one stage at most.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/mix")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapgrid.functions.frames import bounded_broadcast
from swapgrid.llm import decontamination, lines, mixing, simhash, toxicity
from swapgrid.session import Scratch

BROADCAST_ROWS = 500_000


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``rejected``."""
    rejected = Scratch(docs.sparkSession, name).save(rejected.select("doc_id"), "rejected")
    return docs.join(bounded_broadcast(rejected, BROADCAST_ROWS), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on all labels, doesn't predict to be toxic."""
    machine = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, toxicity.score(docs, machine).where("predicted = 1"), "toxic")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their texts without lines that occur earlier."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id <> component_id"), "copies")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty repeats a benchmark passage."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, decontamination.contamination(docs, items).where("contaminated"), "contaminated")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the mix, with ``taken``: how many of their words it takes, repeats counted."""
    taken = mixing.mix(docs).where("taken > 0").select("doc_id", "taken").dropDuplicates(["doc_id"])
    return docs.drop("taken").join(taken, "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed corpus made from the ``documents`` table of ``data_dir``."""
    scratch = Scratch(spark, "corpus")
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for name, stage in STAGES:
        name = name.replace(" ", "-")
        docs = scratch.save(stage(spark, docs, data_dir), name)
        if before:
            scratch.drop(before)
        before = name
    return docs
