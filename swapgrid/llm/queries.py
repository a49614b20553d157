"""One function per corpus query, ``fn(spark, data_dir) -> DataFrame``.

Each reads whole tables of ``data_dir`` (``documents``, ``pages``, ``labels``,
``benchmark``, ``embeddings``), applies one operator and returns a row for each document,
page, or vector and component.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapgrid.llm import (
    alignment, decontamination, digests, licences, lines, mixing, pages, privacy, quality, simhash, substrings,
    toxicity, whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and whether they contaminate it."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality.judge(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out fifth of the labels."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    machine = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, machine).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    return licences.scan_licences(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document gives to a mix of sources by weight."""
    return mixing.mix(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and disclosing terms in every document, as counted and listed spans."""
    found = privacy.find_personal_data(_table(spark, data_dir, "documents"))
    listed = [F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
              for spans in (F.col("base"), F.concat("base", "disclosing"))]
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in privacy.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed[0], 256).alias("base_sha256"), listed[1].alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that repeat or nearly repeat an earlier one."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select(
        "doc_id", F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), "text")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_main_text(_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    kept = substrings.remove_repeated_strings(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays of each group of documents with equal texts."""
    return digests.exact_duplicates(_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer cover every document.

    ``tokenizers`` is the folder of their files, by default the one in TOKENIZER_DIR.
    """
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    return alignment.align_tokenizers(
        _table(spark, data_dir, "documents"), (folder / "byte_bpe_50k.json").read_bytes(),
        (folder / "piece_bpe_32k.model").read_bytes())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen strongest whitened components of every embedding vector."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))
