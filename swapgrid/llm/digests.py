"""Exact duplicates of documents, found in a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new batch of documents is
shuffled by digest once and anti-joined with the index by sort-merge; the index itself
is read bucket by bucket, without a shuffle, however large it has grown.  What the index
lacks is appended in the same buckets.

Two texts are equal when they are identical without ASCII white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swapgrid.session import Scratch, new_run_dir

BLANKS = " \t\n\x0b\f\r"
BUCKETS = 64
#: A text with more than one in so many documents is hot: there are fewer such texts than this.
HOT_SHARE = 2_000

ENTRY = "digest binary, n_chars long, doc_id long"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def _better(a: str, b: str) -> str:
    """SQL: whether entry ``a`` is to stay rather than ``b`` of the same digest, or is the same."""
    return (f"({a}.n_chars > {b}.n_chars or ({a}.n_chars = {b}.n_chars and "
            f"({b}.doc_id is null or {a}.doc_id <= {b}.doc_id)))")


class DigestIndex:
    """The documents seen so far: of equal texts, the one with most characters, then the smallest id.

    ``name`` is the index's table in the session's catalogue, ``folder`` its place in
    shared storage.  An index outlives its session: open it again with the same folder
    and number of buckets.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, buckets: int = BUCKETS):
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ENTRY}) USING parquet LOCATION '{folder}' "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS")

    def entries(self) -> DataFrame:
        """All entries, superseded ones too."""
        return self.spark.table(self.name)

    def add(self, candidates: DataFrame) -> None:
        """Append those of ``candidates(digest, n_chars, doc_id)`` that the index lacks.

        An entry is also appended if it is to stay rather than the one indexed earlier, so
        the order of batches doesn't matter.  Adding a batch again appends nothing.  A batch
        is visible as a whole or, if the run was stopped, not at all.
        """
        fresh = candidates.alias("new").join(
            self.entries().alias("old").hint("merge"),
            F.expr(f"new.digest = old.digest and {_better('old', 'new')}"), "left_anti")
        (fresh.select("digest", "n_chars", "doc_id").repartition(self.buckets, "digest")
         .write.insertInto(self.name))
        self.spark.catalog.refreshTable(self.name)

    def kept(self) -> DataFrame:
        """``(digest, keep_id)``: the document that stays of each text."""
        return self.entries().groupBy("digest").agg(
            F.expr("min_by(doc_id, struct(-n_chars, doc_id is null, doc_id))").alias("keep_id"))


def exact_duplicates(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Every document with the one that stays of its text (``keep_id``) and the number of equal texts.

    ``docs`` are added to ``index``, by default a new one, and judged against all that it
    holds; ``group_size`` counts equal texts within ``docs``.  A document that comes again
    under the same id and length stays both times.  NULL and white space are equal to the
    empty text.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "digests")
    if index is None:
        folder = new_run_dir(spark, "digest-index")
        index = DigestIndex(spark, folder.rsplit("/", 1)[1].replace("-", "_"), folder)
    text = F.col("text")
    seen = scratch.save(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(normalised(text).cast("binary"), 256)).alias("digest"),
        F.coalesce(F.length(text), F.lit(0)).cast("long").alias("n_chars")), "seen")
    groups = scratch.save(seen.groupBy("digest").agg(
        F.count("*").alias("group_size"),
        F.expr("min(struct(-n_chars as less, doc_id is null as missing, doc_id))").alias("best")), "groups")
    index.add(groups.select("digest", (-F.col("best.less")).alias("n_chars"), "best.doc_id"))

    verdicts = groups.select("digest", "group_size").join(index.kept().hint("merge"), "digest")
    verdicts = scratch.save(verdicts, "verdicts")
    # Single documents need no second look, and hot texts are few enough to broadcast.
    total = seen.count()
    hot = F.col("group_size") > F.lit(total / HOT_SHARE)
    columns = ["doc_id", "digest", "n_chars", "keep_id", "group_size"]
    beside_hot = seen.join(F.broadcast(verdicts.where(hot)), "digest", "left").select(columns)
    judged = beside_hot.where("group_size is not null").union(
        beside_hot.where("group_size is null").select("doc_id", "digest", "n_chars")
        .join(verdicts.where(~hot), "digest").select(columns))
    return judged.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
