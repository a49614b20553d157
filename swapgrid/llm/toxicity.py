"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight for each term, the machine learns a short factor for it; the
product of two factors weighs the pair.  So a term can count for more in company
than alone.  Terms are words and the beginnings of words, which catches inflected
and compounded forms.

Two kinds of terms take part, however many there are: those that tell the classes
apart by themselves, and words that do so only in company, such as two harmless words
that are an insult side by side.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid.llm.text import map_rows, terms, text_bytes
from swapgrid.session import Scratch

#: Terms fall into so many hash values.
HASH_BITS = 22
#: Lengths in bytes of the word beginnings that count as terms.
STEMS = (4, 5, 6, 8)
#: Two-proportion z-scores from which a term, or a pair of neighbouring words, tells the classes apart.
#: There are far more pairs than terms, so more of them would pass a lower score by chance.
CLEAR_TERM, CLEAR_PAIR = 2.0, 7.0
MIN_DOCS = 5
#: Words up to this far apart are neighbours.
NEAR = 4
#: Labelled documents used for training: the first so many by hash of their id.
MAX_TRAINING_DOCS = 50_000
FACTORS = 4


def term_hashes(word: bytes) -> list[int]:
    """Hash values of a word and of its beginnings."""
    digest = xxhash.xxh32_intdigest
    keep = (1 << HASH_BITS) - 1
    return [digest(b"=" + word) & keep] + [digest(word[:n]) & keep for n in STEMS if len(word) >= n]


def hashed_terms(text: bytes) -> list[int]:
    """The distinct hash values of a text's terms."""
    return list({h for word in set(terms(text)) for h in term_hashes(word)})


def training_rows(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCS) -> DataFrame:
    """``(label, terms, sequence)`` of at most about ``most`` labelled documents.

    The sample is bounded, so its ids can be sent to all tasks and the texts need
    no shuffle.  ``sequence`` has the hash value of each word, in order.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("double").alias("label")).dropna().dropDuplicates(["doc_id"])
    share = min(1.0, most / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    found = text_bytes(docs.join(F.broadcast(sample), "doc_id"), "label", "text")
    return map_rows(found, lambda label, body: [(label, hashed_terms(body), [term_hashes(w)[0] for w in terms(body)])],
                    "label double, terms array<int>, sequence array<int>")


def neighbours(sequence: list[int], often: np.ndarray) -> list[int]:
    """The distinct pairs of different words near each other, as ``smaller << HASH_BITS | larger``.

    ``often`` says for each hash value in which classes the word is frequent enough, as bits;
    two words make a pair only if they share a class.
    """
    words = np.array(sequence, dtype=np.int64)
    classes = often[words]
    found = []
    for gap in range(1, NEAR + 1):
        a, b = words[:-gap], words[gap:]
        use = ((classes[:-gap] & classes[gap:]) != 0) & (a != b)
        found.append((np.minimum(a, b)[use] << HASH_BITS) | np.maximum(a, b)[use])
    return np.unique(np.concatenate(found)).tolist()


def least_documents(own: int, other: int, least: float) -> int:
    """In how many of a class's ``own`` documents a value must occur to reach the z-score ``least``.

    Occurring in the other class as well only lowers the score, so with fewer documents
    in both classes no value reaches it.
    """
    n = np.arange(1, own + 1)
    shared = (n + 1) / (own + other + 2)
    enough = n[n / own / np.sqrt(shared * (1 - shared) * (1 / own + 1 / other)) >= least - 1e-9]
    return int(enough[0]) if len(enough) else own + 1


def _counts(rows: DataFrame, column: str, toxic: int, clean: int) -> DataFrame:
    """Toxic (t) and clean (c) documents of each value of the array ``column``, and the z-score of their shares."""
    counts = rows.select("label", F.explode(column).alias("value")).groupBy("value").agg(
        F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c")).where(F.col("t") + F.col("c") >= MIN_DOCS)
    shared = (F.col("t") + F.col("c") + 1) / (toxic + clean + 2)
    z = F.abs(F.col("t") / toxic - F.col("c") / clean) / F.sqrt(shared * (1 - shared) * (1 / toxic + 1 / clean))
    return counts.select("value", "t", "c", z.alias("z"))


def telling_terms(rows: DataFrame) -> list[int]:
    """Terms that tell the classes apart, and words that do so only beside another one."""
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1.0, 0), sizes.get(0.0, 0)
    if not toxic or not clean:
        return []
    # A pair occurs in no more documents than its rarer word, so most pairs needn't be counted.
    in_toxic, in_clean = (least_documents(*s, CLEAR_PAIR) for s in ((toxic, clean), (clean, toxic)))
    alone, often = [], np.zeros(1 << HASH_BITS, dtype=np.uint8)
    for r in _counts(rows, "terms", toxic, clean).where(
            (F.col("z") >= CLEAR_TERM) | (F.col("t") >= in_toxic) | (F.col("c") >= in_clean)).collect():
        if r.z >= CLEAR_TERM:
            alone.append(r.value)
        # A word as clear as a pair must be makes its pairs clear, whatever stands beside it.
        if r.z < CLEAR_PAIR:
            often[r.value] = (r.t >= in_toxic) | (r.c >= in_clean) << 1
    pairs = map_rows(rows.select("label", "sequence"), lambda label, words: [(label, neighbours(words, often))],
                     "label double, pairs array<long>")
    together = [r.value for r in _counts(pairs, "pairs", toxic, clean).where(F.col("z") >= CLEAR_PAIR).collect()]
    return sorted({*alone, *(p >> HASH_BITS for p in together), *(p & ((1 << HASH_BITS) - 1) for p in together)})


class Machine:
    """A fitted factorization machine: bias, weights and factors by term number."""

    def __init__(self, numbers: dict[int, int], bias: float, weights: np.ndarray, factors: np.ndarray):
        self.numbers, self.bias, self.weights, self.factors = numbers, bias, weights, factors
        self._known: dict[bytes, tuple[int, ...]] = {}

    def score(self, text: bytes) -> float:
        """Probability that the text is toxic."""
        known, found = self._known, set()
        for word in set(terms(text)):
            at = known.get(word)
            if at is None:
                if len(known) >= 300_000:  # a memory of recent words, not of all
                    known.clear()
                at = known[word] = tuple(self.numbers[h] for h in term_hashes(word) if h in self.numbers)
            found.update(at)
        at = sorted(found)
        own = self.factors[at]
        pairs = 0.5 * float((own.sum(axis=0) ** 2 - (own ** 2).sum(axis=0)).sum())
        margin = self.bias + float(self.weights[at].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def fit(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit on the labelled documents; without both classes every score is the toxic share."""
    scratch = Scratch(docs.sparkSession, "toxicity")
    rows = scratch.save(training_rows(docs, labels), "training")
    numbers = {term: n for n, term in enumerate(telling_terms(rows))}
    if not numbers:
        share = min(max(rows.agg(F.avg("label")).first()[0] or 0.0, 1e-6), 1 - 1e-6)
        return Machine({}, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, FACTORS)))

    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(t) for t in numbers], inputCol="terms", outputCol="features").setBinary(True)
    vectors = vectorizer.transform(rows.select("label", F.col("terms").cast("array<string>").alias("terms")))
    model = FMClassifier(featuresCol="features", factorSize=FACTORS, solver="adamW", stepSize=0.1, maxIter=60,
                         regParam=1e-4, initStd=0.01, seed=7).fit(
        vectors.select("label", "features").coalesce(docs.sparkSession.sparkContext.defaultParallelism))
    scratch.drop("training")
    return Machine(numbers, model.intercept, model.linear.toArray(), model.factors.toArray())


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs``; 1 from a score of one half.

    NULL and empty texts have no terms and get the score of the bias alone.
    Repeated rows stay, and other columns are ignored.
    """
    scored = map_rows(text_bytes(docs), lambda i, body: [(i, machine.score(body))], "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
