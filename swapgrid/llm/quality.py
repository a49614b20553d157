"""Quality rules with risk-controlled cutoffs.

A rule rejects documents whose measured share (of symbols, of repeated words and
so on) exceeds a cutoff.  Cutoffs are learned for each stratum from labelled
documents: the strictest one is taken for which an exact binomial test still
shows that at most ``risk`` of the good documents would be rejected.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid.functions.frames import bounded_broadcast
from swapgrid.llm.text import BLANKS, map_rows, text_bytes, words
from swapgrid.session import Scratch

SYMBOLS = b"#*$%&|<>"
#: Blanks, and the bytes that continue a UTF-8 character.
_NOT_COUNTED = BLANKS + bytes(range(0x80, 0xC0))
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Largest share of a stratum's good documents that all rules together may reject.
RISK = 0.02
#: Chance that any cutoff of any stratum breaks that promise.
ERROR = 0.05
#: Cutoffs tried for a rule: its scale is divided into this many steps.
STEPS = 100
#: What each rule measures, and the value at the end of its scale.
RULES = {
    "symbol_share": ("n_symbols / nullif(n_words, 0)", 1.0),
    "repeated_share": ("n_repeat_words / nullif(n_words, 0)", 1.0),
    "dup_line_share": ("n_dup_lines / nullif(n_lines, 0)", 1.0),
    "word_length": ("word_chars / nullif(n_words, 0)", 50.0),
}


def measure(text: bytes) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, lines with a word, repeated lines, and repeated words.

    A repeated word stands in a window of three words that occurs at least twice
    in the text.
    """
    w = words(text)
    chars = len(text.translate(None, _NOT_COUNTED))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    seen: set[tuple] = set()
    again: set[tuple] = set()
    for window in zip(w, w[1:], w[2:]):
        (again if window in seen else seen).add(window)
    repeated = 0
    if again:
        covered = 0  # up to which word
        for i, window in enumerate(zip(w, w[1:], w[2:])):
            if window in again:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return len(w), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated


def measures(docs: DataFrame, stratum: str) -> DataFrame:
    """The counts of ``measure``, the stratum and the base verdict for every document."""
    counted = map_rows(
        text_bytes(docs, "doc_id", "text", stratum), lambda i, s, body: [(i, s, *measure(body))],
        "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_lines long, "
        "n_dup_lines long, n_repeat_words long")
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def rejection_excluded(rejected: int, good: int, risk: float) -> float:
    """Chance of ``rejected`` or fewer among ``good`` documents if the true share were ``risk``.

    The exact binomial tail; a small value shows that the share lies below.
    """
    if good == 0:
        return 1.0
    log_in, log_out = math.log(risk), math.log1p(-risk)
    log_all = math.lgamma(good + 1)
    return min(1.0, math.fsum(
        math.exp(log_all - math.lgamma(k + 1) - math.lgamma(good - k + 1) + k * log_in + (good - k) * log_out)
        for k in range(rejected + 1)))


def choose_cutoff(counts: dict[int, int], risk: float, error: float, steps: int = STEPS) -> int | None:
    """The strictest step whose false rejections are shown to stay below ``risk``, or None.

    ``counts`` has the good documents by step (a document at step s is rejected
    by cutoffs below s).  Steps are tested from the laxest on, each at the full
    ``error``, until one fails; this fixed order needs no further correction.
    """
    good, rejected, best = sum(counts.values()), 0, None
    for step in range(steps, -1, -1):
        rejected += counts.get(step + 1, 0)
        if rejection_excluded(rejected, good, risk) > error:
            break
        best = step
    return best


def cutoffs(labelled: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``(stratum, rule, step)`` for the rules that the labelled documents can certify.

    ``labelled`` has the measures of good documents that pass the base rules.
    Each rule gets an equal part of the risk, and each test an equal part of the
    error, so the promises hold for all rules and strata together.
    """
    steps = F.array(*[
        F.struct(F.lit(name).alias("rule"),
                 F.least(F.ceil(F.expr(value) / top * STEPS), F.lit(STEPS + 1)).cast("int").alias("step"))
        for name, (value, top) in RULES.items()])
    counts = (labelled.select("stratum", F.explode(steps).alias("s"))
              .groupBy("stratum", "s.rule", "s.step").agg(F.count("*").alias("n")))
    tests = max(1, labelled.select("stratum").distinct().count()) * len(RULES)

    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        step = choose_cutoff(dict(zip(frame.step, frame.n)), risk / len(RULES), error / tests)
        chosen = [] if step is None else [(frame.stratum.iloc[0], frame.rule.iloc[0], step)]
        return pd.DataFrame(chosen, columns=["stratum", "rule", "step"])

    return counts.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, step int")


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts, base verdict and final verdict ``kept`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good documents).  A stratum
    with too few good labels certifies no cutoff, so only the base rules reject
    there; the NULL stratum is one of its own.  NULL and empty texts fail the base
    rules.  Repeated rows of ``docs`` stay; a repeated label counts once.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    measured = scratch.save(measures(docs, stratum), "measures")
    good = labels.where("quality = 1").select("doc_id").distinct()
    chosen = cutoffs(measured.where("not base_failed").join(good, "doc_id", "left_semi"))
    chosen = scratch.save(chosen.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias("cut")), "cutoffs")
    above = [F.coalesce(F.ceil(F.expr(value) / top * STEPS) > F.col("cut")[name], F.lit(False))
             for name, (value, top) in RULES.items()]
    judged = measured.join(bounded_broadcast(chosen).withColumnRenamed("stratum", "of"),
                           F.col("stratum").eqNullSafe(F.col("of")), "left")
    broken = F.array_compact(F.array(*[F.when(a, F.lit(name)) for a, name in zip(above, RULES)]))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size(broken) == 0)).alias("kept"), broken.alias("broken_rules"))
