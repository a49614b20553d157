"""Personal data, and the terms that give it away.

Addresses and numbers are found by pattern.  Other terms are judged by what they
disclose: if the corpus shows that a term stands beside one protected value in
most of the different texts that have the term, then whoever reads the term can guess
the value.  Such terms are generalised, or removed if they are all but certain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapgrid.functions.frames import bounded_broadcast
from swapgrid.llm.licences import _once, text_words
from swapgrid.session import Scratch

#: The kinds in order of listing.  The quantifiers that can't give anything back are
#: possessive, which finds the same matches without deep recursion.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[0-9]|[\x20-][0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters on either side of a protected value in which a term counts as its company.
CONTEXT_CHARS = 60
#: Different surroundings in which a term must accompany a value.
MIN_CONTEXTS = 4
#: Shares of the different texts with a term that name the value, from which the term is generalised or removed.
GENERALISE_FROM, REMOVE_FROM = 0.5, 0.9
MIN_TERM_CHARS = 4
#: A letter, digit or non-ASCII character.
WORD_CHAR = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        short = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(short, lambda p: F.when(F.length(p) <= 3, p.cast("int") <= 255).otherwise(F.lit(False)))
    if kind == "card":
        def luhn(d: Column) -> Column:
            doubled = F.transform(F.sequence(F.lit(0), F.length(d) - 1), lambda i: F.substr(d, F.length(d) - i, F.lit(1))
                                  .cast("int") * (1 + i % 2))
            total = F.aggregate(doubled, F.lit(0), lambda n, x: n + F.when(x > 9, x - 9).otherwise(x))
            return F.when(F.length(d).between(13, 19), total % 10 == 0).otherwise(F.lit(False))
        return _once(digits, luhn)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def pattern_spans(text: Column, kind: str) -> Column:
    """Valid matches of a kind, left to right, with code point positions.

    Splitting at the matches gives the text between them, so the lengths of both
    add up to the positions.
    """
    pattern = PATTERNS[kind]
    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(0)).alias("value"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    spans = F.aggregate(both, start, add, lambda state: state["spans"])
    spans = F.filter(spans, lambda s: s["value"].isNotNull() & _valid(kind, s["value"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def disclosing_terms(found: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``(term, action)``: terms of which most texts name one protected value beside them.

    ``found`` has ``body`` and ``base`` (the protected spans) of the documents with
    any.  Copies of a text count as one, both where the term stands beside the value
    and where it stands at all.  A term must also accompany the value in several
    different surroundings, so one passage that many texts quote proves nothing.
    """
    span = F.col("span")
    # One character more than the context shows whether its edge cuts a word, which then doesn't count.
    before = F.substr("body", F.greatest(F.lit(1), span["start"] - CONTEXT_CHARS),
                      F.least(F.lit(CONTEXT_CHARS + 1), span["start"]))
    after = F.substr("body", span["end"] + 1, F.lit(CONTEXT_CHARS + 1))
    before = F.when(F.length(before) > CONTEXT_CHARS, F.regexp_replace(before, rf"\A{WORD_CHAR}+", "")).otherwise(before)
    after = F.when(F.length(after) > CONTEXT_CHARS, F.regexp_replace(after, rf"{WORD_CHAR}+\z", "")).otherwise(after)
    beside = found.select("body", F.explode("base").alias("span")).select(
        F.lower(span["value"]).alias("value"), F.xxhash64("body").alias("text"),
        F.array_distinct(F.concat(text_words(before), text_words(after))).alias("w"))
    pairs = beside.select("value", "text", F.xxhash64("w").alias("context"), F.explode("w").alias("term")).where(
        (F.length("term") >= MIN_TERM_CHARS) & ~F.col("term").rlike("[0-9]"))
    pairs = scratch.save(pairs, "company")
    # Texts with the term beside any value are some of all its texts; most common words drop out by them alone.
    least = pairs.groupBy("term").agg(F.count_distinct("text").alias("least"))
    pairs = pairs.groupBy("term", "value").agg(
        F.count_distinct("text").alias("together"), F.count_distinct("context").alias("contexts")).where(
        F.col("contexts") >= MIN_CONTEXTS)
    pairs = pairs.groupBy("term").agg(F.max("together").alias("together")).join(least, "term").where(
        F.col("together") >= GENERALISE_FROM * F.col("least")).drop("least")
    pairs = scratch.save(pairs, "pairs")
    scratch.drop("company")
    anywhere = docs.select(F.xxhash64("text").alias("text"), F.explode(F.array_distinct(text_words(F.col("text")))).alias("term"))
    totals = anywhere.join(bounded_broadcast(pairs.select("term")), "term").groupBy("term").agg(
        F.count_distinct("text").alias("all"))
    share = F.col("together") / F.col("all")
    return pairs.join(totals, "term").where(share >= GENERALISE_FROM).select(
        "term", F.when(share >= REMOVE_FROM, "remove").otherwise("generalise").alias("action"))


def term_spans(text: Column, flagged: Column) -> Column:
    """Places of the words of ``text`` that are in ``flagged``, a map from term to action."""
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    both = F.arrays_zip(F.split(lowered, word, -1).alias("gap"),
                        F.regexp_extract_all(lowered, F.lit(f"({word})"), F.lit(0)).alias("value"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["value"]), F.lit(0))
        span = F.struct(F.get(F.map_values(F.map_filter(flagged, lambda t, _: t == x["value"])), 0).alias("kind"),
                        start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(span["kind"].isNotNull(), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(both, start, add, lambda state: state["spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, disclosing)`` for every row of ``docs``: two lists of spans.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``value``.  ``base`` holds the patterns' matches, ordered by kind and start;
    ``disclosing`` the terms to ``generalise`` or ``remove`` outside of these.
    NULL and empty texts have no spans.  Terms are looked up by ``doc_id``, so
    rows that share an id share their terms.
    """
    scratch = Scratch(docs.sparkSession, "privacy")
    body = F.coalesce(F.col("text"), F.lit("")).alias("body")
    base = docs.select("doc_id", body).select(
        "doc_id", F.concat(*[pattern_spans(F.col("body"), kind) for kind in PATTERNS]).alias("base"), "body")
    base = scratch.save(base.select("doc_id", "base", F.when(F.size("base") > 0, F.col("body")).alias("body")), "base")
    flagged = scratch.save(disclosing_terms(base.where("body is not null"), docs, scratch), "terms")
    words = docs.select("doc_id", F.explode(F.array_distinct(text_words(F.col("text")))).alias("term"))
    marked = scratch.save(words.join(bounded_broadcast(flagged), "term").distinct().groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "action"))).alias("flagged")), "marked")
    marked = bounded_broadcast(marked.withColumnRenamed("doc_id", "of"))
    same = F.col("doc_id").eqNullSafe(F.col("of"))
    disclosing = docs.select("doc_id", body).join(marked, same).select(
        "doc_id", F.struct(F.xxhash64("body").alias("hash"), term_spans(F.col("body"), F.col("flagged")).alias("spans")).alias("t"))
    disclosing = scratch.save(disclosing.groupBy("doc_id").agg(F.min_by("t.spans", "t.hash").alias("terms")), "spans")
    placed = base.join(bounded_broadcast(disclosing.withColumnRenamed("doc_id", "of")), same, "left")
    outside = F.filter(F.coalesce("terms", F.array().cast(_SPAN)), lambda t: ~F.exists(
        "base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return placed.select("doc_id", "base", outside.alias("disclosing"))
