"""Licence notices found through a positional index of rare words.

A notice counts only with its whole key phrase.  So each template is indexed by the
one word of its key phrase that is rarest in the corpus, with the word's place;
each hit in a file proposes where the template would start, and there it is
compared word by word.  No notice is lost, whatever else stands in the file.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapgrid.session import Scratch

#: Phrases that name a licence by themselves.
BASE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: Notices, and in brackets the key phrase without which a notice doesn't count.
TEMPLATES = [
    ("agpl-3", "licensed under the [gnu affero general public license version 3]"),
    ("apache-2", "licensed under the [apache license version 2] 0"),
    ("bsd", "[redistribution and use in source and binary forms] with or without modification are permitted"),
    ("cc-by", "licensed under [cc by 4 0]"),
    ("cc-by-nc", "licensed under [cc by nc] 4 0"),
    ("cc-by-nc", "[creative commons attribution noncommercial] 4 0 international license"),
    ("cc-by-sa", "licensed under [cc by sa] 4 0"),
    ("cc0", "[cc0 1 0 universal] public domain dedication"),
    ("gpl-2", "licensed under the [gnu general public license version 2]"),
    ("gpl-3", "licensed under the [gnu general public license version 3]"),
    ("isc", "[permission to use copy modify and or distribute this software] for any purpose with or without fee"),
    ("lgpl-3", "licensed under the [gnu lesser general public license version 3]"),
    ("mit", "released [under the mit license]"),
    ("mit", "[permission is hereby granted free of charge] to any person obtaining a copy of this software"),
    ("mpl-2", "subject to the terms of the [mozilla public license v 2 0]"),
]
#: Words too common to look a template up by.
COMMON = "a and any are by for in is of or the this to use with without 0 1 2 3 4 v version under".split()
#: Every base phrase and every key phrase has one of these words.
TELLING = ["cc", "cc0", "license", "noncommercial", "permission", "redistribution"]
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Share of a template's words that must stand in their places.
MIN_SHARE = 0.6


def text_words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and non-ASCII characters, in order; NULL has none."""
    text = F.coalesce(text, F.lit(""))
    # lower() would also change letters beyond ASCII, a few of them into ASCII ones.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    pieces = F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(pieces, "")


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)`` with the value computed once, however often the function uses it."""
    return F.get(F.transform(F.array(value), function), 0)


def phrase_places(words: Column, phrase: str) -> Column:
    """The positions at which the words of ``phrase`` stand one after another."""
    first, *others = phrase.split()
    here = F.transform(words, lambda w, i: F.when(w == first, i))

    def whole(i: Column) -> Column:
        found = i.isNotNull()
        for n, other in enumerate(others, 1):
            found = found & F.coalesce(F.get(words, i + n) == other, F.lit(False))
        return found

    return F.filter(here, whole)


def _templates() -> list[tuple[str, list[str], int, int]]:
    """Label, words, and the range of the key phrase for each template."""
    out = []
    for label, notice in TEMPLATES:
        start = len(notice.split("[")[0].split())
        key = notice.split("[")[1].split("]")[0].split()
        out.append((label, notice.replace("[", "").replace("]", "").split(), start, start + len(key)))
    return out


def vocabulary() -> list[str]:
    """The words of key phrases that templates can be looked up by."""
    return sorted({w for _, notice, a, b in _templates() for w in notice[a:b]} - set(COMMON))


def word_weights(present: DataFrame) -> dict[str, float]:
    """Inverse document frequency of the vocabulary, from the column ``present`` of all documents."""
    total = present.count()
    counts = {r.word: r["count"] for r in present.select(F.explode("present").alias("word"))
              .groupBy("word").count().collect()}
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary()}


def notices(words: Column, weights: dict[str, float]) -> Column:
    """``array<struct<label, share>>`` of the templates found in an array of words."""
    templates = _templates()
    postings: dict[str, list[Column]] = {}
    for number, (_, notice, a, b) in enumerate(templates):
        place = max((p for p in range(a, b) if notice[p] in weights), key=lambda p: weights[notice[p]])
        postings.setdefault(notice[place], []).append(F.struct(F.lit(number).alias("t"), F.lit(place).alias("p")))
    index = F.create_map(*[c for w, places in postings.items() for c in (F.lit(w), F.array(*places))])
    hits = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i"))),
                    lambda h: h["w"].isin(list(postings)))
    starts = F.flatten(F.transform(hits, lambda h: F.transform(
        F.element_at(index, h["w"]), lambda q: F.struct(q["t"].alias("t"), (h["i"] - q["p"]).alias("start")))))
    known = F.array(*[F.struct(F.lit(label).alias("label"), _strings(notice).alias("words"),
                               F.lit(a).alias("a"), F.lit(b).alias("b")) for label, notice, a, b in templates])

    def compare(s: Column) -> Column:
        return _once(F.get(known, s["t"]), lambda template: _once(placed(s, template), lambda at: share(template, at)))

    def placed(s: Column, template: Column) -> Column:
        return F.transform(template["words"], lambda w, n: F.when(
            s["start"] + n >= 0, F.coalesce(F.get(words, s["start"] + n) == w, F.lit(False))).otherwise(F.lit(False)))

    def share(template: Column, at: Column) -> Column:
        key = F.slice(at, template["a"] + 1, template["b"] - template["a"])
        found = F.size(F.filter(at, lambda ok: ok)) / F.size(at)
        return F.struct(template["label"].alias("label"),
                        F.when(F.forall(key, lambda ok: ok), found).otherwise(F.lit(0.0)).alias("share"))

    return F.filter(F.transform(starts, compare), lambda m: m["share"] >= MIN_SHARE)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every row of ``docs``.

    ``labels`` names all licences found, ``base_labels`` those named by one of the
    base phrases, of which there are ``n_base``; ``first_word`` and ``last_word``
    are the smallest and largest places of these, or NULL.  ``score`` is the
    largest share of a notice that was found, 1 for a base phrase.  NULL and
    empty texts have no words and score 0; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "licences")
    words = docs.select("doc_id", text_words(F.col("text")).alias("words"))
    # Files without a telling word need no second look.
    split = scratch.save(words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.array_intersect("words", _strings(vocabulary())).alias("present"),
        F.when(F.arrays_overlap("words", _strings(TELLING)), F.col("words")).alias("words")), "words")
    weights = word_weights(split.select("present"))
    base = F.array(*[F.struct(F.lit(label).alias("label"), phrase_places(F.col("words"), phrase).alias("at"))
                     for label, phrase in BASE_PHRASES.items()])
    maybe = F.col("words").isNotNull()
    found = split.select(
        "doc_id", "n_words",
        F.when(maybe, F.filter(base, lambda b: F.size(b["at"]) > 0)).alias("base"),
        F.when(maybe, notices(F.col("words"), weights)).alias("notices"))
    nothing = F.array().cast("array<string>")
    at = F.flatten(F.col("base.at"))
    labels = F.coalesce(F.col("base.label"), nothing)
    all_labels = F.array_union(labels, F.coalesce(F.col("notices.label"), nothing))
    return found.select(
        "doc_id", "n_words", F.coalesce(F.size(at), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct(labels))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(all_labels)).alias("labels"),
        F.when(F.size(labels) > 0, F.lit(1.0)).otherwise(
            F.coalesce(F.array_max(F.col("notices.share")), F.lit(0.0))).alias("score"))
