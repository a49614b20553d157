"""Removal of lines that repeat, or nearly repeat, an earlier line.

If two lines are at most ``t`` edits apart and one is cut into ``t + 1`` segments,
at least one segment stands unchanged in the other, moved by no more than the
edits allow.  So each line is indexed by its segments and looked up by the few
substrings that could be a segment of a line of about its length.  Lines that
meet are compared by their counts of characters and then by edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid.functions.frames import bounded_broadcast
from swapgrid.llm.text import map_rows, text_bytes
from swapgrid.session import Scratch

MAX_EDITS = 2
#: Shorter lines are compared as a whole only: within two edits of each other they can say different things.
MIN_CHARS = 40
#: A short line counts if it has so many words or ends like a sentence; headings and list marks stay.
MIN_WORDS = 4
MIN_LETTERS = 4
SENTENCE_ENDS = (".", "!", "?", "…", "。", "！", "？")
#: If more different lines meet under one segment, they are compared by their rare parts instead.
CROWDED = 256
#: Length of those parts, and the number of counters that tell how rare they are.
GRAM = 4
GRAM_COUNTERS = 1 << 16
#: Lists of lines or documents up to this size are sent to all tasks.
BROADCAST_ROWS = 500_000


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and end of ``edits + 1`` segments of almost equal size."""
    cuts = [length * n // (edits + 1) for n in range(edits + 2)]
    return list(zip(cuts, cuts[1:]))


def segment_keys(line: str, edits: int) -> tuple[list[int], list[int]]:
    """Keys under which a line is indexed, and further keys under which it looks for others.

    A key stands for a segment's text and number and for the length of the line
    it was cut from.  Longer lines look for those of their own length and
    shorter; the places follow from the edits left on either side of a segment.
    """
    digest, size = xxhash.xxh64_intdigest, len(line)
    own, probes = [], []
    for length in range(max(size - edits, edits + 1), size + 1):
        longer = size - length
        for n, (start, end) in enumerate(segments(length, edits)):
            left, right = n, edits - n
            for at in range(max(0, start - left, start + longer - right),
                            min(size - end + start, start + left, start + longer + right) + 1):
                key = _signed(digest(line[at:at + end - start].encode(), length * (edits + 1) + n))
                (own if at == start and not longer else probes).append(key)
    return own, probes


def is_statement(line: str) -> bool:
    """Whether a short line says something of its own, so that its repeats are redundant."""
    line = line.strip()
    return len(line.split()) >= MIN_WORDS or line.endswith(SENTENCE_ENDS) and sum(map(str.isalpha, line)) >= MIN_LETTERS


def line_rows(doc_id: int | None, text: bytes, edits: int, min_chars: int) -> Iterator[tuple]:
    """A row for each line that can go: place, identity, character parities and keys.

    Lines under ``min_chars`` have no keys, so only exact repeats of them are found.
    """
    whole = text.decode("utf-8", "replace")
    codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    bits = np.where(codes == 10, np.uint64(0), np.uint64(1) << (codes & 63).astype(np.uint64))
    start = 0
    for n, line in enumerate(whole.split("\n")):
        if len(line) >= min_chars:
            parity = np.bitwise_xor.reduce(bits[start:start + len(line)])
            yield (doc_id, n, _signed(xxhash.xxh64_intdigest(line.encode(), 42)), _signed(int(parity)),
                   *segment_keys(line, edits))
        elif is_statement(line):
            yield doc_id, n, _signed(xxhash.xxh64_intdigest(line.encode(), 42)), 0, [], []
        start += len(line) + 1


def _same_start(a: str, b: str) -> int:
    """Length of the longest common beginning, by bisection."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether the edit distance of two strings is at most ``edits``.

    A bit for each diagonal of the band says whether it can be reached with so
    many edits; all diagonals move on with one character of ``b`` at a time.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start = _same_start(a, b)
    a, b = a[:start - 1:-1] if start else a[::-1], b[:start - 1:-1] if start else b[::-1]
    end = _same_start(a, b)
    a, b = a[end:], b[end:]
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(a):
        places[c] |= 1 << (i + edits)
    band = (1 << 2 * edits + 1) - 1
    # Bit d stands for a prefix of a that is d - edits longer than that of b.
    reached = [sum(1 << edits + d for d in range(e + 1)) for e in range(edits + 1)]
    for j, c in enumerate(b):
        same = places.get(c, 0) >> j & band
        # Diagonals that would end before the start of a have no match there.
        moved = [(reached[0] & same)]
        for e in range(1, edits + 1):
            less = reached[e - 1]
            moved.append((reached[e] & same | less | less >> 1 | moved[e - 1] << 1) & band)
        reached = moved
        if not reached[edits]:
            return False
    return bool(reached[edits] >> (len(a) - len(b) + edits) & 1)


def near_lines(lines: DataFrame, docs: DataFrame, firsts: DataFrame, edits: int, scratch: Scratch) -> DataFrame:
    """``(line_id)`` of lines within ``edits`` of a line that first occurs earlier."""
    def keyed(keys: str) -> DataFrame:
        return lines.select("line_id", "parity", F.explode(keys).alias("key"))

    every = keyed("own").withColumn("own", F.lit(True)).union(keyed("probes").withColumn("own", F.lit(False)))
    met = every.groupBy("key").agg(F.min("line_id").alias("a"), F.max("line_id").alias("b"), F.max("own").alias("own"))
    met = scratch.save(met.where("own and a <> b").select("key"), "met")
    members = scratch.save(every.join(bounded_broadcast(met, BROADCAST_ROWS), "key").distinct(), "members")
    scratch.drop("met")
    wanted = members.select("line_id").distinct()
    wanted = firsts.join(bounded_broadcast(wanted, BROADCAST_ROWS), "line_id").groupBy("first.doc_id").agg(
        F.collect_list(F.struct("line_id", "first")).alias("lines")).withColumnRenamed("doc_id", "of")
    wanted = bounded_broadcast(scratch.save(wanted, "wanted"), BROADCAST_ROWS)
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("of"))).select(
        F.split("text", "\n").alias("split"), F.explode("lines").alias("l")).select(
        "l.line_id", "l.first", F.get("split", F.col("l.first.line_no")).alias("line")).where("line is not null")
    texts = scratch.save(texts.dropDuplicates(["line_id"]), "texts")
    columns = ["key", "own", "line_id", "first", "parity", "line"]
    crowded = scratch.save(members.groupBy("key").count().where(F.col("count") > CROWDED).select("key"), "crowded")
    if crowded.isEmpty():
        met = members.join(texts, "line_id").select(columns)
    else:
        crowded = bounded_broadcast(crowded, BROADCAST_ROWS)
        crowd = members.join(crowded, "key", "left_semi").select("line_id", "parity").distinct().join(texts, "line_id")
        met = members.join(crowded, "key", "left_anti").join(texts, "line_id").select(columns).union(
            by_rare_grams(scratch.save(crowd, "crowd"), edits).select(columns))
    met = met.repartition("key").sortWithinPartitions("key", "first", "line_id")
    return met.select("key", "own", "line_id", "parity", "line").mapInArrow(_near_earlier(edits), "line_id long").distinct()


def grams(line: str) -> list[int]:
    """Hashes of all substrings of ``GRAM`` characters, those of repeats told apart by their number."""
    seen: dict[str, int] = defaultdict(int)
    hashes = []
    for at in range(len(line) - GRAM + 1):
        gram = line[at:at + GRAM]
        hashes.append(_signed(xxhash.xxh64_intdigest(gram.encode(), seen[gram])))
        seen[gram] += 1
    return hashes


def by_rare_grams(lines: DataFrame, edits: int) -> DataFrame:
    """``lines`` under new keys, such that any two within ``edits`` of each other share one.

    An edit changes at most ``GRAM`` grams.  So if all lines order their grams alike, two
    near lines have one in common among their first ``GRAM * edits + 1``.  With the rarest
    first, variants of one form are told apart by what differs in them, wherever it stands.
    Lines with fewer grams share a further key.
    """
    found = map_rows(lines.select("line"), lambda line: [(g % GRAM_COUNTERS,) for g in grams(line)], "counter int")
    counts = np.zeros(GRAM_COUNTERS, np.int64)
    for row in found.groupBy("counter").count().collect():     # one row a counter at most
        counts[row.counter] = row["count"]
    most = GRAM * edits + 1

    def keyed(line_id: int, first: dict, parity: int, line: str) -> list[tuple]:
        keys = sorted(grams(line), key=lambda g: (counts[g % GRAM_COUNTERS], g))[:most]
        return [(key, True, line_id, first, parity, line) for key in keys + [0] * (len(keys) < most)]

    return map_rows(lines.select("line_id", "first", "parity", "line"), keyed,
                    "key long, own boolean, line_id long, first struct<doc_id:long,line_no:int>, parity long, line string")


def _near_earlier(edits: int):
    """Lines that are near an earlier one under the same key, from a stream sorted by key and first place.

    Each line comes out once at most, so a family of many variants gives as many
    rows as it has lines, not as it has pairs.  A task holds the different lines
    of one key: at most ``CROWDED`` that share a segment, or those that share a rare part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, earlier = None, []
        for batch in batches:
            near = []
            for key, own, line_id, parity, line in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:
                    last, earlier = key, []
                parity %= 1 << 64
                if any((parity ^ p).bit_count() <= 2 * edits and (own or o) and i != line_id
                       and within_edits(text, line, edits) for i, o, p, text in earlier):
                    near.append(line_id)
                earlier.append((line_id, own, parity, line))
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.int64())], ["line_id"])

    return run


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, dropped)``: for documents with any, the numbers (from 0) of the lines to drop.

    A line of ``min_chars`` or more characters is dropped if the same line, or one
    at most ``edits`` insertions, deletions or replacements away, first occurs
    earlier (by ``doc_id``, then place).  A shorter one is dropped if the same line
    occurs earlier and it is a sentence or has ``MIN_WORDS`` words.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    lines = scratch.save(map_rows(
        text_bytes(docs), lambda i, body: line_rows(i, body, edits, min_chars),
        "doc_id long, line_no int, line_id long, parity long, own array<long>, probes array<long>"), "lines")
    firsts = scratch.save(lines.groupBy("line_id").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n")), "firsts")
    near = scratch.save(near_lines(lines, docs, firsts, edits, scratch), "near")
    near = near.withColumn("near", F.lit(True))
    again = firsts.join(near, "line_id", "left").where("n > 1 or near").select("line_id", "first", "near")
    again = bounded_broadcast(scratch.save(again, "again"), BROADCAST_ROWS)
    dropped = lines.select("line_id", "doc_id", "line_no").join(again, "line_id").where(
        F.coalesce("near", F.lit(False)) | (F.struct("doc_id", "line_no") != F.col("first")))
    dropped = scratch.save(dropped.groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped")), "dropped")
    scratch.drop("lines", "members", "texts", "crowd")
    return dropped


def drop_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``dropped``, their numbers or NULL.

    All rows stay; a text whose lines all repeat becomes empty, and NULL and empty
    texts stay as they are.  Rows that share a ``doc_id`` lose the same lines.
    """
    dropped = repeated_lines(docs, edits, min_chars).withColumnRenamed("dropped", "_lines_dropped")
    dropped = bounded_broadcast(dropped.withColumnRenamed("doc_id", "_lines_of"), BROADCAST_ROWS)
    joined = docs.drop("dropped").join(dropped, F.col("doc_id").eqNullSafe(F.col("_lines_of")), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, n: ~F.array_contains("_lines_dropped", n)), "\n")
    text = F.when(F.col("_lines_dropped").isNull(), F.col("text")).otherwise(kept)
    return joined.withColumn("text", text).withColumnRenamed("_lines_dropped", "dropped").drop("_lines_of")
