"""Removal of byte strings that occur earlier in the corpus.

Positions are ranked by prefix doubling: the rank of the ``2 n`` bytes at a
position comes from the pair of ranks of ``n`` bytes there and ``n`` further on.
A rank is a 64-bit hash of its pair, so every task gives equal strings equal
ranks, and Spark only has to bring equal ranks together: positions whose rank is
unique drop out, and the rest go on to the next length, up to the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid.functions.frames import bounded_broadcast
from swapgrid.llm.text import map_arrays, map_rows, text_bytes
from swapgrid.session import Scratch

#: Strings of so many bytes are removed if they occur earlier.
LENGTH = 100
#: Length of the first ranks that Spark compares.
SEED_LENGTH = 64
#: Lists of documents, and of seeds, up to this size are sent to all tasks.
BROADCAST_ROWS, BROADCAST_SEEDS = 500_000, 4_000_000
_BYTE_RANKS = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ranks of pairs of ranks."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def ranks(text: np.ndarray, *lengths: int) -> Iterator[np.ndarray]:
    """Ranks of the strings of each length (ascending) at every position that has one."""
    known, rank = 1, _BYTE_RANKS[text]
    for length in lengths:
        while known < length:
            step = min(known, length - known)  # the last pair may overlap
            rank = _pair(rank[:len(rank) - step], rank[step:])
            known += step
        yield rank


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` neighbours."""
    known = 1
    while known < width:
        step = min(known, width - known)
        values = choose(values[:len(values) - step], values[step:])
        known += step
    return values


class Positions:
    """Ranks of a text's windows of ``LENGTH`` bytes, in runs that share their lowest seed.

    The seed of a window is the lowest rank of ``SEED_LENGTH`` bytes in it.  Equal
    windows have equal seeds, so a window whose seed is unique in the corpus is
    unique as well, and there are far fewer seeds than windows.
    """

    def __init__(self, text: bytes, whole: bool = True):
        width = LENGTH - SEED_LENGTH + 1
        found = ranks(np.frombuffer(text, np.uint8), *([SEED_LENGTH, LENGTH] if whole else [SEED_LENGTH]))
        seeds = next(found)
        self.lowest = _sliding(np.minimum, seeds, width)
        edge = np.zeros(width - 1, np.uint64)
        self.seeds = seeds[_sliding(np.maximum, np.concatenate([edge, self.lowest, edge]), width) == seeds]
        if whole:
            self.ranks = next(found)

    def runs(self, live: np.ndarray) -> tuple[np.ndarray, ...]:
        """Seed, rank, first and last window of each run with a live seed, and if it may repeat itself.

        The rank of a run is that of the pair of its first and last windows, which
        together cover its text.
        """
        width = LENGTH - SEED_LENGTH + 1
        starts = np.flatnonzero(np.r_[True, self.lowest[1:] != self.lowest[:-1]])
        sizes = np.diff(np.r_[starts, len(self.lowest)])
        parts = -(-sizes // width)  # longer runs come from repeated seeds, and are cut
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(starts, parts) + within * width
        last = np.minimum(first + width, np.repeat(starts + sizes, parts)) - 1
        seed = self.lowest[first]
        on = np.isin(seed, live)
        seed, first, last = seed[on], first[on], last[on]
        values, counts = np.unique(self.seeds, return_counts=True)
        rank = _pair(self.ranks[first] + (last - first).astype(np.uint64), self.ranks[last])
        return seed, rank, first, last, np.isin(seed, values[counts > 1])


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys also stand earlier."""
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return again


def _seeds(text: bytes) -> tuple[np.ndarray]:
    return (Positions(text, False).seeds.view(np.int64) if len(text) >= LENGTH else np.empty(0, np.int64),)


def _runs(text: bytes, live: list[int]) -> tuple[np.ndarray, ...]:
    seed, rank, first, last, again = Positions(text).runs(np.array(live, np.int64).view(np.uint64))
    inner = _repeats(_pair(seed, rank))
    return (seed.view(np.int64), rank.view(np.int64), first.astype(np.int32), last.astype(np.int32), again, inner)


def _windows(text: bytes, ranges: list[int]) -> tuple[np.ndarray, ...]:
    *_, rank = ranks(np.frombuffer(text, np.uint8), SEED_LENGTH, LENGTH)
    first, last = _unpacked(ranges)
    start = np.concatenate([np.arange(a, b + 1, dtype=np.int32) for a, b in zip(first.tolist(), last.tolist())])
    rank = rank[start]
    return start, rank.view(np.int64), _repeats(rank)


def remove_ranges(text: bytes, ranges: list[int]) -> tuple[bytes, int]:
    """The text without the bytes of the windows in packed ranges, and the number of gaps this leaves."""
    first, last = _unpacked(ranges)
    size = len(text)
    ends = np.minimum(np.maximum.accumulate(last) + LENGTH, size)
    gaps = np.flatnonzero(np.r_[True, first[1:] > ends[:-1]])
    starts = np.minimum(first[gaps], size).tolist()
    stops = ends[np.r_[gaps[1:] - 1, len(ends) - 1]].tolist()
    kept = [text[a:b] for a, b in zip([0, *stops], [*starts, size])]
    return b"".join(kept), len(gaps)


#: First and last window of a range in one number, which is cheap to gather and to sort.
_PACKED = "collect_list(shiftleft(cast(first as bigint), 32) + last) as ranges"


def _unpacked(ranges: list[int]) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(np.array(ranges, np.int64))
    return packed >> 32, packed & 0xFFFFFFFF


def _with_lists(docs: DataFrame, lists: DataFrame) -> DataFrame:
    """The documents that have a row in ``lists``, joined to it.  The others are dropped before the shuffle."""
    ids = bounded_broadcast(lists.select(F.col("doc_id").alias("of")), BROADCAST_ROWS)
    body = text_bytes(docs).join(ids, F.col("doc_id").eqNullSafe(F.col("of")), "left_semi")
    return body.join(lists.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of"))).drop("of")


def repeated_windows(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``(doc_id, ranges)``: the windows of ``LENGTH`` bytes that also start earlier, as first and last starts."""
    seeds = scratch.save(map_arrays(text_bytes(docs), _seeds, "doc_id long, seed long"), "seeds")
    shared = scratch.save(seeds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"), "shared")
    live = seeds.join(bounded_broadcast(shared, BROADCAST_SEEDS), "seed").groupBy("doc_id").agg(
        F.collect_set("seed").alias("live"))
    live = scratch.save(live, "live")
    scratch.drop("seeds", "shared")

    # ``inner`` rows repeat an earlier row of the same document, so only ids have to be compared.
    runs = scratch.save(map_arrays(
        _with_lists(docs, live).select("doc_id", "body", "live").where(F.length("body") >= LENGTH), _runs,
        "doc_id long, seed long, rank long, first int, last int, again boolean, inner boolean"), "runs")
    scratch.drop("live")
    texts = scratch.save(runs.groupBy("seed", "rank").agg(
        F.min("doc_id").alias("owner"), F.count("*").alias("n"), F.max("again").alias("again")), "texts")
    # Runs that are alike in part only: their windows are ranked one by one.
    mixed = texts.groupBy("seed").agg(F.count("*").alias("n"), F.max("again").alias("again"))
    mixed = mixed.where("n > 1 or again").select("seed", F.lit(True).alias("mixed"))
    known = texts.join(mixed, "seed", "left").where("n > 1 or mixed").select("seed", "rank", "owner", "mixed")
    later = F.col("inner") | ~F.col("doc_id").eqNullSafe(F.col("owner"))
    judged = scratch.save(runs.join(known, ["seed", "rank"]).select(
        "doc_id", "first", "last", later.alias("later"), "mixed").where("later or mixed"), "judged")
    scratch.drop("runs", "texts")

    partly = scratch.save(judged.where("not later").groupBy("doc_id").agg(
        F.expr(_PACKED)), "partly")
    windows = scratch.save(map_arrays(_with_lists(docs, partly).select("doc_id", "body", "ranges"), _windows,
                                      "doc_id long, start int, rank long, inner boolean"), "windows")
    scratch.drop("partly")
    firsts = windows.groupBy("rank").agg(F.min("doc_id").alias("owner"), F.count("*").alias("n")).where("n > 1")
    again = windows.join(scratch.save(firsts.select("rank", "owner"), "firsts"), "rank").where(later)
    ranges = judged.where("later").select("doc_id", "first", "last").union(again.select("doc_id", "start", "start"))
    ranges = scratch.save(ranges.groupBy("doc_id").agg(F.expr(_PACKED)), "ranges")
    scratch.drop("judged", "windows", "firsts")
    return ranges


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Each document's bytes without those covered by a string of ``LENGTH`` bytes that starts earlier.

    Earlier means in a document with a smaller ``doc_id`` (NULL comes last) or
    further ahead in the same one; strings are judged on the input.  Returns
    ``doc_id, n_bytes, n_removed, n_spans, kept``, with ``kept`` the remaining
    bytes, which may cut a character.  NULL and short texts lose nothing.  Rows that
    share a ``doc_id`` are copies of one document: they don't repeat each other.
    """
    scratch = Scratch(docs.sparkSession, "substrings")
    ranges = repeated_windows(docs, scratch)

    def cut(doc_id: int | None, text: bytes, found: list[int]) -> list[tuple]:
        kept, gaps = remove_ranges(text, found)
        return [(doc_id, len(text), len(text) - len(kept), gaps, kept)]

    changed = map_rows(_with_lists(docs, ranges).select("doc_id", "body", "ranges"), cut,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    ids = bounded_broadcast(ranges.select(F.col("doc_id").alias("of")), BROADCAST_ROWS)
    same = text_bytes(docs).join(ids, F.col("doc_id").eqNullSafe(F.col("of")), "left_anti")
    zero = F.lit(0).cast("long")
    return changed.union(same.select("doc_id", F.length("body").cast("long"), zero, zero, "body"))
