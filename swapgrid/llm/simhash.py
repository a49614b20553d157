"""Near-duplicate documents by SimHash fingerprints and a byte-position index.

A 64-bit fingerprint has eight bytes.  Two fingerprints that differ in at most
``max_bits`` bits share at least ``8 - max_bits`` bytes at the same positions.
The inverted index is keyed by that guaranteed number of positional bytes, so a
pair meets under a key exactly if its count of shared bytes reaches the minimum;
the bits are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid.llm.components import connected_components
from swapgrid.llm.text import map_rows, text_bytes, words
from swapgrid.session import Scratch

SHINGLE_WORDS = 3
MAX_BITS = 2


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, repeats included, as a signed integer.

    A text of fewer words is one shingle; a text without words gives zero.
    """
    w = words(text.lower())
    if not w:
        return 0
    if len(w) <= shingle_words:
        shingles = [b" ".join(w)]
    else:
        shingles = map(b" ".join, zip(*(w[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        block = hashes[start:start + 65_536, None].view(np.uint8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs``."""
    return map_rows(text_bytes(docs), lambda i, body: [(i, fingerprint(body, shingle_words))],
                    "doc_id long, fp long")


def _masks(max_bits: int) -> list[int]:
    """One mask for each choice of ``8 - max_bits`` of the eight bytes, as signed integers."""
    kept = [sum(0xFF << 8 * i for i in range(8) if i not in out) for out in combinations(range(8), max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in kept]


def _links(max_bits: int):
    """Link equal-key neighbours of a stream sorted by (mask number, masked bytes, fingerprint).

    The fingerprints under one key differ in ``max_bits`` bytes only, so for two
    bits a key never has more than 65,536 of them.  A run that is longer than
    its number of possible neighbours looks these up instead of comparing all.
    Of the links found, those that join two parts of the run are emitted.
    """
    flips = [sum(1 << b for b in bits) for n in range(1, max_bits + 1) for bits in combinations(range(64), n)]

    def linked(run: list[int], mask: int) -> Iterator[tuple[int, int]]:
        parent: dict[int, int] = {}

        def top(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        free = [f for f in flips if not f & mask] if len(run) > 100 else []
        for fp in run:
            near = [fp ^ f for f in free if fp ^ f in parent] if free else \
                [g for g in parent if (fp ^ g).bit_count() <= max_bits]
            parent[fp] = fp
            for g in near:
                if (a := top(g)) != (b := top(fp)):
                    parent[b] = a
                    yield g, fp

    unsigned = [m % (1 << 64) for m in _masks(max_bits)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, group = None, []
        for batch in batches:
            number, key, fp = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            same = np.r_[False, (number[1:] == number[:-1]) & (key[1:] == key[:-1])]
            ends = np.flatnonzero(~np.r_[same[1:], False] & same)  # of runs of two or more
            starts = np.flatnonzero(~same & np.r_[same[1:], False])
            found: list[tuple[int, int]] = []
            bits = fp.view(np.uint64)
            size = len(fp)
            # The run that is open at the batch's edge may go on in the next batch.
            first = (int(number[0]), int(key[0]))
            head = next((i for i in range(size) if (number[i], key[i]) != first), size) if first == last else 0
            group += bits[:head].tolist()
            if head < size:
                if len(group) > 1:
                    found += linked(group, unsigned[last[0]])
                tail = size - 1
                while tail > head and same[tail]:
                    tail -= 1
                for a, b in zip(starts, ends):
                    if a >= head and b < tail:
                        found += linked(bits[a:b + 1].tolist(), unsigned[number[a]])
                last, group = (int(number[tail]), int(key[tail])), bits[tail:].tolist()
            if found:
                pairs = np.array(found, dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
        if len(group) > 1:
            pairs = np.array(list(linked(group, unsigned[last[0]])), dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of ``distinct(fp)`` within ``max_bits`` bits.

    Not every pair is listed, but pairs that are within reach are connected.
    """
    masks = _masks(max_bits)
    keyed = F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("number", "key")
    postings = distinct.select(keyed, "fp").repartition("number", "key").sortWithinPartitions("number", "key", "fp")
    return postings.mapInArrow(_links(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    NULL and empty texts have fingerprint zero and are linked like any other;
    rows with a NULL ``doc_id`` get a component but never name one.  Repeated
    rows stay, other columns are ignored, and no rows give no rows.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    prints = scratch.save(fingerprints(docs, shingle_words), "fingerprints")
    firsts = scratch.save(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(near_fingerprints(firsts, max_bits), scratch)
    rooted = firsts.join(roots, firsts.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
