"""Benchmark decontamination with a positional inverted index.

Every task indexes the documents it reads: each term of the benchmark with the
sorted positions at which it stands.  A phrase is found by taking the positions
of its rarest term, shifted by the term's place in the phrase, and intersecting
them with the shifted positions of the next rarest until none or a full match
is left.  The corpus is never shuffled; the benchmark is cut into blocks of
bounded size that are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid.llm.text import terms, text_bytes
from swapgrid.session import Scratch

WINDOW_WORDS = 13
#: A document is contaminated from one hit word in so many.
WORDS_PER_HIT = 20
#: Benchmark items in one block: with their texts, what a task holds at once.
BLOCK_BYTES = 16 << 20
INDEXED_BYTES = 16 << 20


class Phrases:
    """The word windows of one block of items, as rows of term numbers."""

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        self.numbers: dict[bytes, int] = {}
        self.names: list[str | None] = []
        by_size: dict[int, tuple[list, list]] = {}
        for name, text in items:
            ids = [self.numbers.setdefault(t, len(self.numbers)) for t in terms(text)]
            size = min(window_words, len(ids))
            if size:
                rows, owners = by_size.setdefault(size, ([], []))
                rows += [ids[s:s + size] for s in range(len(ids) - size + 1)]
                owners += [len(self.names)] * (len(ids) - size + 1)
                self.names.append(name)
        self.windows = [(np.array(rows), np.array(owners)) for rows, owners in by_size.values()]

    def matches(self, positions: np.ndarray, numbers: np.ndarray, slop: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(item, words, starts)`` of the windows found among ``numbers`` at ascending ``positions``.

        ``slop`` words of play make it a proximity match: every term must stand
        within that distance of its place in the phrase.
        """
        order = np.argsort(numbers, kind="stable")
        postings = positions[order]
        edges = np.searchsorted(numbers[order], np.arange(len(self.numbers) + 1))
        lengths = np.diff(edges)
        for rows, owners in self.windows:
            sizes = lengths[rows]
            for w in np.flatnonzero(sizes.all(axis=1)):
                starts = None
                for place in np.argsort(sizes[w], kind="stable").tolist():
                    term = rows[w, place]
                    shifted = postings[edges[term]:edges[term + 1]] - place
                    if starts is None:
                        starts = shifted
                    else:
                        at = np.minimum(np.searchsorted(shifted, starts - slop), len(shifted) - 1)
                        starts = starts[np.abs(shifted[at] - starts) <= slop]
                    if not len(starts):
                        break
                else:
                    yield int(owners[w]), rows.shape[1], starts


def _scan(phrases: Phrases, slop: int, keep_text: bool):
    """Index the documents of a task in parts of bounded size and look every phrase up."""
    number = phrases.numbers.get

    def search(part: list[tuple]) -> list[tuple]:
        ids = [np.fromiter(map(number, terms(row[1]), repeat(-1)), np.int64) for row in part]
        # Documents lie far enough apart that no phrase reaches from one into the next.
        gap = WINDOW_WORDS + 2 * slop + 1
        sizes = np.array([len(i) for i in ids])
        offsets = np.cumsum(sizes + gap) - sizes
        flat = np.concatenate(ids)
        place = np.arange(len(flat)) + np.repeat(offsets - (np.cumsum(sizes) - sizes), sizes)
        known = flat >= 0
        spans: dict[int, list] = {}
        items: dict[int, set] = {}
        for item, size, starts in phrases.matches(place[known], flat[known], slop):
            for doc, start in zip(np.searchsorted(offsets, starts + slop, "right") - 1, starts):
                first = max(0, int(start - offsets[doc]))
                spans.setdefault(int(doc), []).append((first, min(first + size, int(sizes[doc]))))
                items.setdefault(int(doc), set()).add(phrases.names[item])
        out = []
        for n, (doc_id, body, old_spans, old_items) in enumerate(part):
            merged = _merge([(s["start"], s["end"]) for s in old_spans or ()] + spans.get(n, []))
            names = sorted(({*(old_items or ())} | items.get(n, set())) - {None})
            out.append((doc_id, body if keep_text else None, int(sizes[n]),
                        [{"start": a, "end": b} for a, b in merged], names))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, held = [], 0
            rows = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "body", "spans", "items")))
            for row in rows:
                part.append(row)
                held += len(row[1])
                if held >= INDEXED_BYTES:
                    yield _to_batch(search(part))
                    part, held = [], 0
            if part:
                yield _to_batch(search(part))

    return run


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_FOUND = pa.schema([("doc_id", pa.int64()), ("body", pa.binary()), ("n_words", pa.int64()),
                    ("spans", _SPANS), ("items", pa.list_(pa.string()))])


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FOUND)], schema=_FOUND)


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def find_phrases(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Where windows of ``window_words`` item words occur in the documents.

    ``items`` has ``item_id`` and ``text``; an item of fewer words is one window.
    Returns, for each row of ``docs``, ``doc_id, n_words, spans, items``: the
    matched words as disjoint ``[start, end)`` ranges of word numbers, and the
    ids (as text, sorted) of the items found.  ``slop`` greater than zero also
    gives proximity matches.  NULL texts have no words, items with a NULL id mark
    words but are not listed, repeated items count once.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    items = items.select(F.col("item_id").cast("string"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("b"))
    items = items.distinct()
    blocks = 1 + (items.agg(F.sum(F.length("b"))).first()[0] or 0) // BLOCK_BYTES
    found = text_bytes(docs).withColumns({
        "spans": F.lit(None).cast("array<struct<start:int,end:int>>"), "items": F.lit(None).cast("array<string>")})
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "b"), F.lit(blocks)) == block).collect()
        phrases = Phrases([(r.item_id, bytes(r.b)) for r in rows], window_words)
        more = block + 1 < blocks
        found = found.select("doc_id", "body", "spans", "items").mapInArrow(
            _scan(phrases, slop, more),
            "doc_id long, body binary, n_words long, spans array<struct<start:int,end:int>>, items array<string>")
        if more:
            found = scratch.save(found, f"block-{block}")
    return found.drop("body")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``find_phrases`` with the verdict: ``n_hit`` words matched, one in twenty or more contaminates.

    Documents without words, and any documents against no items, are clean.
    """
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return find_phrases(docs, items).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items",
        ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= F.col("n_words"))).alias("contaminated"))
