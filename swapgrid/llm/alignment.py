"""Alignment of two tokenizers: which of their tokens cover the same bytes, and how often.

Corpus-wide counts of token pairs don't fit in memory, so they are counted externally.
Every task turns its documents into runs: records of (token pair, document), sorted with
the second tokenizer's id first, cut by that id into radix partitions and packed with
zstd.  Spark brings the runs of a radix partition together, where a k-way heap merge
counts each pair; because all partners of an id arrive together, its highest count is
known as soon as the id is done.  The counts go back to the runs they came from, which
add up what each document's links contribute.

A run lists each pair once, however often its documents hold it, so neither frequent
tokens nor groups of copies make a partition large.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid.session import Scratch

#: Links in one run; a run takes about 40 bytes of memory for each.
RUN_LINKS = 4_000_000
#: Radix partitions by the second tokenizer's id.
RADIXES = 256
#: Texts are aligned together up to so many characters.
BATCH_CHARS = 4_000_000

#: Splits text before byte-level merging: contractions, words, numbers, symbols, white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUN = f"run long, radix int, pairs binary, counts binary, members binary, documents array<struct<{DOCUMENT}>>"
REPLY = "run long, radix int, reply binary"
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


class Encoder(NamedTuple):
    encode: object          # text -> ids
    pieces: list[bytes]     # the bytes of each id


@lru_cache(maxsize=4)
def byte_level_encoder(definition: bytes) -> Encoder:
    """Byte-level BPE from the JSON definition of a tokenizer whose ids follow its merges.

    Special tokens have no part in it: their strings in a text are ordinary text.
    """
    import tiktoken
    model = json.loads(definition)["model"]
    # In the vocabulary printable Latin-1 characters stand for their own byte, those from U+0100 on for the others.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = sorted(set(range(256)) - set(plain))
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if any(model["vocab"][a + b] != 256 + i for i, (a, b) in enumerate(merges)):
        raise ValueError("the ids of this vocabulary don't follow its merges")
    ids = dict(sorted((i, token) for token, i in model["vocab"].items())[:256 + len(merges)])
    pieces = [bytes(byte[c] for c in ids[i]) for i in range(len(ids))]
    bpe = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, special_tokens={},
                            mergeable_ranks={piece: i for i, piece in enumerate(pieces)})
    return Encoder(bpe.encode_ordinary, pieces)


@lru_cache(maxsize=4)
def piece_encoder(definition: bytes) -> Encoder:
    """A SentencePiece model; U+2581 stands for a space and <0xHH> for a byte."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return Encoder(lambda text: model.encode(text, num_threads=1), pieces)


@lru_cache(maxsize=4)
def _labels(size_a: int, size_b: int) -> list[bytes]:
    """Ids with what follows them in a listing: ``a,`` ``a|`` ``b,`` ``b;`` ``b``."""
    return [b"%d%s" % (i, mark) for size, marks in ((size_a, (b",", b"|")), (size_b, (b",", b";", b"")))
            for mark in marks for i in range(size)]


def align(texts: list[str | None], a: Encoder, b: Encoder):
    """Counts and group listings of each text, and all links as ``(pair, text)`` arrays.

    A pair is its ``b`` id times the size of ``a``'s vocabulary, plus its ``a`` id.
    """
    ids_a, ids_b, sizes = [], [], []
    for text in texts:
        mine, theirs = (a.encode(" " + text), b.encode(text)) if text else ([], [])
        body = (" " + text).encode() if text else b""
        if body != b"".join(map(a.pieces.__getitem__, mine)) or body != b"".join(map(b.pieces.__getitem__, theirs)):
            mine, theirs, body = [], [], b""
        ids_a.append(mine)
        ids_b.append(theirs)
        sizes.append(len(body))
    n_a, n_b = np.array([len(x) for x in ids_a]), np.array([len(x) for x in ids_b])
    flat_a = np.fromiter(chain.from_iterable(ids_a), np.int64, n_a.sum())
    flat_b = np.fromiter(chain.from_iterable(ids_b), np.int64, n_b.sum())
    ends_a = np.cumsum(np.array([len(p) for p in a.pieces])[flat_a])
    ends_b = np.cumsum(np.array([len(p) for p in b.pieces])[flat_b])
    text_ends = np.cumsum(sizes)

    # Every stretch between neighbouring token ends lies in one token of each: that is a link.
    cuts = np.union1d(ends_a, ends_b)
    pairs = flat_b[np.searchsorted(ends_b, cuts)] * len(a.pieces) + flat_a[np.searchsorted(ends_a, cuts)]
    owners = np.searchsorted(text_ends, cuts)

    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    n_groups = np.bincount(np.searchsorted(text_ends, common), minlength=len(texts))
    n_links = np.bincount(owners, minlength=len(texts))

    # List the groups: each group's a ids, then its b ids.
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    before = np.concatenate([[0], np.searchsorted(ends_b, common, "right")])
    place_a = np.arange(len(flat_a)) + before[group_a]
    place_b = np.arange(len(flat_b)) + np.searchsorted(ends_a, common, "right")[group_b]
    last_a, last_b = np.isin(ends_a, common), np.isin(ends_b, common)
    final_b = np.isin(ends_b, text_ends)
    size_a, size_b = len(a.pieces), len(b.pieces)
    listing = np.empty(len(flat_a) + len(flat_b), np.int64)
    listing[place_a] = flat_a + size_a * last_a
    listing[place_b] = 2 * size_a + flat_b + size_b * (last_b.astype(int) + final_b)
    labels = _labels(size_a, size_b)
    stops = np.cumsum(n_a + n_b)
    digests = [hashlib.sha256(b"".join(map(labels.__getitem__, listing[stop - n:stop].tolist()))).hexdigest()
               if n else "" for stop, n in zip(stops.tolist(), (n_a + n_b).tolist())]
    counts = list(zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist(), digests))
    return counts, pairs, owners


def _pack(array: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(array).tobytes())


def _unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), kind)


class _Run:
    """Documents and links gathered until a run is full."""

    def __init__(self):
        self.documents: list[tuple] = []
        self.keys: list[np.ndarray] = []
        self.links = 0

    def add(self, doc_ids: list, counts: list[tuple], pairs: np.ndarray, owners: np.ndarray) -> None:
        self.keys.append((pairs << 32) + owners + len(self.documents))
        self.documents += [(doc_id, *c) for doc_id, c in zip(doc_ids, counts)]
        self.links += len(pairs)

    def rows(self, number: int, vocabulary: int) -> Iterator[tuple]:
        """One row with the documents, and one for each radix partition with its sorted records."""
        yield number, -1, None, None, None, self.documents
        keys, times = np.unique(np.concatenate(self.keys), return_counts=True)
        radix = (keys >> 32) // vocabulary % RADIXES
        order = np.argsort(radix, kind="stable")
        keys, times = keys[order], times[order]
        bounds = np.searchsorted(radix[order], np.arange(RADIXES + 1))
        for r in np.flatnonzero(np.diff(bounds)).tolist():
            part, n = keys[bounds[r]:bounds[r + 1]], times[bounds[r]:bounds[r + 1]]
            pair = part >> 32
            starts = np.flatnonzero(np.diff(pair, prepend=-1))
            documents = np.diff(starts, append=len(part))              # how many documents hold each pair
            members = np.concatenate([documents, part & 0xFFFFFFFF, n])
            yield (number, r, _pack(np.diff(pair[starts], prepend=0)), _pack(np.add.reduceat(n, starts)),
                   _pack(members.astype(np.int32)), None)


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _arrow(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string
    return to_arrow_schema(_parse_datatype_string(schema))


def _make_runs(definition_a: bytes, definition_b: bytes, schema: pa.Schema):
    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
        for batch in batches:
            doc_ids, texts, chars = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(text.as_py())
                chars += len(texts[-1] or "")
                if chars >= BATCH_CHARS:
                    yield doc_ids, texts
                    doc_ids, texts, chars = [], [], 0
            if doc_ids:
                yield doc_ids, texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        a, b = byte_level_encoder(definition_a), piece_encoder(definition_b)
        number, gathered = TaskContext.get().partitionId() << 24, _Run()
        for doc_ids, texts in slices(batches):
            gathered.add(doc_ids, *align(texts, a, b))
            if gathered.links >= RUN_LINKS:
                yield _to_batch(list(gathered.rows(number, len(a.pieces))), schema)
                number, gathered = number + 1, _Run()
        if gathered.documents:
            yield _to_batch(list(gathered.rows(number, len(a.pieces))), schema)
    return run


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]], vocabulary: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Count the pairs of sorted runs; for each run, its pairs' total counts and which are their id's highest.

    The heap holds the next ``b`` id of each run.  All runs that hold the smallest one
    hand over its pairs, which settles the counts and the maximum of that id.
    """
    sides = [np.append(pairs // vocabulary, -1) for pairs, _ in runs]
    starts = [np.flatnonzero(np.diff(side[:-1], prepend=-1)).tolist() + [len(side) - 1] for side in sides]
    totals = [(np.empty(len(pairs), np.int64), np.empty(len(pairs), bool)) for pairs, _ in runs]
    heap = [(int(side[0]), i, 0) for i, side in enumerate(sides)]
    heapq.heapify(heap)
    while heap:
        side, taken = heap[0][0], []
        while heap and heap[0][0] == side:
            _, i, at = heap[0]
            low, high = starts[i][at], starts[i][at + 1]
            taken.append((i, low, high))
            if high < len(sides[i]) - 1:
                heapq.heapreplace(heap, (int(sides[i][high]), i, at + 1))
            else:
                heapq.heappop(heap)
        pairs, which = np.unique(np.concatenate([runs[i][0][low:high] for i, low, high in taken]), return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, which, np.concatenate([runs[i][1][low:high] for i, low, high in taken]))
        counts, at = counts[which], 0
        best = counts == counts.max()
        for i, low, high in taken:
            totals[i][0][low:high] = counts[at:at + high - low]
            totals[i][1][low:high] = best[at:at + high - low]
            at += high - low
    return totals


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(len(batch)):
            yield tuple(column[i].as_py() for column in batch.columns)


def _count_pairs(vocabulary: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for radix, rows in groupby(_rows(batches), lambda row: row[1]):
            rows = list(rows)
            totals = merge_runs([(np.cumsum(_unpack(pairs)), _unpack(counts)) for _, _, pairs, counts in rows],
                                vocabulary)
            yield _to_batch([(row[0], radix, _pack(np.where(best, -count, count)))
                             for row, (count, best) in zip(rows, totals)], schema)
    return run


def _contribute(schema: pa.Schema):
    """Each run's rows in order: its documents, then records and counts of every radix partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), lambda row: row[0]):
            documents = next(rows)[3]
            n_best, count_sum = np.zeros((2, len(documents)), np.int64)
            members = None
            for _, _, records, _, reply in rows:
                if records is not None:
                    members = _unpack(records, np.int32)
                    continue
                reply = _unpack(reply)
                held, (owner, times) = members[:len(reply)], members[len(reply):].reshape(2, -1)
                times = times.astype(np.int64)
                np.add.at(count_sum, owner, np.repeat(np.abs(reply), held) * times)
                np.add.at(n_best, owner, np.repeat(reply < 0, held) * times)
            yield _to_batch([(d["doc_id"], d["n_a"], d["n_b"], d["n_groups"], d["n_links"], best, total,
                              d["groups_sha256"])
                             for d, best, total in zip(documents, n_best.tolist(), count_sum.tolist())], schema)
    return run


def align_tokenizers(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Per document: tokens, groups and links of both tokenizers, and how common its links are.

    ``byte_level`` and ``pieces`` are the contents of the two tokenizers' files.  A text
    gets a space in front.  Two tokens are linked where they share bytes; token ends that
    coincide cut a text into groups.  ``n_best`` counts the links whose pair is the most
    frequent one of its ``pieces`` token in the corpus, ties included, and ``count_sum``
    adds up the pairs' counts.  A text that is NULL or empty, or that a tokenizer changes,
    has no tokens.  Every row of ``docs`` gives a row, also under a repeated or NULL id.
    """
    scratch = Scratch(docs.sparkSession, "alignment")
    vocabulary = len(byte_level_encoder(byte_level).pieces)
    runs = scratch.save(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                        .mapInArrow(_make_runs(byte_level, pieces, _arrow(RUN)), RUN), "runs")
    replies = (runs.where("radix >= 0").select("run", "radix", "pairs", "counts")
               .repartition("radix").sortWithinPartitions("radix", "run")
               .mapInArrow(_count_pairs(vocabulary, _arrow(REPLY)), REPLY))
    both = runs.select("run", "radix", "members", "documents").unionByName(replies, allowMissingColumns=True)
    return (both.repartition("run").sortWithinPartitions("run", "radix", F.col("reply").isNotNull())
            .mapInArrow(_contribute(_arrow(ALIGNED)), ALIGNED))
