"""Exact duplicates, token alignment and whitening against brute force on small made-up rows."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from swapgrid.llm import alignment, digests, whitening
from swapgrid.session import new_run_dir

TEXTS = ["Red apples, 12 of them.", "red apples", None, "", " ", "naïve café ▁ x", "a  b\tc\n\nd", "日本語のテキスト",
         "<|endoftext|> and <s>", "Red apples, 12 of them.", "Redapples,12 of\nthem.", "\x00\x1f odd ﻿", "é" * 300,
         "Red  apples, 12 of them. ", "don't we'll"]


def test_equal_texts_keep_the_longest(docs):
    got = {r.doc_id: r for r in digests.exact_duplicates(docs(TEXTS)).collect()}
    plain = ["".join(c for c in t or "" if c not in " \t\n\v\f\r") for t in TEXTS]
    assert len(got) == len(TEXTS)
    for i, text in enumerate(plain):
        group = [j for j, other in enumerate(plain) if other == text]
        keep = min(group, key=lambda j: (-len(TEXTS[j] or ""), j))
        assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == \
            (keep, len(group), keep == i, hashlib.sha256(text.encode()).hexdigest()), i


def test_digest_index_grows_in_any_order_of_batches(spark, docs):
    batches = [TEXTS[:5], TEXTS[5:11], TEXTS[11:]]
    starts = [0, 5, 11]
    whole = {r.doc_id: r.keep_id for r in digests.exact_duplicates(docs(TEXTS)).collect()}
    for turn, order in enumerate(([0, 1, 2], [2, 0, 1])):
        index = digests.DigestIndex(spark, f"seen_{turn}", new_run_dir(spark, "index"), buckets=4)
        for b in order:
            digests.exact_duplicates(docs(batches[b], starts[b]), index).count()
        size = index.entries().count()
        again = digests.exact_duplicates(docs(TEXTS), index)
        assert index.entries().count() == size                      # nothing new
        assert {r.doc_id: r.keep_id for r in again.collect()} == whole


def test_digest_index_is_read_without_a_shuffle(spark, docs):
    folder = new_run_dir(spark, "index")
    index = digests.DigestIndex(spark, "planned", folder, buckets=4)
    digests.exact_duplicates(docs(TEXTS), index).count()
    plan = index.kept()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan
    size = index.entries().count()
    spark.sql("DROP TABLE planned")                                  # external: the files stay
    assert digests.DigestIndex(spark, "reopened", folder, buckets=4).entries().count() == size > 0


@pytest.fixture(scope="module")
def tokenizer_files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return [(folder / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _align_plainly(texts, files):
    """Tokens as byte ranges, compared two by two."""
    a, b = alignment.byte_level_encoder(files[0]), alignment.piece_encoder(files[1])
    rows, links, counts = [], [], Counter()
    for text in texts:
        spans = []
        for encoder, ids in ((a, a.encode(" " + text) if text else []), (b, b.encode(text) if text else [])):
            at, side = 0, []
            for i in ids:
                side.append((at, at + len(encoder.pieces[i]), i))
                at += len(encoder.pieces[i])
            spans.append((side, b"".join(encoder.pieces[i] for i in ids)))
        (left, one), (right, two) = spans
        if not text or one != two or one != (" " + text).encode():
            left = right = []
        found = [(x[2], y[2]) for x in left for y in right if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in left} & {y[1] for y in right})
        groups = [",".join(str(x[2]) for x in left if low < x[1] <= high) + "|" +
                  ",".join(str(y[2]) for y in right if low < y[1] <= high) for low, high in zip([0] + cuts, cuts)]
        rows.append((len(left), len(right), len(groups), len(found),
                     hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
        links.append(found)
        counts.update(found)
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    return [(*row[:4], sum(counts[p] == highest[p[1]] for p in found), sum(counts[p] for p in found), row[4])
            for row, found in zip(rows, links)]


def test_alignment_matches_a_comparison_of_all_tokens(docs, tokenizer_files, monkeypatch):
    rng = random.Random(3)
    texts = TEXTS + [" ".join(rng.choice("tokenization of unusual words überall 1234 x9".split())
                              for _ in range(rng.randint(1, 30))) for _ in range(40)]
    wanted = _align_plainly(texts, tokenizer_files)
    assert sum(row[0] == 0 for row in wanted) >= 2 and max(row[3] for row in wanted) > 30
    table = docs(texts).repartition(5)
    for links in (10 ** 6, 50):                                      # one run for each partition, then many
        monkeypatch.setattr(alignment, "RUN_LINKS", links)
        monkeypatch.setattr(alignment, "BATCH_CHARS", links)
        got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(table, *tokenizer_files).collect()}
        assert [got[i] for i in range(len(texts))] == wanted
    assert alignment.align_tokenizers(table.where("false"), *tokenizer_files).count() == 0


def test_rank_one_updates_match_a_plain_decomposition():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(40, 7)) * [100, 10, 5, 1, 1, 1e-3, 0]
    rows[5] = rows[4]
    values, vectors = np.zeros(7), np.eye(7)
    for n, row in enumerate(rows, 1):
        values, vectors = whitening.rank_one_update(values, vectors, row)
        wanted = rows[:n].T @ rows[:n]
        assert np.allclose(vectors @ np.diag(values) @ vectors.T, wanted, atol=1e-12 * np.trace(wanted))
        assert np.allclose(vectors.T @ vectors, np.eye(7), atol=1e-12)


def test_whitening_matches_a_plain_decomposition(spark):
    rng = np.random.default_rng(2)
    clean = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, "x", i) for i, v in enumerate(clean + clean[:50] + [clean[0]] * 40 + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string, n long").repartition(9)
    got = whitening.whiten(table, components=4).collect()
    x = np.floor(64 * np.array([r[1] for r in rows[:390]], dtype=np.float32).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((fit - sums / n).T, bias=True))
    assert len(got) == 390 * 4 and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    for r in got:
        k = 6 - r.component
        share = (x[r.vec_id] - sums / n) @ vectors[:, k] / np.sqrt(values[k])
        assert abs(abs(r.whitened) - abs(share)) < 1e-8
        assert abs(r.explained - values[k] / values.sum()) < 1e-9
        assert r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
    signs = {(r.component, np.sign(r.whitened * ((x[r.vec_id] - sums / n) @ vectors[:, 6 - r.component])))
             for r in got if abs(r.whitened) > 1e-6}
    assert len(signs) == 4                                           # the same sign for all rows


def test_whitening_without_variance_gives_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
