"""Duplicate strings, lines and documents against brute force on small made-up texts."""

import random

from swapgrid.llm import lines, simhash, substrings

WORDS = "red green blue small large house river stone cloud paper glass metal".split()


def _sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))


def _texts(rng):
    base = [_sentence(rng, 60) for _ in range(6)]
    mixed = [a[:rng.randint(50, 300)] + "é" + b[rng.randint(0, 100):] for a in base for b in base[:3]]
    return base + mixed + [None, "", "a" * 350, "ab" * 90, "short", base[0], base[0]]


def test_repeated_strings_match_brute_force(docs):
    texts = _texts(random.Random(4))
    got = {r.doc_id: r for r in substrings.remove_repeated_strings(docs(texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        body = (text or "").encode()
        gone = set()
        for p in range(len(body) - 99):
            window = body[p:p + 100]
            if window in seen:
                gone.update(range(p, p + 100))
            seen.add(window)
        kept = bytes(b for n, b in enumerate(body) if n not in gone)
        spans = sum(n - 1 not in gone for n in gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == \
            (len(body), len(gone), spans, kept), i


def test_near_duplicates_match_all_pairs(docs):
    rng = random.Random(5)
    base = [_sentence(rng, 200) for _ in range(8)]
    texts = base + [t.replace(t.split()[k], "changed", 1) for t in base for k in (3, 90)] + [None, "", "One", "one two"]
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs(texts)).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    assert all(prints[i] == simhash.fingerprint((t or "").encode()) % 2 ** 64 for i, t in enumerate(texts))
    component = dict.fromkeys(prints)
    for i in sorted(prints):
        if component[i] is None:
            todo = [i]
            while todo:
                at = todo.pop()
                component[at] = i
                todo += [j for j in prints if component[j] is None and (prints[at] ^ prints[j]).bit_count() <= 2]
    assert {i: r.component_id for i, r in rows.items()} == component


def test_large_groups_of_fingerprints_stay_linked(spark):
    """Runs longer than the number of neighbours are looked up instead of compared."""
    from pyspark.sql import functions as F
    values = [v for v in range(1 << 16) if v.bit_count() in (0, 2, 4)]
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    links = simhash.near_fingerprints(prints).collect()
    parent = {v: v for v in values}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        assert (a ^ b).bit_count() <= 2
        parent[max(top(a), top(b))] = min(top(a), top(b))
    assert {top(v) for v in values} == {0}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_near_lines_match_all_pairs(docs):
    rng = random.Random(6)
    base = [_sentence(rng, 8) for _ in range(5)]
    edited = []
    for line in base * 4:
        chars = list(line)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(chars))
            chars[at:at + rng.randint(0, 1)] = rng.choice(["", "ß", "q"])
        edited.append("".join(chars))
    rng.shuffle(edited)
    short = "\nBye\n1.\n.\nAll rights reserved.\nSee you at noon\n版权所有。"
    texts = ["\n".join(edited[i:i + 4]) + short for i in range(0, 20, 4)] + [None, "", "Bye"]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(docs(texts)).collect()}
    earlier, said = [], set()
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            if line in ("Bye", "1.", ".", "") or (len(line) < lines.MIN_CHARS and line not in said) or \
                    (len(line) >= lines.MIN_CHARS and all(_distance(line, e) > 2 for e in earlier)):
                kept.append(line)
            said.add(line)
            earlier += [line] if len(line) >= lines.MIN_CHARS else []
        assert got[i].text == (None if text is None else "\n".join(kept)), i


def test_many_variants_of_one_line(docs, monkeypatch):
    monkeypatch.setattr(lines, "CROWDED", 20)
    rng = random.Random(8)
    # Made up: one form with different numbers; some of the numbers are near each other.
    numbers = [rng.randrange(10 ** 8, 10 ** 9) for _ in range(500)]
    numbers += [n + rng.choice([1, 30, 500_000, 7_000_400, 11_111]) for n in numbers[:200]]
    rng.shuffle(numbers)
    variants = [f"Parcel {n} has left the warehouse and arrives soon" for n in numbers]
    got = {r.doc_id for r in lines.repeated_lines(docs(variants)).collect()}
    wanted = {i for i, line in enumerate(variants) if any(_distance(line[7:16], e[7:16]) <= 2 for e in variants[:i])}
    assert got == wanted and 50 < len(got) < 400


def test_empty_tables(docs):
    empty = docs(["x"]).where("false")
    for operator in (substrings.remove_repeated_strings, simhash.near_duplicates, lines.drop_repeated_lines):
        assert operator(empty).count() == 0
