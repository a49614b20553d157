"""Quality, toxicity, privacy, licences, decontamination, mixing and pages on small made-up tables."""

import random

import numpy as np

from swapgrid.llm import decontamination, licences, mixing, pages, privacy, quality, toxicity


def test_measures_of_a_text():
    text = "a b c a b c d\nsame line\nsame line\n\n# é$".encode()
    assert quality.measure(text) == (13, 26, 2, 4, 1, 6)
    assert quality.measure(b"") == (0, 0, 0, 0, 0, 0)


def test_cutoff_keeps_its_promise():
    counts = {0: 990, 30: 10}
    step = quality.choose_cutoff(counts, risk=0.02, error=0.05)
    assert step == 0  # ten of a thousand may go
    assert quality.choose_cutoff(counts, risk=0.012, error=0.05) == 30
    assert quality.choose_cutoff({0: 20}, risk=0.02, error=0.05) is None  # too few to show anything


def test_quality_rejects_symbols_only_where_certified(spark, docs):
    good = [" ".join(f"word{i}x{n}" for i in range(60)) for n in range(1500)]
    table = docs(good + [good[0].replace(" ", " # "), None, ""])
    labels = spark.createDataFrame([(i, 1) for i in range(1500)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judge(table, labels).collect()}
    assert all(rows[i].kept for i in range(1500))
    assert not rows[1500].kept and not rows[1500].base_failed
    assert rows[1501].base_failed and rows[1502].n_words == 0
    assert all(r.kept != r.base_failed for r in quality.judge(table, labels.where("false")).collect())


def test_toxicity_on_unseen_documents(spark, docs):
    rng = random.Random(1)
    plain = "tree road cup lamp door milk sand wind bird fish".split()
    # Invented insults stand for real ones.
    texts = [" ".join(rng.choices(plain, k=30) + (["grumbf", "snorkwit"] if i % 3 == 0 else [])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    table = docs(texts + [None, ""])
    got = {r.doc_id: r for r in toxicity.score(table, toxicity.fit(table, labels)).collect()}
    assert all(got[i].predicted == (i % 3 == 0) for i in range(300, 400))
    assert got[400].score == got[401].score and 0 <= got[400].score <= 1
    without = toxicity.score(table, toxicity.fit(table, labels.where("false")))
    assert {r.predicted for r in without.collect()} == {0}


def test_toxicity_of_words_that_are_harmless_alone(spark, docs):
    # Made-up words: each is as frequent in toxic as in clean texts; only their company differs.
    rng = random.Random(4)
    plain = [f"word{i}" for i in range(200)]
    texts, toxic = [], []
    for i in range(1200):
        first, second = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices(plain, k=40)
        words[20:20] = ["zebra"] * first + ["quartz"] * second
        texts.append(" ".join(words))
        toxic.append(int(first == second))
    table = docs(texts)
    labels = spark.createDataFrame(list(enumerate(toxic))[:900], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score(table, toxicity.fit(table, labels)).collect()}
    assert sum(got[i] == toxic[i] for i in range(900, 1200)) >= 270


def test_only_words_frequent_enough_make_pairs():
    toxic, clean, least = 40, 300, 7.0
    in_toxic, in_clean = toxicity.least_documents(toxic, clean, least), toxicity.least_documents(clean, toxic, least)
    reached = set()
    for t in range(toxic + 1):
        for c in range(clean + 1):
            shared = (t + c + 1) / (toxic + clean + 2)
            if abs(t / toxic - c / clean) / (shared * (1 - shared) * (1 / toxic + 1 / clean)) ** 0.5 >= least:
                assert t >= in_toxic or c >= in_clean
                reached.add((t, c))
    assert (in_toxic, 0) in reached
    often = np.zeros(1 << toxicity.HASH_BITS, dtype=np.uint8)
    often[[1, 2, 3]] = [1, 3, 2]  # 4 is rare in both classes
    pair = lambda a, b: a << toxicity.HASH_BITS | b
    assert toxicity.neighbours([2, 1, 4, 3, 2], often) == [pair(1, 2), pair(2, 3)]
    assert toxicity.neighbours([], often) == []


def test_personal_data_spans(docs):
    text = "é me.x@mail.example.org 10.0.0.300 10.0.0.7, card 4111 1111 1111 1111, call +1 (212) 555-0100."
    rows = privacy.find_personal_data(docs([text, None, ""])).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start:s.end]) for s in rows[0].base] == [
        ("email", "me.x@mail.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0100")]
    assert rows[1].base == rows[2].base == []


def test_terms_that_disclose_a_value(docs):
    texts = [f"Our Zanzibar {topic} office writes to boss@corp.example today" for topic in ("tea", "oil", "tin", "rye", "jute")]
    rows = {r.doc_id: r for r in privacy.find_personal_data(docs(texts + ["ask Zanzibar today", "office hours"])).collect()}
    assert [(s.kind, s.start, s.end) for s in rows[5].disclosing] == [("generalise", 4, 12), ("generalise", 13, 18)]
    assert {s.value for s in rows[0].disclosing} >= {"zanzibar"}


def test_copies_and_edges_of_texts_hide_no_disclosing_term(docs):
    # The name and the address are made up for the test.
    far = "x" * 48
    texts = [f"Kowalski k@corp.example {topic} {far} cutoffword" for topic in ("tea", "oil", "tin", "rye", "jute")]
    rows = privacy.find_personal_data(docs(texts * 20)).collect()
    assert {tuple((s.kind, s.value) for s in r.disclosing) for r in rows} == {(("remove", "kowalski"), ("remove", far))}


def test_licences(docs):
    rows = licences.scan_licences(docs([
        "Released under the MIT License.", "GNU General Public License, version 3", "general words, a license", None,
        "x CC BY-NC 4.0 cc by nc", "É under the M\u0130T license, CC BY NC"])).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["mit", "gpl-3", "", "", "cc-by-nc", "cc-by-nc"]
    assert [(r.n_base, r.first_word, r.last_word) for r in rows] == [
        (1, 1, 1), (0, None, None), (0, None, None), (0, None, None), (2, 1, 6), (1, 5, 5)]


def test_every_notice_of_a_file_is_found(docs):
    """A file with all notices, among texts that make the licence names common words."""
    notices = [n.replace("[", "").replace("]", "") for _, n in licences.TEMPLATES]
    names = "gnu affero lesser general mozilla cc creative commons apache universal license"
    rows = licences.scan_licences(docs([" ; ".join(notices)] + [names] * 30)).orderBy("doc_id").collect()
    assert rows[0].labels.split(",") == sorted({label for label, _ in licences.TEMPLATES})
    assert {r.labels for r in rows[1:]} == {""}


def test_contamination_matches_brute_force(spark, docs):
    rng = random.Random(2)
    draw = lambda n: [rng.choice("abcdefgh") for _ in range(n)]
    items = [draw(20) for _ in range(5)] + [draw(4), []]
    texts = [draw(40) + items[i % 6][i % 3:i % 3 + 14] + draw(30) for i in range(30)] + [[]]
    table = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in enumerate(items)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(docs([", ".join(t) for t in texts]), table).collect()}
    for i, words in enumerate(texts):
        hit, found = set(), set()
        for n, item in enumerate(items):
            size = min(13, len(item))
            windows = [item[s:s + size] for s in range(len(item) - size + 1)] if size else []
            for at in range(len(words)):
                if size and words[at:at + size] in windows:
                    hit.update(range(at, at + size))
                    found.add(str(n))
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found)), i
    near = decontamination.find_phrases(docs(["one two new three four"]), spark.createDataFrame(
        [(1, "one two three four")], "item_id long, text string"), slop=1)
    assert near.first()["items"] == ["1"]


def test_seats_go_to_the_highest_quotients(spark):
    votes = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0}
    table = spark.createDataFrame(list(votes.items()), "cell string, votes double")
    for blocks in (1, 7, 20, 101):
        expected = dict.fromkeys(votes, 0)
        for _ in range(blocks):
            expected[max(sorted(votes), key=lambda c: votes[c] / (2 * expected[c] + 1))] += 1
        assert {r.cell: r.seats for r in mixing.apportion(table, blocks).collect()} == expected


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 40), ["a", "b", None][min(i % 7, 2)]) for i in range(3000)] + [(None, None, "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(table).collect()
    assert sorted(got, key=str) == sorted(mixing.mix(table).collect(), key=str)
    assert all(0 <= r.taken <= 3 * r["size"] for r in got)
    for size, target in {(r.source_size, r.target) for r in got}:
        assert abs(sum(r.taken for r in got if r.source_size == size) - target) <= mixing.BLOCK_WORDS


def test_main_text(spark):
    page = ("<html><body><nav>Menu</nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One\n <b>two</b><br>"
            "<p>Three<div class=comments>me too</div></article><footer>(c)</footer>")
    bare = "<body><div>Site &copy;</div><p>Text {}</p><script>'<p>no</p>'</script>"
    rows = [(0, None, page), (1, None, None), (2, "https://x.example/", "")]
    rows += [(i, "https://y.example/a", bare.format(i)) for i in range(3, 20)]
    got = {r.page_id: r.text for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "A & B\n\nOne two\n\nThree"
    assert got[1] == got[2] == ""
    assert got[7] == "Text 7"


def test_recurring_content_is_no_template(spark):
    """Copies of an article, equal lists in articles, and a notice on few of a host's pages all stay."""
    article = "<body><article><h1>Tea</h1><div>How to <i>brew</i></div><ul><li>Pot</ul></article>"
    bare = "<body><div>Site</div>{}<p>Text {}</p>"
    rows = [(i, f"https://x.example/{i}", article) for i in range(12)]
    rows += [(i, f"https://x.example/{i}", article.replace("Tea", f"Tea {i}")) for i in range(12, 30)]
    rows += [(i, "https://v.example/", f"<body><p>Visit {i}</p><div>{article[6:]}</div>") for i in range(30, 50)]
    rows += [(i, "https://y.example/", bare.format("<div>Rare</div>" if i < 112 else "", i)) for i in range(100, 300)]
    rows += [(i, "https://z.example/", bare.format("", 0)) for i in range(300, 320)]
    got = {r.page_id: r.text for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Tea\n\nHow to brew\n\nPot" and got[20] == "Tea 20\n\nHow to brew\n\nPot"
    assert got[30] == got[0]
    assert got[100] == "Rare\n\nText 100" and got[299] == "Text 299"
    assert got[300] == "Site\n\nText 0"


def test_names_of_outer_elements_do_not_empty_a_page():
    article = "<article><p>One</p><div class='share-buttons'>Share</div></article>"
    for page in (f"<html class='no-cookie'><body class='has-sidebar'>{article}",
                 f"<body><div id='newsletter' class='with-sidebar'>{article}</div>",
                 "<body><div class='page has-sidebar'><p>One</p><div class='sidebar'>Links</div></div>",
                 "<body><svg viewBox='0 0 1 1'/><p>One</p><svg><text>Logo</text></svg>"):
        assert pages.read_page(page)[0] == ["One"], page
