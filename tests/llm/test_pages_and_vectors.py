"""Main text of pages, whitening of embeddings and differences between sources. All pages, texts and
vectors here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from feederflow.llm import divergence, html, whitening

STORY = "It was a long day, and the river, which had risen, was still. Nobody in the town, old or young, had seen it so high before."


def test_article_without_what_surrounds_it():
    page = f"""<!DOCTYPE html><html><head><title>Story</title><style>p {{}}</style><script>var a = "</p><p>no</p>";</script></head>
    <body><header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies, many, many.</div>
    <article><h1>The&nbsp;river &amp; the <i>town</i></h1><p><b>{STORY}<br>So it is.<p>Short.</p><form><p>Name, mail, phone, and more.</p></form>
    <ul><li>One<li>Two</ul><section class="comments"><p>{STORY}</p></section></article>
    <aside><p>{STORY}</p></aside><footer>&copy; Site</footer></body></html>"""
    assert html.main_text(page).split("\n\n") == ["The river & the town", f"{STORY} So it is.", "Short.", "One", "Two"]


def test_article_by_points_alone():
    page = f"""<div id="top"><a href="/a">One, two, three, four, five, six, seven, eight, nine</a></div>
    <div><h2>Heading</h2><div><p>{STORY}</p><p>{STORY}</p><p>End.</p></div></div>
    <div><p><a href="/b">{STORY}</a></p><p><a href="/c">{STORY}</a></p></div>"""
    assert html.main_text(page).split("\n\n") == ["Heading", STORY, STORY, "End."]


def test_odd_pages(spark):
    long = "<p>word, " * 20_000
    pages = [None, "", " ", "plain text", "<p>cut off, he", "<article></article>", "<p>a</p></div></p></b><p>b &#x41; &amp;lt;", "<" * 3000, long, "<div>" * 3000 + "deep"]
    table = spark.createDataFrame([(i, None if i % 2 else "u", p, 1) for i, p in enumerate(pages)], "page_id long, url string, html string, text int")
    found = {r["page_id"]: r["text"] for r in html.extract_pages(table).collect()}
    assert [found[i] for i in range(7)] == ["", "", "", "plain text", "cut off, he", "", "a\n\nb A &lt;"]
    assert found[8].count("word,") == 20_000 and found[9] == "deep" and len(found) == len(pages)
    assert html.extract_pages(table.limit(0)).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, "n") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, n int, x string").repartition(3)


def by_component(df):
    found = {(r["vec_id"], r["component"]): r for r in df.collect()}
    assert len(found) == df.count()
    return found


def test_whitening_equals_a_direct_one(spark):
    rng = np.random.default_rng(5)
    rows = [[float(c) for c in v] for v in rng.normal(size=(40, 6)) * [5, 4, 3, 2, 1, 0.5]]
    rows += [rows[0]] * 60 + [None, [1.0, None, 2.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5]
    for by_count in (False, True):
        found = by_component(whitening.whiten_embeddings(vectors(spark, rows), by_count=by_count))
        assert {i for i, _ in found} == set(range(100))
        whole = np.floor(np.array(rows[:100], np.float32).astype(float) * 256)
        fitted = whole if by_count else whole[:40]
        values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
        for i, x in enumerate(whole):
            for k in range(4):
                row = found[i, k + 1]
                assert row["n"] == len(fitted) and row["deviation"] == int(((len(fitted) * x - fitted.sum(0)) ** 2).sum())
                assert math.isclose(abs(row["whitened"]), abs((x - fitted.mean(0)) @ axes[:, -1 - k]) / values[-1 - k] ** 0.5, abs_tol=1e-9)
                assert math.isclose(row["explained"], values[-1 - k] / values.sum()) and row["identity_error"] < 1e-9


def test_whitening_of_odd_tables(spark):
    assert whitening.whiten_embeddings(vectors(spark, [])).count() == 0 == whitening.whiten_embeddings(vectors(spark, [None])).count()
    same = by_component(whitening.whiten_embeddings(vectors(spark, [[1.0, 2.0, 3.0]] * 5)))
    assert len(same) == 15 and {(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in same.values()} == {(1, 0, 0.0, 0.0, 0.0)}
    mixed = by_component(whitening.whiten_embeddings(vectors(spark, [[1.0], [2.0, 0.0], []])))
    assert len(mixed) == 6 and mixed[0, 1]["whitened"] != mixed[1, 1]["whitened"]


def audit(rows):
    """The same audit, term by term and pair by pair."""
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    own, whole, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[a-z\x80-\U0010ffff]+", (text or "").translate(small))
        own[lang or "", source or ""].update(terms)
        whole[lang or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, counts in whole.items():
        kept = [t for t, n in docs[lang].items() if n >= 10]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        q, p = shares(counts), {s: shares(c) for (other, s), c in own.items() if other == lang}
        for s in p:
            pairs = {o: sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept) for o in p if o != s}
            marks = {t: (p[s][t] - q[t]) ** 2 // (p[s][t] + q[t]) for t in kept if own[lang, s][t] and p[s][t] > q[t]}
            for part, found in (("pair", pairs), ("term", marks)):
                order = sorted(found, key=lambda item: (-found[item], item.encode()))
                out |= {(lang, s, part, item, found[item], i + 1) for i, item in enumerate(order[:10] if part == "term" else order)}
    return out


def test_divergence_equals_a_direct_audit(documents):
    rng = random.Random(3)
    words = [a + b for a in ("ka", "Ló", "mi", "NU", "日", "ß") for b in ("ra", "ta", "É", "🙂", "so", "")]
    rows = [(i, " ".join(rng.choices(words, [rng.random() ** 6 for _ in words], k=rng.randint(0, 80))), rng.choice(["x", "y", None]), rng.choice(["a", "b", "Z", None])) for i in range(150)]
    rows += [(200, None, "x", "silent"), (201, "", "alone", "a"), (202, "rare words", "few", "a"), (203, "rare words", "few", "b"), (204, "mira " * 5000, "x", "a"), (204, "mira " * 5000, "x", "a")]
    found = [tuple(r) for r in divergence.source_divergence(documents(rows)).collect()]
    assert len(found) == len(set(found)) and set(found) == audit([r[1:] for r in rows])
    assert divergence.source_divergence(documents([])).count() == 0


def test_shares_and_terms_stay_exact():
    count, total = 7 * 10**12 + 3, 9 * 10**13
    assert divergence.shares(np.array([count]), total, 5)[0] == 1 + 10**9 * (count + 2) // (total + 10)
    text, size = b"Abc de " * 50, divergence.SEARCHED
    divergence.SEARCHED = 17
    try:
        assert [t for found in divergence.terms_of(text) for t in found] == [b"abc", b"de"] * 50
    finally:
        divergence.SEARCHED = size
