"""Exact clusters, phrases and main texts against plain versions of the same definitions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from qalyze.llm.centroids import cluster_vectors, nearest_centroids, prepare_centroids
from qalyze.llm.main_text import extract_main_text, main_text
from qalyze.llm.phrases import PhraseIndex, mine_phrases, top_phrases


# ---- clusters -------------------------------------------------------------------------------------

def plain_clusters(rows, clusters, rounds, scale=1024, seed=3):
    points = [(i, [int(np.floor(scale * float(v))) for v in x]) for i, x in rows]
    first = sorted(points, key=lambda p: (hashlib.sha256(f"{seed}:{p[0]}".encode()).hexdigest(), p[1]))[:clusters]
    centres = [p for _, p in first]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, x in points:
            members[nearest(x)[1]].append(x)
        for k, xs in members.items():
            centres[k] = [sum(column) // len(xs) for column in zip(*xs)]
    found = [(i, *nearest(x)[::-1]) for i, x in points]
    inertia = Counter()
    for _, k, d in found:
        inertia[k] += d
    return sorted((i, k, d, tuple(centres[k]), inertia[k], sum(inertia.values())) for i, k, d in found)


def test_nearest_centroid_search_is_exact_and_breaks_ties_by_number():
    rng = np.random.default_rng(5)
    for spread in (3, 10_000):
        x, c = rng.integers(-spread, spread, (400, 6)), rng.integers(-spread, spread, (40, 6))
        c[7] = c[21]
        number, distance = nearest_centroids(x, prepare_centroids(c))
        all_distances = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        assert (distance == all_distances.min(axis=1)).all()
        assert (number == all_distances.argmin(axis=1)).all()


def test_clusters_match_plain_version(spark):
    rng = random.Random(11)
    rows = [(i, [rng.choice((-1, 0, 2)) + rng.random() for _ in range(4)]) for i in range(300)]
    rows += [(5, rows[5][1]), (300, [0.0] * 4)]
    odd = [(400, None), (401, [1.0, None, 1.0, 1.0]), (402, [1.0, float("nan"), 0.0, 0.0]), (403, [1.0]),
           (404, [float("inf"), 0.0, 0.0, 0.0]), (405, [])]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd],
                               "vec_id long, embedding array<double>, cluster int, distance string")
    got = cluster_vectors(df.repartition(5), dim=4, clusters=5, rounds=4).collect()
    assert sorted((r.id, r.cluster, r.distance, tuple(r.centroid), r.cluster_inertia, r.inertia) for r in got) \
        == plain_clusters(rows, 5, 4)


def test_clusters_of_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    two = spark.createDataFrame([(1, [0.5, 0.5]), (None, [0.5, 0.25])], schema)
    assert sorted(r.distance for r in cluster_vectors(two, dim=2).collect()) == [0, 0]
    assert cluster_vectors(spark.createDataFrame([], schema), dim=2).collect() == []


# ---- phrases --------------------------------------------------------------------------------------

def plain_phrases(docs, max_words, min_count, k):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in docs:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, max_words + 1):
                for i in range(len(words) - n + 1):
                    counts[lang][tuple(words[i:i + n])] += 1
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, _, left, right = min((1000000 * a * a // (f[p[:i]] * f[p[i:]]), i, f[p[:i]], f[p[i:]])
                                        for i in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:k], start=1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def random_texts(rng, rows):
    words = ["Ab", "ab", "été", "c", "d", "e f", "ZÉ", "#", "x" * 50]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r", "\x0b"]
    for _ in range(rows):
        text = "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60)))
        yield rng.choice([text, text, text, "", None, " . ", "ab"]), rng.choice(["en", "en", "it", None, ""])


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_phrases_match_plain_version(spark, max_words):
    docs = list(random_texts(random.Random(max_words), 250))
    df = spark.createDataFrame([(t, lang, "x", 1) for t, lang in docs], "text string, lang string, phrase string, f int")
    mined = mine_phrases(df.repartition(3), max_words=max_words, min_count=4)
    got = top_phrases(mined, k=40).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    want = plain_phrases([(t, "und" if lang is None else lang) for t, lang in docs], max_words, 4, 40)
    assert sorted(tuple(r) for r in got) == want


def test_phrase_index_counts_neighbours():
    rng = np.random.default_rng(3)
    text = np.concatenate([[0], rng.integers(0, 5, 400)])
    index = PhraseIndex(text, 3)
    phrases = index.single_words()
    for length in (1, 2, 3):
        want = Counter(tuple(text[i:i + length]) for i in range(len(text) - length + 1) if (text[i:i + length] > 0).all())
        assert {tuple(w): c for w, c in zip(phrases.words, phrases.counts)} == want
        padded = np.append(text, 0)
        before = Counter(tuple(text[i:i + length]) for i in range(1, len(text) - length + 1) if text[i - 1] > 0)
        after = Counter(tuple(text[i:i + length]) for i in range(len(text) - length + 1) if padded[i + length] > 0)
        for w, b, a in zip(phrases.words, index.preceded(phrases), index.followed(phrases)):
            assert (b, a) == (before[tuple(w)], after[tuple(w)])
        if length < 3:
            phrases = index.extend_right(phrases)


def test_phrase_scores_beyond_64_bits(spark):
    counts = spark.createDataFrame([(10**13, 10**13 + 1, 10**13)], "a long, l long, r long")
    row = counts.selectExpr("(cast(1000000 as decimal(38,0)) * cast(a as decimal(38,0)) * cast(a as decimal(38,0))) div "
                            "(cast(l as decimal(38,0)) * cast(r as decimal(38,0))) AS score").first()
    assert row.score == 999999


def test_no_phrases_without_words(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert mine_phrases(spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")).collect() == []


# ---- main text ------------------------------------------------------------------------------------

LONG = "A sentence that goes on for a while, as those of articles do. " * 3
PARAGRAPH = LONG.strip()


def test_marked_article_keeps_all_blocks_and_nothing_else():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style><script>var a = "<p>no</p>";</script></head>
        <body class="has-sidebar"><header>Site name</header><nav><ul><li><a href="/">Home</a></ul></nav>
        <div class="cookie-notice">We use cookies.</div>
        <main><article><header><h1>Caf&eacute; &amp; bar</h1></header><p>Short.<p>{LONG}<br>Same&nbsp;block
        <div class="ad">Buy!</div><form>Mail <input></form><p>End.</article></main>
        <section id="comments"><article><p>{LONG} says a reader</p></article></section>
        <aside><article>Other story</article></aside><footer>All rights reserved</footer></body></html>"""
    assert main_text(page).split("\n\n") == ["Café & bar", "Short.", f"{PARAGRAPH} Same block", "End."]


def test_unmarked_page_is_cut_where_text_surges_and_dives():
    page = f"""<div><a href=1>One</a> <a href=2>Two</a></div><div><div><p>Login</p></div></div><div><div>
        <div><h1>Title</h1><p>{LONG}</p><p>No.</p><p>{LONG}</p><p>End.</p></div></div></div></div><div><div><div>
        <div>Imprint</div>"""
    assert main_text(page).split("\n\n") == ["Title", PARAGRAPH, "No.", PARAGRAPH, "End."]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain", "plain"), ("<", "<"), ("<p>a</p><script>b", "a"), ("<nav>menu</nav>", ""),
    ("<p>&#x41;&lt;b&gt;</p>", "A<b>"), ("<div class=ad>x<article>y</article>", "y")])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_long_page_with_many_unclosed_elements():
    assert len(main_text("<article>" + "<div><p>word</b></p>" * 100_000)) == 600_000 - 2


def test_main_texts_of_a_table(spark):
    schema = "page_id long, url string, html string, text string"
    rows = [(1, "u", "<p>a</p>", "x"), (1, "u", "<p>a</p>", "x"), (None, None, None, None)]
    got = extract_main_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [(1, "u", "a"), (1, "u", "a"), (None, None, "")]))
    assert extract_main_text(spark.createDataFrame([], schema)).collect() == []
