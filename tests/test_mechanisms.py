"""Searches over time and by keyword, doctor identities, nearby doctors, the actor network and the sales cube."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from qalyze.operators import geo, graph, identities, keywords
from qalyze.operators.catalog import actor_network
from qalyze.operators.embedding import WordCountEncoder
from qalyze.operators.scrapes import SITE_COLUMNS, structure_all_sites
from qalyze.plans import catalog, corpus, retrieval
from qalyze.sources.tables import read_table
from tests.oracle import assert_matches_sql, rows_of_spark, rows_of_sql

TABLES = pytest.mark.parametrize("which", ["sf001", "odd"])


@TABLES
def test_sales_cube(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(catalog.games_sales_cube(spark, tables_dir), tables_dir, catalog.GAMES_SALES_CUBE_SQL, places=4)


@TABLES
def test_doctors_near_city(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(corpus.doctors_near_city(spark, tables_dir), tables_dir, corpus.DOCTORS_NEAR_CITY_SQL, places=4)


def test_places_at_poles_and_across_the_date_line(spark):
    points = [("a", 89.9, 0.0), ("b", 89.9, 180.0), ("c", 0.0, 179.9), ("d", 0.0, -179.9), ("e", 45.0, 7.0), ("f", -90.0, 0.0)]
    places = spark.createDataFrame(points + [("none", None, 1.0)], "city string, latitude double, longitude double")
    near = {(r.place, r.other) for r in geo.places_within(places, places, 30.0).collect()}
    assert near == {(p, p) for p in "abcdef"} | {("a", "b"), ("b", "a"), ("c", "d"), ("d", "c")}
    assert geo.places_within(places, places, 20100.0).count() == 36


@TABLES
def test_doctor_identities(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(corpus.doctor_identities(spark, tables_dir), tables_dir, corpus.DOCTOR_IDENTITIES_SQL)


def test_spellings_carry_over_within_a_specialization(spark):
    rows = [("Dott. Ada Neri", "x"), ("Ada Neri\nBuongiorno", "x"), ("ada nerri", "x"), ("Ada  Nerra", "x"), ("Ada Nerro", "y"),
            ("ada nero", None), ("Dott. ", "x"), (None, "x"), ("Zda Neri", "x"), ("da neri", "x"), ("Ugo", "x")]
    found = identities.doctor_identities(spark.createDataFrame(rows, "doctor string, specialization string"))
    assert {r.doctor: r.identity for r in found.collect()} == {
        "Dott. Ada Neri": "ada neri", "Ada Neri\nBuongiorno": "ada neri", "ada nerri": "ada neri", "Ada  Nerra": "ada neri",
        "Ada Nerro": "ada nerro", "ada nero": "ada nero", "Zda Neri": "ada neri", "da neri": "ada neri", "Ugo": "ugo"}


@TABLES
def test_keyword_search_matches_scoring_of_all_answers(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = rows_of_spark(retrieval.answer_keyword_search(spark, tables_dir))
    want = rows_of_sql(tables_dir, retrieval.ANSWER_KEYWORD_SEARCH_SQL)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], atol=2e-6)
    assert sum(g[2] == w[2] for g, w in zip(got, want)) >= 0.99 * len(want)  # near ties may change places


def test_keyword_search_of_odd_texts(spark):
    answers = spark.createDataFrame([("u", "Mal di testa"), ("u", "Mal di testa"), ("v", " .,"), ("w", None), ("x", "di di DI")], "url string, text string")
    questions = spark.createDataFrame([(1, "TESTA? testa"), (2, ""), (3, None), (4, "altro"), (5, "di")], "question_id long, text string")
    hits = keywords.search_words(keywords.index_words(answers), questions, k=2).orderBy("question_id", "rank").collect()
    assert [(r.question_id, r["rank"], r.url) for r in hits] == [(1, 1, "u"), (1, 2, "u"), (5, 1, "x"), (5, 2, "u")]
    assert keywords.search_words(keywords.index_words(answers.limit(0)), questions).collect() == []


def test_keyword_search_in_blocks_equals_a_plain_version(spark, monkeypatch):
    """Common and rare words, with answers and questions over several tasks."""
    monkeypatch.setattr(keywords, "BLOCK_ANSWERS", 30)
    monkeypatch.setattr(keywords, "QUESTIONS", 5)
    rng = random.Random(5)
    text = lambda n: " ".join(f"w{int(40 * rng.random() ** 3)}" for _ in range(n))  # made up
    answers, questions = [(f"u{i:03}", text(rng.randint(1, 12))) for i in range(100)], [(i, text(6)) for i in range(12)]
    found = keywords.search_words(keywords.index_words(spark.createDataFrame(answers, "url string, text string")),
                                  spark.createDataFrame(questions, "question_id long, text string"), k=7).collect()
    bags = {url: Counter(text.split()) for url, text in answers}
    mean = sum(b.total() for b in bags.values()) / len(bags)
    n = Counter(w for b in bags.values() for w in b)

    def score(words, b):
        return sum(math.log1p((len(bags) - n[w] + 0.5) / (n[w] + 0.5)) * 2.2 * b[w] / (b[w] + 1.2 * (0.25 + 0.75 * b.total() / mean)) for w in words if w in b)

    expected = []
    for q, text in questions:
        best = sorted((-round(s, 9), url) for url, b in bags.items() if (s := score(set(text.split()), b)))[:7]
        expected += [(q, rank, url, -s) for rank, (s, url) in enumerate(best, 1)]
    assert sorted((r.question_id, r.rank, r.url, round(r.score, 9)) for r in found) == expected


def test_answers_as_of_match_a_search_of_past_states(spark, sf0001):
    hits = retrieval.question_answers_as_of(spark, sf0001, k=5).collect()
    encode = WordCountEncoder()
    records = read_table(spark, sf0001, "scraped_answers").toPandas()
    records["order"] = records["answer_raw"].fillna("")
    latest = records.sort_values(["fetched_at", "order"]).drop_duplicates(["url", "fetched_at"], keep="last")
    structured = structure_all_sites(spark.createDataFrame(latest.drop(columns="order"), read_table(spark, sf0001, "scraped_answers").schema))
    answers = {(r.url, r.fetched_at): r for r in structured.select(*SITE_COLUMNS).collect()}
    found = {}
    for r in hits:
        found.setdefault(r.question_id, []).append(r)
    checked = 0
    for q in read_table(spark, sf0001, "user_questions").orderBy("question_id").collect()[::3]:
        current = {}
        for url, time in answers:
            if time <= q.asked_at and (url not in current or time > current[url]):
                current[url] = time
        kept = [answers[key] for key in current.items() if answers[key].question and answers[key].answer]
        vector = encode([q.question or ""])[0].astype(float)
        scores = []
        for a, v in zip(kept, encode([a.answer for a in kept])):
            if v.any() and vector.any():
                scores.append((1 + v.astype(float) @ vector / np.linalg.norm(v.astype(float)) / np.linalg.norm(vector)) / 2)
        got = sorted(found.get(q.question_id, []), key=lambda r: r["rank"])
        assert np.allclose([r.score for r in got], sorted(scores, reverse=True)[:5], atol=1e-9)
        assert all(r.fetched_at <= q.asked_at and current[r.url] == r.fetched_at for r in got)
        checked += len(got)
    assert checked


def test_actor_network_against_a_solved_system(spark):
    rng = random.Random(4)
    names = [f"n{i}" for i in range(30)]
    rows = [(f"s{i}", rng.choice([", ", ","]).join(rng.sample(names, rng.randrange(1, 6)) + ["hub"] * rng.randrange(3))) for i in range(60)]
    rows += [rows[0], ("alone", "Solo"), ("none", None), ("blank", " , ")]
    pairs = Counter()
    for _, cast in dict(rows).items():
        members = {n.strip() for n in (cast or "").split(",")} - {""}
        pairs.update((a, b) for a in members for b in members if a != b)
    actors = sorted({a for a, _ in pairs})
    w = np.array([[pairs[a, b] for b in actors] for a in actors], dtype=float)
    score = np.linalg.solve(np.eye(len(actors)) - 0.85 * w / w.sum(axis=0), np.full(len(actors), 0.15 / len(actors)))
    got = {r.actor: r for r in actor_network(spark.createDataFrame(rows, "show_id string, cast_list string")).collect()}
    assert sorted(got) == actors
    for i, a in enumerate(actors):
        best = max(pairs[a, b] for b in actors)
        assert got[a].score == pytest.approx(score[i], rel=1e-7)
        assert (got[a].co_actors, got[a].shared_titles) == ((w[i] > 0).sum(), best)
        assert got[a].top_partner == min(b for b in actors if pairs[a, b] == best)


def test_centrality_of_a_long_chain_and_of_nothing(spark):
    n = 40
    links = [(i, i + 1, 1) for i in range(n - 1)]
    weights = spark.createDataFrame(links + [(b, a, w) for a, b, w in links], "a long, b long, weight long")
    w = np.zeros((n, n))
    for a, b, _ in links:
        w[a, b] = w[b, a] = 1
    score = np.linalg.solve(np.eye(n) - 0.85 * w / w.sum(axis=0), np.full(n, 0.15 / n))
    got = dict(tuple(r) for r in graph.centrality(weights).collect())
    assert np.allclose([got[i] for i in range(n)], score, rtol=1e-6)
    assert graph.centrality(weights.limit(0)).collect() == []
    groups = graph.smallest_reachable(weights.where("a <> 20 AND b <> 20")).collect()
    assert {r.member: r.group for r in groups} == {i: 0 if i < 20 else 21 for i in range(n) if i != 20}
