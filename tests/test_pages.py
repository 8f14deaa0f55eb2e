"""Page extraction: malformed HTML cases and a brute-force check of the listing links.

All HTML below is made up for the tests.
"""

from __future__ import annotations

import re
from urllib.parse import urljoin

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from qalyze.functions.html import extract_page
from qalyze.operators import pages as ops
from qalyze.plans import pages as jobs
from qalyze.sources.tables import ARCHIVED_PAGES, SCRAPED_ANSWERS
from tests.oracle import rows_of_spark

MESSY = ("<html><head><script>var s='</p><div class=\"q-date\">no</div>';</script><style>p{}</style></head>"
         "<body><!-- <div class=\"q-date\">hidden</div> -->"
         "<div class=\"q-block x\">Domanda<br>riga due<div class=\"q-date\"> 4 maggio&nbsp;2023 </div>"
         "<p>primo<p>secondo <b>grassetto</div>"
         "<div class=\"q-answer\">caff&egrave;<br><br>dopo</div>"
         "<div class=\"answer-item\"><span class=\"doctor-name\">Dott. A</span></div>"
         "<div class=\"answer-item\"><span class=\"doctor-name\">Dott. B</span>"
         "<span class=\"doctor-city\">Roma (RM)</span></div></body></html>")


def test_visible_text_of_messy_page():
    paths = [("q-block",), ("q-date",), ("q-answer",), ("doctor-city",), ("answer-item", "doctor-city"),
             ("answer-item", "doctor-name"), ("missing",)]
    values, _ = extract_page(MESSY, paths)
    assert values == ["Domanda\nriga due\n4 maggio 2023\nprimo\nsecondo grassetto", "4 maggio 2023",
                      "caffè\n\ndopo", "Roma (RM)", None, "Dott. A", None]


def test_links_skip_comments_and_resolve_relative():
    html = ("<ul><li><h3 class=\"q-title big\"><a href=\"/forum/x?a=1&amp;b=2\">x</a></h3></li>"
            "<li><h3 class=\"q-title\"><a>no href</a><a href=\"https://h.example/y\">y</a></h3></li>"
            "<li><h3 class=\"other\"><a href=\"/z\">z</a></h3></li></ul>"
            "<!-- <h3 class=\"q-title\"><a href=\"/old\">old</a></h3> -->"
            "<script>document.write('<h3 class=\"q-title\"><a href=\"/js\">js</a></h3>')</script>")
    _, links = extract_page(html, (), "h3.q-title a", "https://h.example/list/?p=2")
    assert links == ["https://h.example/forum/x?a=1&b=2", "https://h.example/y"]


def _brute_force_links(page_id, url, html):
    html = re.sub(r"<!--.*?-->", "", html, flags=re.S)
    html = re.sub(r"<script.*?</script>", "", html, flags=re.S)
    out = []
    for block in re.findall(r"<h3 class=\"[^\"]*\bq-title\b[^\"]*\">(.*?)</h3>", html, flags=re.S):
        for href in re.findall(r"<a [^>]*href=\"([^\"]*)\"", block):
            out.append(urljoin(url, href.replace("&amp;", "&")))
    return [(page_id, i + 1, u) for i, u in enumerate(out)]


def test_listing_links_match_brute_force(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/forum_pages.parquet").select("page_id", "url", "html").collect()
    want = sorted(r for p in pages for r in _brute_force_links(p.page_id, p.url, p.html))
    got = sorted(rows_of_spark(jobs.listing_links_extract(spark, sf001)))
    assert got == want and len(got) > 0


def test_page_fields_one_row_per_page_and_field(spark, odd):
    fields = jobs.page_fields_extract(spark, odd)
    n_pages = spark.read.parquet(f"{odd}/forum_pages.parquet").count()
    assert fields.count() == n_pages * len(ops.FIELD_CLASSES)
    assert fields.select("page_id", "field").distinct().count() <= n_pages * len(ops.FIELD_CLASSES)


def test_corpus_from_pages_has_no_missing_pairs(spark, sf001, scratch_dir):
    corpus = jobs.corpus_build_from_pages(spark, sf001, f"{scratch_dir}/corpus")
    rows = corpus.collect()
    assert rows and all(r.question and r.answer for r in rows)
    assert {r.site for r in rows} == {"askdoc", "trovamedico", "clinicaperta"}
    signed = [r for r in rows if r.site == "askdoc"]
    assert all(r.question_date is not None for r in signed)


def test_pages_round_trip_to_corpus_rows(spark):
    # Made-up records rendered in the three page layouts; the corpus must recover their fields.
    signed_answer = ("Risposta del 3 marzo 2021<br>Risposta a cura di:<br>Dott. Ugo Neri<br><br>Beva acqua.<br>"
                     "Riposi.<br>Dott. Ugo Neri<br>Medico Ospedaliero<br>Specialista in Cardiologia<br>Forl&igrave; (FC)")
    askdoc = ("<html><body><main><article><div class=\"q-block\">Domanda<br>Inviata da utente<br>Categoria cuore<br>"
              "Lettori 3<br>Condividi<br>Ho  mal di testa.<div class=\"q-date\">1 marzo 2021</div>"
              f"<div class=\"q-answer\"><div><p>{signed_answer}</div></div></div></article></main></body></html>")
    trovamedico = ("<html><body><div class=\"question\"><p>\n  Dormo   poco.\t</div>"
                   "<div class=\"answer-item\"><span class=\"doctor-name\">Dott.ssa Ada Bruni</span>"
                   "<span class=\"doctor-spec\">Psicologo</span><div class=\"answer-text\"><p>Faccia sport. "
                   "<b>Cordiali saluti</div></div>"
                   "<div class=\"answer-item\"><span class=\"doctor-name\">Dott. Altro</span>"
                   "<span class=\"doctor-spec\">Altro</span><span class=\"doctor-city\">Roma (RM)</span>"
                   "<div class=\"answer-text\">Altro testo</div></div></body></html>")
    clinicaperta = ("<html><body><div class=\"q-text\">25.01.2019 08:50 Ho la tosse.</div><div class=\"reply\">"
                    "<a class=\"doc-name\" href=\"/m/1\">Dr. Leo Verdi</a><span class=\"doc-spec\">Pneumologo</span>"
                    "<div class=\"reply-body\">Beva tisane. Saluti</div></div></body></html>")
    listing = "<html><body><ul><li><h3 class=\"q-title\"><a href=\"/x\">x</a></h3></li></ul></body></html>"
    pages = spark.createDataFrame(
        [(1, "https://www.askdoc.example/esperti/cuore/1-q", "askdoc", askdoc),
         (2, "https://www.trovamedico.example/domande/sonno/2-q", "trovamedico", trovamedico),
         (3, "https://www.clinicaperta.example/forum/naso/3-q", "clinicaperta", clinicaperta),
         (4, "https://www.askdoc.example/esperti/cuore/?pagina=2", "askdoc", listing)],
        "page_id bigint, url string, site string, html string").withColumn("fetched_at", F.current_timestamp())
    rows = {r.site: r.asDict() for r in ops.corpus_from_pages(pages).collect()}
    assert set(rows) == {"askdoc", "trovamedico", "clinicaperta"}
    a = rows["askdoc"]
    assert (a["question"], a["question_date"].isoformat(), a["answer_date"].isoformat()) == \
        ("Ho mal di testa.", "2021-03-01", "2021-03-03")
    assert (a["doctor"], a["job"], a["specialization"], a["location"], a["answer"]) == \
        ("Ugo Neri", "Medico Ospedaliero", "Cardiologia", "forlì", "Beva acqua. Riposi.")
    t = rows["trovamedico"]
    assert (t["question"], t["answer"], t["doctor"], t["specialization"], t["location"]) == \
        ("Dormo poco.", "Faccia sport.", "Ada Bruni", "Psicologo", None)
    c = rows["clinicaperta"]
    assert (c["question"], c["question_date"].isoformat(), c["answer"], c["doctor"], c["specialization"]) == \
        ("Ho la tosse.", "2019-01-25", "Beva tisane.", "Leo Verdi", "Pneumologo")


def _largest_part(spark, monkeypatch, method, run, batch):
    """Rows that a task of ``run`` gives for ``batch``, in all and at most at once."""
    frame, tasks = type(spark.range(0)), []
    plain = getattr(frame, method)
    monkeypatch.setattr(frame, method, lambda self, task, schema: tasks.append(task) or plain(self, task, schema))
    run()
    sizes = [len(part) if method == "mapInPandas" else part.num_rows for part in tasks[0](iter([batch]))]
    return sum(sizes), max(sizes)


_PAGE = {"url": "https://x.example/q", "site": "askdoc", "fetched_at": None, "html": '<p class="q-block">Domanda</p>'}  # made up


def test_layouts_are_learnt_from_a_few_pages_at_a_time(spark, monkeypatch):
    pages, records = spark.createDataFrame([], ARCHIVED_PAGES), spark.createDataFrame([], SCRAPED_ANSWERS)
    batch = pa.RecordBatch.from_pylist([_PAGE] * 1200)
    assert _largest_part(spark, monkeypatch, "mapInArrow", lambda: ops.learn_layouts(pages, records), batch) == (1200, ops.PARSED_PAGES)


def test_fields_are_extracted_from_a_few_pages_at_a_time(spark, monkeypatch):
    pages, batch = spark.createDataFrame([], ARCHIVED_PAGES), pd.DataFrame([_PAGE] * 1200)
    assert _largest_part(spark, monkeypatch, "mapInPandas", lambda: ops.pages_to_scrapes(pages), batch) == (1200, ops.PARSED_PAGES)
