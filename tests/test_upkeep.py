"""Results kept current: reports from deliveries, live counts, learned page layouts and the rebuilt corpus."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from qalyze.functions.html import class_texts
from qalyze.operators import pages as page_ops
from qalyze.operators import report_updates
from qalyze.plans import corpus, pages
from qalyze.sources.tables import SCRAPED_ANSWERS, read_table
from qalyze.streaming import ingest, monitor
from tests.oracle import rows_of_spark, rows_of_sql

TABLES = pytest.mark.parametrize("which", ["sf001", "odd"])


@TABLES
def test_reports_do_not_depend_on_deliveries(spark, request, which, scratch_dir):
    tables_dir = request.getfixturevalue(which)
    rows = read_table(spark, tables_dir, "qa_records")
    part = F.crc32(F.coalesce("answer", F.lit("")).cast("binary")) % 3
    for number in (1, 0, 1, 2, 0):
        report_updates.apply_delivery(rows.where(part == number), f"d{number}", f"{scratch_dir}/reports")
    expected = set()
    for name, sql in {"qa_by_platform": corpus.QA_BY_PLATFORM_SQL, "qa_by_location": corpus.QA_BY_LOCATION_SQL,
                      "qa_doctors_by_location": corpus.QA_DOCTORS_BY_LOCATION_SQL}.items():
        expected |= {(name, group, value) for group, value in rows_of_sql(tables_dir, sql)}
    expected |= {("qa_by_specialization", r.raw_label, r.answers) for r in corpus.qa_by_specialization(spark, tables_dir).collect()}
    expected |= {("qa_by_month", f"{r.year}-{r.month}", r.questions) for r in corpus.qa_by_month(spark, tables_dir).collect()}
    saved = spark.read.parquet(f"{scratch_dir}/reports").select("report", "name", "value").collect()
    assert len(saved) == len(expected) and {tuple(r) for r in saved} == expected


def test_delivery_names_stay_in_their_folder(spark, sf0001, scratch_dir):
    with pytest.raises(ValueError):
        report_updates.apply_delivery(read_table(spark, sf0001, "qa_records"), "../other", f"{scratch_dir}/reports")


def expected_counts(spark, records):
    """Counts by plain loops over the structured rows."""
    seen, counts = set(), defaultdict(lambda: [0, 0])
    for r in page_ops.scrape_ops.structure_all_sites(records).collect():
        if (r.url, r.fetched_at) not in seen:
            seen.add((r.url, r.fetched_at))
            group = counts[r.site, r.fetched_at.replace(minute=0, second=0, microsecond=0)]
            group[0] += 1
            group[1] += not (r.question and r.answer)
    return {(*key, *value) for key, value in counts.items()}


def test_monitor_corrects_hours_and_resumes(spark, sf0001, scratch_dir):
    records = read_table(spark, sf0001, "scraped_answers")
    arrivals, out, progress = (f"{scratch_dir}/{name}" for name in ("arrivals", "counts", "progress"))
    part = F.crc32(F.col("url").cast("binary")) % 3

    def run():
        stream = ingest.scraped_records_stream(spark, arrivals, max_files_per_trigger=1)
        monitor.start_monitor(stream, out, progress).awaitTermination()
        return {tuple(r) for r in monitor.published_counts(spark, out).collect()}

    late = records.where(part == 2)
    records.where(part == 0).coalesce(1).write.parquet(f"{arrivals}/a=1")
    records.where(part == 1).unionByName(late.limit(3)).coalesce(1).write.parquet(f"{arrivals}/a=2")
    first = run()
    late.coalesce(1).write.parquet(f"{arrivals}/a=3")  # late rows, some of them copies
    assert run() != first
    assert run() == expected_counts(spark, records)


def squeezed(text):
    return " ".join((text or "").split())


def test_layouts_match_plain_comparison(spark, sf0001):
    records = {(r.url, r.fetched_at): r for r in read_table(spark, sf0001, "scraped_answers").collect()}
    held, present = Counter(), Counter()
    for page in read_table(spark, sf0001, "archived_pages").collect():
        record = records.get((page.url, page.fetched_at))
        if record is None:
            continue
        texts = class_texts(page.html)
        for field in page_ops.RAW_COLUMNS:
            value = squeezed(record[field])
            present[page.site, field] += value != ""
            held.update((page.site, field, c) for c, t in texts.items() if value and squeezed(t) == value)
    got = pages.page_layouts_learn(spark, sf0001).collect()
    assert {(r.site, r.field, r.class_name): (r.pages, r.records) for r in got} == {
        key: (n, present[key[:2]]) for key, n in held.items()}
    for site, field in {(r.site, r.field) for r in got}:
        ranked = sorted((r["rank"], -r.pages, r.class_name) for r in got if (r.site, r.field) == (site, field))
        assert [r[0] for r in ranked] == list(range(1, len(ranked) + 1)) and ranked == sorted(ranked, key=lambda r: r[1:])


def test_rebuilt_corpus_recovers_renamed_elements(spark, sf001, scratch_dir):
    archived = read_table(spark, sf001, "archived_pages")
    rebuilt = pages.archive_corpus_rebuild(spark, sf001, f"{scratch_dir}/corpus")
    usual = page_ops.corpus_from_pages(archived)
    assert set(rows_of_spark(usual.select("url", "fetched_at"))) < set(rows_of_spark(rebuilt.select("url", "fetched_at")))
    renamed = archived.where("html LIKE '%-v2%'").select("url", "fetched_at")
    key = ["url", "fetched_at"]
    assert rows_of_spark(rebuilt.join(renamed, key, "left_anti")) == rows_of_spark(
        usual.select(rebuilt.columns).join(renamed, key, "left_anti"))


def test_first_answer_counts_for_renamed_elements_too(spark):
    html = ('<div class="question">q</div><div class="answer-item"><p class="text-v2">first</p></div>'
            '<div class="answer-item"><p class="answer-text">second</p><p class="other">x</p></div>')
    page = spark.createDataFrame([("u", "trovamedico", None, html)], "url string, site string, fetched_at timestamp, html string")
    found = page_ops.pages_to_scrapes(page, {("trovamedico", "answer_raw"): ["answer-text", "other", "text-v2"]}).first()
    assert (found.question_raw, found.answer_raw, found.doctor_raw) == ("q", "first", None)
    assert list(found.asDict()) == ["url", "site", "fetched_at", *page_ops.RAW_COLUMNS]
    assert set(page_ops.RAW_COLUMNS) < set(SCRAPED_ANSWERS.fieldNames())
