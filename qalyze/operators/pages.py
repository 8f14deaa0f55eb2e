"""Extraction from fetched HTML pages, one parse per page inside Arrow-batched Python tasks.

Spark has no tolerant HTML parser (``xpath`` needs well-formed XML), so the parse runs in
``mapInPandas``: pages stream through each task in Arrow batches, nothing is shuffled, and
everything after the parse (exploding fields, structuring, cleaning) is built-in expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from qalyze.functions.html import class_texts, extract_page
from qalyze.functions.text import collapse_ws
from qalyze.operators import scrapes as scrape_ops
from qalyze.session import spread, stage

LINK_SELECTOR = "h3.q-title a"
FIELD_CLASSES = ("q-block", "q-date", "q-answer", "question", "doctor-name", "doctor-spec", "doctor-city",
                 "answer-text", "q-text", "doc-name", "doc-spec", "reply-body")

# Class paths of each site layout's fields (the first answer only, where a page lists several).
SITE_FIELDS = {
    "askdoc": {"question_block": ("q-block",), "date": ("q-date",), "answer": ("q-answer",)},
    "trovamedico": {"question": ("question",), "doctor": ("answer-item", "doctor-name"),
                    "specialization": ("answer-item", "doctor-spec"), "location": ("answer-item", "doctor-city"),
                    "answer": ("answer-item", "answer-text")},
    "clinicaperta": {"question": ("q-text",), "doctor": ("doc-name",), "specialization": ("doc-spec",),
                     "answer": ("reply-body",)},
}

# The field that gives each column of a site's scraped records. Dates of clinicaperta stand in its questions.
SITE_RECORDS = {
    "askdoc": {"question_raw": "question_block", "date_raw": "date", "answer_raw": "answer"},
    "trovamedico": {"question_raw": "question", "answer_raw": "answer", "doctor_raw": "doctor",
                    "specialization_raw": "specialization", "location_raw": "location"},
    "clinicaperta": {"question_raw": "question", "answer_raw": "answer", "doctor_raw": "doctor",
                     "specialization_raw": "specialization"},
}
RAW_COLUMNS = ("question_raw", "date_raw", "answer_raw", "doctor_raw", "specialization_raw", "location_raw")


#: Pages that a task parses before it passes their texts on.
PARSED_PAGES = 500


def extract_links(pages: DataFrame, selector: str = LINK_SELECTOR) -> DataFrame:
    """One row per anchor matching ``selector`` (with an href): page_id, position from 1, absolute url."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, positions, urls = [], [], []
            for page_id, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
                _, links = extract_page(html, (), selector, url)
                for i, link in enumerate(links, start=1):
                    ids.append(page_id)
                    positions.append(i)
                    urls.append(link)
            yield pd.DataFrame({"page_id": pd.Series(ids, dtype="int64"),
                                "position": pd.Series(positions, dtype="int32"),
                                "link_url": pd.Series(urls, dtype="object")})

    return spread(pages.select("page_id", "url", "html")).mapInPandas(
        parse, "page_id bigint, position int, link_url string")


def extract_fields(pages: DataFrame, fields: dict[str, tuple[str, ...]], keep: Sequence[str] = ("page_id",)
                   ) -> DataFrame:
    """Per page: the ``keep`` columns plus one string column per named field (NULL when absent)."""
    names = list(fields)
    paths = [fields[n] for n in names]
    keep = list(keep)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[i:i + PARSED_PAGES] for b in batches for i in range(0, len(b), PARSED_PAGES)):
            rows = [extract_page(html, paths)[0] for html in batch["html"]]
            out = batch[keep].reset_index(drop=True)
            for j, name in enumerate(names):
                out[name] = pd.Series([r[j] for r in rows], dtype="object")
            yield out

    schema = StructType(pages.select(*keep).schema.fields + [StructField(n, StringType()) for n in names])
    return spread(pages.select(*keep, "html")).mapInPandas(parse, schema)


def page_fields(pages: DataFrame, classes: Sequence[str] = FIELD_CLASSES) -> DataFrame:
    """One row per page and field class: the visible text of the first element with that class."""
    names = [f"f{i}" for i in range(len(classes))]
    wide = extract_fields(pages, {n: (c,) for n, c in zip(names, classes)})
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(n).alias("value")) for n, c in zip(names, classes)])
    return wide.select("page_id", F.inline(pairs))


STAMP_PREFIX = r"^\s*(\d{1,2}\.\d{1,2}\.\d{4}(?: \d{1,2}:\d{1,2})?)"


def pages_to_scrapes(pages: DataFrame, layouts: Mapping[tuple[str, str], Sequence[str]] | None = None) -> DataFrame:
    """Question pages of the three layouts as raw scraped records (the scrapers' record shape).

    One parse per page extracts the fields of every layout; each record column then takes its
    value from the page's own layout, so the page table is read once. ``layouts`` names other classes
    to try, in order, for a site and record column if a page lacks the usual element.
    """
    paths, columns = {}, {}
    for site, record in SITE_RECORDS.items():
        for raw, name in record.items():
            *outer, usual = SITE_FIELDS[site][name]
            others = [c for c in (layouts or {}).get((site, raw), ()) if c != usual]
            names = [f"{site}__{name}__{i}" for i in range(1 + len(others))]
            paths.update({n: (*outer, c) for n, c in zip(names, [usual, *others])})
            columns[site, raw] = F.coalesce(*names)
    stamp = F.regexp_extract(columns["clinicaperta", "question_raw"], STAMP_PREFIX, 1)
    columns["clinicaperta", "date_raw"] = F.when(stamp != "", stamp)
    wide = extract_fields(pages.filter(F.col("site").isin(list(SITE_FIELDS))), paths, keep=("url", "site", "fetched_at"))
    return wide.select("url", "site", "fetched_at", *[
        F.coalesce(*[F.when(F.col("site") == site, value) for (site, raw), value in columns.items() if raw == column]
                   ).alias(column) for column in RAW_COLUMNS])


def learn_layouts(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Which element classes hold which scraped field: (site, field, class_name, rank, pages, records).

    ``pages`` and scraped ``records`` of the same url and time are compared. A class holds a field on a page if the text of
    its first element equals the record's value, apart from white space. All classes of all pages are tried. ``pages``
    counts where the class holds the field, ``records`` where there was a value to find.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.list_(pa.struct([("class_name", pa.string()), ("value", pa.string())]))
        for batch in (b.slice(i, PARSED_PAGES) for b in batches for i in range(0, b.num_rows, PARSED_PAGES)):
            found = [[{"class_name": c, "value": t} for c, t in class_texts(html.as_py()).items()] for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["url"], batch["site"], batch["fetched_at"], pa.array(found, texts)],
                                             names=["url", "site", "fetched_at", "texts"])

    parsed = spread(pages.select("url", "site", "fetched_at", "html")).mapInArrow(
        parse, "url string, site string, fetched_at timestamp, texts array<struct<class_name: string, value: string>>")
    values = F.array(*[F.struct(F.lit(c).alias("field"), collapse_ws(F.col(c)).alias("value")) for c in RAW_COLUMNS])
    values = F.filter(values, lambda v: v["value"] != "")
    known = records.dropDuplicates(["url", "fetched_at"]).select("url", "fetched_at", values.alias("values"))
    matched = stage(parsed.join(known, ["url", "fetched_at"]).select("site", "values", "texts"), "page-texts")
    records_with = matched.select("site", F.explode("values.field").alias("field")).groupBy("site", "field").agg(
        F.count(F.lit(1)).alias("records"))
    holds = matched.select("site", "values", F.inline("texts")).select(
        "site", "class_name", collapse_ws(F.col("value")).alias("text"), F.explode("values").alias("v"))
    pages_with = holds.where(F.col("v.value") == F.col("text")).groupBy("site", F.col("v.field").alias("field"), "class_name").agg(
        F.count(F.lit(1)).alias("pages"))
    best = Window.partitionBy("site", "field").orderBy(F.desc("pages"), "class_name")
    return pages_with.join(records_with, ["site", "field"]).select(
        "site", "field", "class_name", F.row_number().over(best).alias("rank"), "pages", "records")


def corpus_from_pages(pages: DataFrame, layouts: Mapping[tuple[str, str], Sequence[str]] | None = None) -> DataFrame:
    """Cleaned corpus rows built from fetched question pages (listing pages yield nothing)."""
    structured = scrape_ops.structure_all_sites(pages_to_scrapes(pages, layouts), keep=("site",))
    return scrape_ops.finish_corpus(structured)
