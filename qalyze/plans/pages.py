"""Jobs over fetched forum pages (``forum_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalyze.operators import pages as ops
from qalyze.session import table_path
from qalyze.sources.files import overwrite_parquet
from qalyze.sources.tables import read_table


def listing_links_extract(spark: SparkSession, tables_dir: str, selector: str = ops.LINK_SELECTOR) -> DataFrame:
    """Question links of listing pages, in page order, as absolute URLs."""
    return ops.extract_links(read_table(spark, tables_dir, "forum_pages"), selector)


def page_fields_extract(spark: SparkSession, tables_dir: str, classes=ops.FIELD_CLASSES) -> DataFrame:
    """Visible text of the first element of each configured class, per page."""
    return ops.page_fields(read_table(spark, tables_dir, "forum_pages"), classes)


def corpus_build_from_pages(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Corpus rows extracted from the three page layouts, cleaned and written as a table."""
    corpus = ops.corpus_from_pages(read_table(spark, tables_dir, "forum_pages"))
    return overwrite_parquet(corpus, target or table_path(spark, "corpus_from_pages", tables_dir))


def page_layouts_learn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which page elements hold each scraped field, found by comparing archived pages with their records."""
    return ops.learn_layouts(read_table(spark, tables_dir, "archived_pages"), read_table(spark, tables_dir, "scraped_answers"))


def archive_corpus_rebuild(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the corpus from all archived pages, following layout changes that the scrapers missed.

    If a page lacks the usual element of a field, the elements that held it on other pages are tried, most frequent first.
    """
    layouts: dict[tuple[str, str], list[str]] = {}
    # One row per class that held a field somewhere: a description of page layouts, not of pages.
    for r in page_layouts_learn(spark, tables_dir).orderBy("site", "field", "rank").collect():
        layouts.setdefault((r.site, r.field), []).append(r.class_name)
    corpus = ops.corpus_from_pages(read_table(spark, tables_dir, "archived_pages"), layouts)
    return overwrite_parquet(corpus, target or table_path(spark, "corpus_from_archive", tables_dir))
