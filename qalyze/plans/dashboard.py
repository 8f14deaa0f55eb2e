"""The analytics dashboard's refresh job: compute and write every report table it shows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from qalyze.operators import corpus as ops
from qalyze.operators import geo
from qalyze.plans import corpus as reports
from qalyze.session import table_path
from qalyze.sources.files import overwrite_parquet
from qalyze.sources.tables import read_table

REPORTS = ("qa_by_platform", "qa_by_location", "top_city_points", "qa_by_specialization", "qa_by_month",
           "doctor_directory")


def report_frames(qa: DataFrame, gazetteer: DataFrame) -> dict[str, DataFrame]:
    """The six dashboard reports with default parameters."""
    return {
        "qa_by_platform": ops.qa_by_platform(qa),
        "qa_by_location": ops.qa_by_location(qa),
        "top_city_points": geo.top_city_points(qa, gazetteer),
        "qa_by_specialization": ops.qa_by_specialization(qa),
        "qa_by_month": ops.qa_by_month(qa),
        "doctor_directory": ops.doctor_directory(qa),
    }


def refresh_reports(qa: DataFrame, gazetteer: DataFrame, root: str, parallel_jobs: int = len(REPORTS)) -> DataFrame:
    """Overwrite ``<root>/<report>`` for every report and list (report, row_count) as read back.

    The reports are independent Spark jobs, submitted from ``parallel_jobs`` threads so the
    scheduler can run them side by side.
    """
    spark = qa.sparkSession

    def write_and_count(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, frame = item
        return name, overwrite_parquet(frame, f"{root}/{name}").count()

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        counts = list(pool.map(write_and_count, report_frames(qa, gazetteer).items()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def dashboard_reports_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the dashboard's report tables from ``qa_records`` and ``city_gazetteer``."""
    return refresh_reports(read_table(spark, tables_dir, "qa_records"),
                           read_table(spark, tables_dir, "city_gazetteer"),
                           root or table_path(spark, "dashboard", tables_dir))


# ---- reference SQL (DuckDB) -----------------------------------------------------------------------

def _report_count_sql() -> str:
    parts = [f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS row_count "
             f"FROM ({getattr(reports, name.upper() + '_SQL')})" for name in REPORTS]
    return " UNION ALL ".join(parts)


DASHBOARD_REPORTS_REFRESH_SQL = _report_count_sql()
