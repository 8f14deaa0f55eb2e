"""Jobs over the served corpus ``qa_records`` (and the gazetteer for coordinates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalyze.operators import corpus as ops
from qalyze.operators import geo, identities
from qalyze.operators.quality import dedup_exact, missing_text_check
from qalyze.plans.sql_common import DUCK_WS, duck_collapse, duck_strip
from qalyze.session import table_path
from qalyze.sources.files import overwrite_parquet
from qalyze.sources.tables import QA_RECORDS, read_table


def _qa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "qa_records")


def doctor_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One identity for all spellings of each doctor's name."""
    return identities.doctor_identities(_qa(spark, tables_dir))


def doctors_near_city(spark: SparkSession, tables_dir: str, km: float = 50.0) -> DataFrame:
    """The doctors within reach of every known city, with their distance."""
    return geo.doctors_near_cities(_qa(spark, tables_dir), read_table(spark, tables_dir, "city_gazetteer"), km)


def qa_by_platform(spark: SparkSession, tables_dir: str, **rules) -> DataFrame:
    """Corpus answers per source site, classified from each answer's url; ``rules`` go to the operator."""
    return ops.qa_by_platform(_qa(spark, tables_dir), **rules)


def qa_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus answers (rows, not doctors) per doctor location."""
    return ops.qa_by_location(_qa(spark, tables_dir))


def qa_doctors_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct doctors per doctor location."""
    return ops.qa_doctors_by_location(_qa(spark, tables_dir))


def qa_by_specialization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus answers per specialization item; labels cleaned after counting."""
    return ops.qa_by_specialization(_qa(spark, tables_dir))


def doctor_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per specialization item, the sorted set of (doctor, location) offering it."""
    return ops.doctor_directory(_qa(spark, tables_dir))


def specialization_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned specialization labels a user can pick to browse doctors."""
    return ops.specialization_options(_qa(spark, tables_dir))


def doctors_for_specialization(spark: SparkSession, tables_dir: str, label: str = "Cardiologia") -> DataFrame:
    """Distinct (doctor, location) offering one cleaned specialization label."""
    return ops.doctors_for_specialization(_qa(spark, tables_dir), label)


def distinct_specializations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct specialization strings as stored (unsplit, uncleaned)."""
    return ops.distinct_specializations(_qa(spark, tables_dir))


def qa_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated questions per calendar year and month."""
    return ops.qa_by_month(_qa(spark, tables_dir))


def qa_months_of_year(spark: SparkSession, tables_dir: str, year: int = 2022) -> DataFrame:
    """Dated questions per month within one year (a date range the scan can use)."""
    return ops.qa_months_of_year(_qa(spark, tables_dir), year)


def qa_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest question date among answers carrying both dates."""
    return ops.qa_date_range(_qa(spark, tables_dir))


def doctor_search_by_specialization(spark: SparkSession, tables_dir: str, pattern: str = "psicolog") -> DataFrame:
    """Doctors and locations whose specialization matches a pattern, ignoring case."""
    return ops.doctor_search_by_specialization(_qa(spark, tables_dir), pattern)


def duplicate_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions posted on several pages, ignoring case and spacing."""
    return ops.duplicate_questions(_qa(spark, tables_dir))


def answer_latency_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers, mean and maximum days from question to answer, per question month."""
    return ops.answer_latency_by_month(_qa(spark, tables_dir))


def doctor_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per doctor: answers, specializations, places, active period and sites."""
    return ops.doctor_activity_profile(_qa(spark, tables_dir))


def specialization_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers per cleaned specialization label and location."""
    return ops.specialization_city_counts(_qa(spark, tables_dir))


def specialization_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers per cleaned specialization label and question year, to see which specialties grow."""
    return ops.specialization_trend_by_year(_qa(spark, tables_dir))


def platform_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated questions per source site and month."""
    return ops.platform_month_counts(_qa(spark, tables_dir))


def approx_doctors_by_specialization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct doctors per cleaned specialization label (HyperLogLog++)."""
    return ops.approx_doctors_by_specialization(_qa(spark, tables_dir))


def qa_missing_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus validation: rows, missing questions, missing answers and rows kept."""
    return missing_text_check(_qa(spark, tables_dir))


def qa_dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus without exact repeated rows."""
    return dedup_exact(_qa(spark, tables_dir))


def top_city_points(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k busiest locations with coordinates and a label: the table behind the map."""
    return geo.top_city_points(_qa(spark, tables_dir), read_table(spark, tables_dir, "city_gazetteer"), k)


def city_geocode_enrich(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Coordinates for every distinct normalized location, written as the city lookup table."""
    lookup = geo.geocode_locations(_qa(spark, tables_dir), read_table(spark, tables_dir, "city_gazetteer"))
    return overwrite_parquet(lookup, target or table_path(spark, "city_lookup", tables_dir))


def qa_store_overwrite(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the corpus with its vectors into the served table, replacing earlier contents."""
    served = overwrite_parquet(_qa(spark, tables_dir), target or table_path(spark, "qa_served", tables_dir))
    served = served.select(*QA_RECORDS.fieldNames())
    served.count()
    return served


# ---- reference SQL (DuckDB) -----------------------------------------------------------------------

_PLATFORM = ("CASE WHEN contains(url, 'askdoc') THEN 'AskDoc' WHEN contains(url, 'clinicaperta') THEN 'ClinicAperta' "
             "WHEN contains(url, 'trovamedico') THEN 'TrovaMedico' ELSE 'Altri' END")
_LABEL = duck_strip("translate(raw_label, '.,)', '')")
_ITEMS = "unnest(string_split(specialization, ', ')) AS raw_label"

QA_BY_PLATFORM_SQL = f"SELECT {_PLATFORM} AS platform, count(*) AS answers FROM qa_records GROUP BY 1"
QA_BY_LOCATION_SQL = ("SELECT location, count(*) AS answers FROM qa_records WHERE location IS NOT NULL "
                      "GROUP BY location")
QA_DOCTORS_BY_LOCATION_SQL = ("SELECT location, count(DISTINCT doctor) AS doctors FROM qa_records "
                              "WHERE location IS NOT NULL GROUP BY location")
QA_BY_SPECIALIZATION_SQL = (f"SELECT raw_label, {_LABEL} AS label, count(*) AS answers FROM "
                            f"(SELECT {_ITEMS} FROM qa_records WHERE specialization IS NOT NULL) GROUP BY raw_label")
DOCTOR_DIRECTORY_SQL = (
    f"SELECT raw_label, {_LABEL} AS label, list_transform(list_sort(list(DISTINCT {{'d': doctor, "
    "'has_location': location IS NOT NULL, 'l': location})), lambda x: {'doctor': x.d, 'location': x.l}) "
    "AS doctors FROM (SELECT doctor, location, "
    f"{_ITEMS} FROM qa_records WHERE doctor IS NOT NULL AND specialization IS NOT NULL) GROUP BY raw_label")
SPECIALIZATION_OPTIONS_SQL = (f"SELECT DISTINCT {_LABEL} AS label FROM (SELECT {_ITEMS} FROM qa_records "
                              "WHERE doctor IS NOT NULL AND specialization IS NOT NULL)")
DOCTORS_FOR_SPECIALIZATION_SQL = (
    "SELECT DISTINCT doctor, location FROM qa_records WHERE doctor IS NOT NULL AND specialization IS NOT NULL "
    "AND list_contains(list_transform(string_split(specialization, ', '), lambda x: "
    + duck_strip("translate(x, '.,)', '')") + "), 'Cardiologia')")
DISTINCT_SPECIALIZATIONS_SQL = "SELECT DISTINCT specialization FROM qa_records WHERE specialization IS NOT NULL"
QA_BY_MONTH_SQL = ("SELECT strftime(question_date, '%Y') AS year, strftime(question_date, '%m') AS month, "
                   "count(*) AS questions FROM qa_records WHERE question_date IS NOT NULL GROUP BY 1, 2")
QA_MONTHS_OF_YEAR_SQL = ("SELECT strftime(question_date, '%Y') AS year, strftime(question_date, '%m') AS month, "
                         "count(*) AS questions FROM qa_records WHERE year(question_date) = 2022 GROUP BY 1, 2")
QA_DATE_RANGE_SQL = ("SELECT min(question_date) AS min_question_date, max(question_date) AS max_question_date "
                     "FROM qa_records WHERE question_date IS NOT NULL AND answer_date IS NOT NULL")
DOCTOR_SEARCH_BY_SPECIALIZATION_SQL = (
    "SELECT specialization, doctor, location FROM qa_records WHERE doctor IS NOT NULL AND location IS NOT NULL "
    "AND specialization IS NOT NULL AND regexp_matches(specialization, 'psicolog', 'i')")
DUPLICATE_QUESTIONS_SQL = (
    "SELECT question_norm, count(DISTINCT url) AS n_urls, list_sort(list(DISTINCT url)) AS urls FROM "
    f"(SELECT lower({duck_collapse('question')}) AS question_norm, url FROM qa_records WHERE question IS NOT NULL) "
    "WHERE question_norm <> '' GROUP BY question_norm HAVING count(DISTINCT url) >= 2")
ANSWER_LATENCY_BY_MONTH_SQL = (
    "SELECT strftime(question_date, '%Y-%m') AS month, count(*) AS answers, "
    "avg(answer_date - question_date) AS avg_days, CAST(max(answer_date - question_date) AS INTEGER) AS max_days "
    "FROM qa_records WHERE question_date IS NOT NULL AND answer_date IS NOT NULL GROUP BY 1")
DOCTOR_ACTIVITY_PROFILE_SQL = (
    "SELECT doctor, count(*) AS answers, count(DISTINCT specialization) AS specializations, "
    "count(DISTINCT location) AS locations, min(question_date) AS first_question_date, "
    f"max(question_date) AS last_question_date, list_sort(list(DISTINCT {_PLATFORM})) AS platforms "
    "FROM qa_records WHERE doctor IS NOT NULL GROUP BY doctor")
SPECIALIZATION_CITY_COUNTS_SQL = (
    f"SELECT label, location, count(*) AS answers FROM (SELECT location, {_LABEL} AS label FROM "
    f"(SELECT location, {_ITEMS} FROM qa_records WHERE specialization IS NOT NULL AND location IS NOT NULL)) "
    "WHERE label <> '' GROUP BY label, location")
SPECIALIZATION_TREND_BY_YEAR_SQL = (
    f"SELECT label, year, count(*) AS answers FROM (SELECT year, {_LABEL} AS label FROM "
    f"(SELECT strftime(question_date, '%Y') AS year, {_ITEMS} FROM qa_records "
    "WHERE specialization IS NOT NULL AND question_date IS NOT NULL)) WHERE label <> '' GROUP BY label, year")
PLATFORM_MONTH_COUNTS_SQL = (f"SELECT {_PLATFORM} AS platform, strftime(question_date, '%Y-%m') AS month, "
                             "count(*) AS questions FROM qa_records WHERE question_date IS NOT NULL GROUP BY 1, 2")
QA_MISSING_CHECK_SQL = (
    "SELECT count(*) AS rows_total, "
    f"count_if(question IS NULL OR {duck_strip('question')} = '') AS missing_question, "
    f"count_if(answer IS NULL OR {duck_strip('answer')} = '') AS missing_answer, "
    f"count_if(NOT (question IS NULL OR {duck_strip('question')} = '') "
    f"AND NOT (answer IS NULL OR {duck_strip('answer')} = '')) AS rows_kept FROM qa_records")
QA_DEDUP_EXACT_SQL = "SELECT DISTINCT * FROM qa_records"
QA_STORE_OVERWRITE_SQL = "SELECT * FROM qa_records"
_DUCK_CITY = "lower(" + duck_strip(f"regexp_replace(city, '{DUCK_WS}*\\([^)]*\\)', '', 'g')") + ")"
CITY_GEOCODE_ENRICH_SQL = (
    "WITH c AS (SELECT DISTINCT lower(" + duck_strip(f"regexp_replace(location, '{DUCK_WS}*\\([^)]*\\)', '', 'g')")
    + ") AS city FROM qa_records WHERE location IS NOT NULL), "
    f"g AS (SELECT {_DUCK_CITY} AS city, rank, latitude, longitude FROM city_gazetteer), "
    "b AS (SELECT city, latitude, longitude FROM g QUALIFY row_number() OVER (PARTITION BY city "
    "ORDER BY rank, latitude, longitude) = 1) "
    "SELECT c.city, b.latitude, b.longitude FROM c LEFT JOIN b ON c.city = b.city")
TOP_CITY_POINTS_SQL = (
    "WITH n AS (SELECT location, count(*) AS answers FROM qa_records WHERE location IS NOT NULL GROUP BY location), "
    "b AS (SELECT city, latitude, longitude FROM city_gazetteer QUALIFY row_number() OVER (PARTITION BY city "
    "ORDER BY rank, latitude, longitude) = 1) "
    "SELECT n.location, n.answers, b.latitude, b.longitude, n.location || ': ' || n.answers || ' medici' AS label "
    "FROM n LEFT JOIN b ON n.location = b.city ORDER BY n.answers DESC, n.location ASC LIMIT 20")


def _duck_city(expr: str) -> str:
    return "lower(" + duck_strip(f"regexp_replace({expr}, '{DUCK_WS}*\\([^)]*\\)', '', 'g')") + ")"


_PLACES = ("SELECT city, arg_min(latitude, (rank, latitude, longitude)) AS lat, arg_min(longitude, (rank, latitude, longitude)) AS lon "
           f"FROM (SELECT {_duck_city('city')} AS city, rank, latitude, longitude FROM city_gazetteer) GROUP BY city")
DOCTORS_NEAR_CITY_SQL = (
    f"WITH p AS ({_PLACES}), d AS (SELECT DISTINCT doctor, {_duck_city('location')} AS location FROM qa_records "
    "WHERE doctor IS NOT NULL AND location IS NOT NULL), pairs AS (SELECT a.city, b.city AS location, 12742 * asin(least(1, sqrt("
    "pow(sin(radians(a.lat - b.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)"
    "))) AS distance_km FROM p a, p b) SELECT city, doctor, location, distance_km FROM pairs JOIN d USING (location) "
    "WHERE distance_km <= 50")

_NAME_FORM = "lower(" + duck_collapse("replace(replace(replace(split_part(doctor, chr(10), 1), 'Dott.ssa ', ''), 'Dott. ', ''), 'Dr. ', '')") + ")"
DOCTOR_IDENTITIES_SQL = (
    f"WITH RECURSIVE n AS (SELECT DISTINCT doctor, {_NAME_FORM} AS form, specialization FROM qa_records WHERE doctor IS NOT NULL), "
    "e AS (SELECT DISTINCT a.form AS x, b.form AS y FROM n a JOIN n b USING (specialization) WHERE levenshtein(a.form, b.form) = 1 "
    "AND a.form <> '' AND b.form <> ''), r AS (SELECT DISTINCT form, form AS other FROM n UNION SELECT r.form, e.y FROM r JOIN e ON r.other = e.x) "
    "SELECT DISTINCT doctor, m.identity FROM n JOIN (SELECT form, min(other) AS identity FROM r GROUP BY form) m USING (form) WHERE form <> ''")
