"""CSV and Parquet sources and sinks: round trips, missing-value tokens, schema listing.

The text rows below are made up for the tests.
"""

from __future__ import annotations

from qalyze.sources.files import csv_scan, csv_sink, describe_table, overwrite_parquet
from qalyze.sources.tables import SCHEMAS, preview_table, read_table
from tests.oracle import rows_of_spark

SCHEMA = "id int, text string, score double"


def test_multiline_quoted_text_survives_a_csv_round_trip(spark, scratch_dir):
    rows = [(1, 'Riga uno\nriga "due"\n', 1.5), (2, "  spazi  ", None), (3, "", float("nan")), (4, None, 2.0),
            (5, "virgola, e punto;", -1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    csv_sink(df, f"{scratch_dir}/csv")
    back = csv_scan(spark, f"{scratch_dir}/csv", schema=df.schema, missing_tokens=())
    assert rows_of_spark(back) == rows_of_spark(df)


def test_lines_can_be_read_apart(spark, scratch_dir):
    df = spark.createDataFrame([(1, "", 1.5), (2, None, None), (3, 'un "testo", breve', 2.0)], SCHEMA)
    csv_sink(df, f"{scratch_dir}/csv")
    back = csv_scan(spark, f"{scratch_dir}/csv", schema=df.schema, missing_tokens=(), multi_line=False)
    assert rows_of_spark(back) == rows_of_spark(df)


def test_missing_tokens_become_null(spark, scratch_dir):
    df = spark.createDataFrame([(1, "N/A", 1.0), (2, "NA", 2.0), (3, "valore", 3.0)], SCHEMA)
    csv_sink(df, f"{scratch_dir}/csv")
    back = {r.id: r.text for r in csv_scan(spark, f"{scratch_dir}/csv", schema=df.schema).collect()}
    assert back == {1: None, 2: None, 3: "valore"}


def test_overwrite_replaces_and_describe_lists_columns(spark, odd, scratch_dir):
    games = read_table(spark, odd, "game_sales")
    target = f"{scratch_dir}/games"
    overwrite_parquet(games, target)
    again = overwrite_parquet(games, target)
    assert again.count() == games.count()
    described = [(r.position, r.column_name, r.data_type) for r in describe_table(again).collect()]
    assert described[0] == (1, "rank", "bigint") and len(described) == len(SCHEMAS["game_sales"].fields)
    assert preview_table(spark, odd, "game_sales", 5).count() == 5
