"""Session helpers: spreading few-partition inputs, the replace guard, storage locations."""

from __future__ import annotations

import os

import pytest

from qalyze.session import assert_replaceable, checkpoint_root, source_tag, spread, stage, staged, table_path


def test_spread_only_reshuffles_inputs_with_few_partitions(spark):
    few = spark.range(100).coalesce(1)
    assert spread(few, 4).rdd.getNumPartitions() == 4
    many = spark.range(100).repartition(6)
    assert spread(many, 4) is many


def test_replace_guard_accepts_tables_and_refuses_other_folders(spark, scratch_dir):
    assert_replaceable(spark, f"{scratch_dir}/absent")
    os.makedirs(f"{scratch_dir}/empty")
    assert_replaceable(spark, f"{scratch_dir}/empty")
    rows = spark.range(3)
    rows.withColumn("b", rows.id % 2).write.partitionBy("b").parquet(f"{scratch_dir}/parts")
    assert_replaceable(spark, f"{scratch_dir}/parts")
    os.makedirs(f"{scratch_dir}/parts_only/b=0")
    assert_replaceable(spark, f"{scratch_dir}/parts_only")
    with open(f"{scratch_dir}/file.txt", "w") as fh:
        fh.write("made up for the test")
    with pytest.raises(ValueError):
        assert_replaceable(spark, f"{scratch_dir}/file.txt")
    os.makedirs(f"{scratch_dir}/mixed/b=0")
    with open(f"{scratch_dir}/mixed/readme.md", "w") as fh:
        fh.write("made up for the test")
    with pytest.raises(ValueError):
        assert_replaceable(spark, f"{scratch_dir}/mixed")


def test_locations_follow_the_session(spark):
    assert checkpoint_root(spark).rstrip("/").endswith("checkpoints")
    assert table_path(spark, "t", "/data/a") != table_path(spark, "t", "/data/b")
    assert source_tag("/data/a") == source_tag("/data/a/")
    staged = stage(spark.range(5), "probe")
    assert staged.count() == 5 and checkpoint_root(spark) in staged.inputFiles()[0]


def test_rows_staged_for_a_block_go_unless_it_fails(spark):
    with staged(spark.range(5), "block") as rows:
        kept = rows.inputFiles()[0].removeprefix("file://")
        assert rows.count() == 5 and os.path.exists(kept)
    assert not os.path.exists(os.path.dirname(kept))
    with pytest.raises(RuntimeError), staged(spark.range(5), "block") as rows:
        kept = rows.inputFiles()[0].removeprefix("file://")
        raise RuntimeError
    assert os.path.exists(kept)


def test_command_line_finds_jobs_by_name():
    from qalyze.__main__ import find_job
    from qalyze.plans import catalog
    from qalyze.streaming import ingest
    assert find_job("games_top_hits") is catalog.games_top_hits
    assert find_job("scraped_answers_stream_ingest") is ingest.scraped_answers_stream_ingest
    assert find_job("no_such_job") is None
    assert find_job("read_table") is None
