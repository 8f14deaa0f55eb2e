"""From raw documents to training sequences: reject, deduplicate, cut repeats, pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written and read again as the next
stage's documents. All stages but the last return the columns of ``documents``. Stages treat nulls, empty texts, repeated
rows and empty tables as their operators say; columns beyond those they name are carried along.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalyze.llm import jobs, near_duplicates, packing, quality, repeats, toxicity
from qalyze.session import stage


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids of ``rejected``; documents without an id stay."""
    return docs.join(rejected.select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier chain does not call toxic."""
    return toxicity.remove_documents(docs, jobs.toxicity_model(spark, docs, tables_dir), "toxic")


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from an accepted host."""
    return _without(docs, quality.judge_documents(docs).where("NOT kept"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, at least 80 % alike: that with the smallest id."""
    return _without(docs, near_duplicates.find_near_duplicates(docs, percent=80).where("NOT kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has; untouched texts keep their white space.

    Documents of which nothing is left go.
    """
    cut = repeats.remove_repeats(docs).where("n_removed > 0").select(F.col("id").alias("doc_id"), "kept_text")
    joined = docs.join(cut.dropDuplicates(["doc_id"]), "doc_id", "left")
    text = F.coalesce("kept_text", "text")
    columns = {"text": text, "n_chars": F.when(F.col("kept_text").isNull(), F.col("n_chars")).otherwise(
        F.char_length("kept_text")).cast(docs.schema["n_chars"].dataType)}
    return joined.where("kept_text IS NULL OR kept_text <> ''").select(
        *(columns.get(c, F.col(c)).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", reject_toxic),
    ("quality rules", reject_low_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
