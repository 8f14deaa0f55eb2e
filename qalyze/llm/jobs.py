"""Runnable jobs over whole tables: each reads ``<tables_dir>/<table>.parquet`` and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalyze.llm import (archive, bpe, centroids, language_model, main_text, near_duplicates, neighbours, packing, phrases,
                        quality, repeats, toxicity)
from qalyze.session import checkpoint_root


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def page_archive(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Archive every web page and describe the records read back from the archive.

    The archive goes to ``path``, or to a new folder below the session's checkpoint folder.
    """
    path = path or f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    archive.write_archive(_read(spark, tables_dir, "pages"), path)
    return archive.describe_records(archive.read_archive(spark, path))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and keep those that pass the rules and come from an accepted source."""
    return quality.judge_documents(_read(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every document byte-level, decode the ids again, and return digests of both.

    ``vocabulary_path`` is a rank file; the default lies in the folder ``TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode_documents(bpe.encode_documents(_read(spark, tables_dir, "documents"), path), path)
    return decoded.select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack every document into sequences of 2,048 tokens and return where each piece lies.

    ``tokenizer_path`` defaults to a file in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_read(spark, tables_dir, "documents"), path, with_ids=False)
    return pieces.withColumnRenamed("id", "doc_id")


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ChainModel:
    """The chain of the two judged categories: low quality first, then toxic."""
    labels = _read(spark, tables_dir, "labels").select(
        "doc_id", (F.col("quality") == 0).alias("low_quality"), (F.col("toxic") == 1).alias("toxic"))
    return toxicity.fit_chain(docs, labels, ["low_quality", "toxic"])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a classifier chain; ``toxic`` marks those to reject."""
    docs = _read(spark, tables_dir, "documents")
    scored = toxicity.score_documents(docs, toxicity_model(spark, docs, tables_dir))
    return scored.withColumnRenamed("id", "doc_id").withColumn("toxic", F.col("p_toxic") >= 0.5)


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return neighbours.search(_read(spark, tables_dir, "embeddings"), "id % 20 = 0", k=20)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents and mark the one of each group that stays."""
    return near_duplicates.find_near_duplicates(_read(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words and more from every place but their first, and return digests of what stays."""
    found = repeats.remove_repeats(_read(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model that has not seen a tenth of them, chosen by a hash of their id."""
    scored = language_model.score_documents(_read(spark, tables_dir, "documents"), "crc32(cast(id AS string)) % 10 = 0")
    return scored.withColumnRenamed("id", "doc_id")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all vectors of 64 elements exactly, and describe each final centroid by a digest."""
    found = centroids.cluster_vectors(_read(spark, tables_dir, "embeddings"))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(components, 256).alias("centroid_sha256"))


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return phrases.top_phrases(phrases.mine_phrases(_read(spark, tables_dir, "documents"))).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without menus, notices, adverts and comments."""
    return main_text.extract_main_text(_read(spark, tables_dir, "pages")).select(
        "*", F.char_length("text").cast("long").alias("n_chars"))
