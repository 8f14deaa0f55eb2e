"""Completeness profiling, cleaning and exact deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from qalyze.functions.text import strip_ws


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns (a NaN is a missing measure, not a value)."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_profile(df: DataFrame, cols: Sequence[str] | None = None, with_non_null: bool = True) -> DataFrame:
    """Per column: ``column_name``, ``null_count`` and (optionally) ``non_null_count``.

    All counts come from one aggregation pass (one partial aggregate per task, one tiny final
    aggregate), then the single wide row is unpivoted into one row per column.
    """
    names = list(cols) if cols is not None else df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(is_missing(df, c)).alias(f"__n{i}") for i, c in enumerate(names)])
    long = wide.select(
        F.col("__rows"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
                           for i, c in enumerate(names)])),
    )
    out = [F.col("column_name"), F.col("null_count").cast("bigint").alias("null_count")]
    if with_non_null:
        out.append((F.col("__rows") - F.col("null_count")).cast("bigint").alias("non_null_count"))
    return long.select(*out)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop every row with a NULL in any column or a NaN in any floating column."""
    return df.na.drop(how="any")


def drop_missing_required(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows whose listed text columns are NULL or the empty string."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    return df.filter(cond)


def missing_text_check(df: DataFrame, question: str = "question", answer: str = "answer") -> DataFrame:
    """One row: total rows, rows missing a question, rows missing an answer, rows keeping both.

    A text is missing when it is NULL or blank after stripping white space.
    """
    q_missing = F.coalesce(strip_ws(F.col(question)) == "", F.lit(True))
    a_missing = F.coalesce(strip_ws(F.col(answer)) == "", F.lit(True))
    return df.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(q_missing).alias("missing_question"),
        F.count_if(a_missing).alias("missing_answer"),
        F.count_if(~q_missing & ~a_missing).alias("rows_kept"),
    )


def dedup_exact(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL and arrays compare element by element."""
    return df.distinct()
