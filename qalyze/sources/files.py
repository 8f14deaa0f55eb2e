"""File sources and sinks: headed CSV, full-replacement Parquet tables, schema listing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from qalyze.session import assert_replaceable

# Text values a spreadsheet export uses for "no value"; they become NULL on read.
DEFAULT_MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

# What the reader takes for NULL besides cells with nothing in them. Its own default, the empty text,
# would turn quoted empty cells into NULL as well.
UNUSED_TEXT = "\x00"


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             missing_tokens: Iterable[str] = DEFAULT_MISSING_TOKENS, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV file or folder.

    Quoted fields may span lines (answers and questions are multi-line prose), so the reader runs
    in multi-line mode with ``"`` as escape; one task then reads each file. Without line breaks in
    the values, ``multi_line=False`` lets Spark split large files. Pass ``schema`` in production;
    without one the types are inferred, which costs an extra pass. A cell with nothing in it is
    NULL, a quoted empty cell is an empty string, and string cells equal to one of
    ``missing_tokens`` are read as NULL.
    """
    reader = (spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
              .option("nullValue", UNUSED_TEXT)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    tokens = list(missing_tokens)
    if not tokens:
        return df
    return df.select([
        F.when(F.col(f.name).isin(tokens), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def csv_sink(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace ``path`` with ``df`` as headed CSV (no index column, quotes escaped by doubling,
    white space around values kept).

    With ``partition_by`` every value combination gets its own folder, e.g. one CSV table per
    site and topic, written in a single pass.
    """
    assert_replaceable(df.sparkSession, path)
    writer = (df.write.mode("overwrite").option("header", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def overwrite_parquet(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Fully replace the table at ``path`` with ``df`` and return the table as read back.

    ``mode('overwrite')`` removes the previous contents, so rerunning a job leaves exactly one
    copy of its rows. A target that exists but does not hold a Spark-written table is refused.
    The returned DataFrame reads the written files, not the input plan.
    """
    assert_replaceable(df.sparkSession, path)
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


DESCRIBE_SCHEMA = StructType([
    StructField("position", IntegerType(), False),
    StructField("column_name", StringType(), False),
    StructField("data_type", StringType(), False),
])


def describe_table(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: position from 1, name and Spark SQL type name in lower case."""
    rows = [(i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, DESCRIBE_SCHEMA)
