"""File sources and sinks: order CSV files without header, lead JSON, recordings, CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The five order-line fields, named by position whatever a file's header says.
ORDER_FIELDS = ["customer_id", "product_id", "order_date", "quantity", "last_refill_date"]

ORDER_CSV_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ORDER_FIELDS])


def read_order_csv(spark: SparkSession, path: str, header: bool = True, glob: str | None = None) -> DataFrame:
    """Order CSV files read with the fixed five-column schema (names by position).

    ``header`` says whether the first line is a header; with ``False`` every line is data.
    Quantity stays text here and is cast with ``try_cast`` so bad values become NULL.
    """
    reader = spark.read.schema(ORDER_CSV_SCHEMA).option("header", header).option("mode", "PERMISSIVE")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.csv(path)
    return df.selectExpr(
        "customer_id", "product_id", "order_date", "try_cast(quantity AS double) AS quantity", "last_refill_date"
    )


def fixed_order_columns(df: DataFrame) -> DataFrame:
    """Any table whose first five columns are order fields, renamed by position."""
    first = df.columns[: len(ORDER_FIELDS)]
    if len(first) < len(ORDER_FIELDS):
        raise ValueError(f"an order table needs {len(ORDER_FIELDS)} columns, got {len(first)}")
    return df.select(*[df[c].alias(n) for c, n in zip(first, ORDER_FIELDS)], *df.columns[len(ORDER_FIELDS):])


def read_lead_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Lead records as JSON lines, typed by the declared schema; no batch-size cap."""
    return spark.read.schema(schema).json(path)


def read_recordings(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Audio files as rows of (path, modificationTime, length, content)."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """A small report as one CSV file with a header row (the frame is already aggregated)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
