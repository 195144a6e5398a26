"""CSV uploads whose files differ in layout: other column order, other spelling, extra columns.

Each file lies in a folder named ``upload_id=<number>``. Its header line is read first, which
settles the file's layout; all files of one layout are then read in one scan, by position.
"""

from __future__ import annotations

import csv
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators.features import normalize_name
from salescast.operators.leads import LEAD_FIELDS
from salescast.sources.files import ORDER_FIELDS

UPLOAD = "upload_id"
DEAL_FIELDS = [*LEAD_FIELDS, ("class", "int")]
#: Quotes are doubled inside quoted fields, which may span lines; white space belongs to the text.
CSV_FORMAT = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": ""}


def csv_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """All CSV files below ``folder`` and the names in their header lines; an empty file has none."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    found, listing = [], fs.listFiles(root, True)
    while listing.hasNext():
        path = listing.next().getPath()
        if path.getName().endswith(".csv") and path.getName()[0] not in "_.":
            found.append(path)

    def header(path) -> list[str]:
        stream = fs.open(path)
        try:
            line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()
        return next(csv.reader([line.removeprefix("\ufeff")])) if line else []

    with ThreadPoolExecutor(max_workers=16) as pool:
        return dict(zip(map(str, (p.toString() for p in found)), pool.map(header, found), strict=True))


def order_columns(header: list[str]) -> list[str]:
    """Names of an order file's columns: five are named by position, others by their header."""
    return ORDER_FIELDS if len(header) == len(ORDER_FIELDS) else header


def deal_columns(header: list[str]) -> list[str]:
    """Names of a deal file's columns: lower-cased, other characters than letters and digits as one ``_``."""
    return [normalize_name(h) for h in header]


def read_uploads(spark: SparkSession, folder: str, needed: list[str], columns: Callable[[list[str]], list[str]]) -> DataFrame:
    """The ``needed`` columns of all files as text, and the ``upload_id`` of each row.

    ``columns`` gives the names of a file's columns from its header. An empty field is missing;
    all other text is kept as it is. When a file lacks a needed column, or has one twice, all
    such files are named in a ``ValueError`` and nothing is read.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    refused = []
    for path, header in csv_files(spark, folder).items():
        names = columns(header)
        wrong = [n for n in needed if names.count(n) != 1]
        if wrong:
            refused.append(f"{path} (missing or repeated: {', '.join(wrong)})")
        layouts.setdefault(tuple(names), []).append(path)
    if refused:
        raise ValueError("files without the needed columns: " + "; ".join(sorted(refused)))
    schema = lambda names: T.StructType([T.StructField(n if n in needed else f"_other{i}", T.StringType()) for i, n in enumerate(names)])
    rows = spark.createDataFrame([], T.StructType([T.StructField(n, T.StringType()) for n in needed]).add(UPLOAD, "long"))
    for names, paths in sorted(layouts.items()):
        part = spark.read.options(**CSV_FORMAT, basePath=folder).schema(schema(names)).csv(paths)
        rows = rows.unionByName(part.select(*[F.nullif(F.col(n), F.lit("")).alias(n) for n in needed], F.col(UPLOAD).cast("long")))
    return rows


def _typed(name: str, kind: str):
    """A text column as its type; text that is no number is missing, as is NaN."""
    if kind == "string":
        return F.col(name)
    number = F.col(name).try_cast("double")
    number = F.when(~F.isnan(number), number)
    if kind == "double":
        return number.alias(name)
    whole = F.when(number == F.floor(number), number.try_cast("long"))
    return F.coalesce(F.col(name).try_cast("long"), whole).try_cast(kind).alias(name)


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines of all files, ready for cleaning; ``batch_id`` is the file's upload."""
    rows = read_uploads(spark, folder, ORDER_FIELDS, order_columns)
    return rows.select(*[F.col(n).try_cast("double").alias(n) if n == "quantity" else n for n in ORDER_FIELDS], F.col(UPLOAD).alias("batch_id"))


def read_deal_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed deal records of all files; ``batch_id`` is the file's upload."""
    rows = read_uploads(spark, folder, [n for n, _ in DEAL_FIELDS], deal_columns)
    return rows.select(*[_typed(n, kind) for n, kind in DEAL_FIELDS], F.col(UPLOAD).alias("batch_id"))
