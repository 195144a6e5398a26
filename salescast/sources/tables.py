"""Readers for the CRM tables stored as Parquet under one data directory.

Each table is ``<data_dir>/<name>.parquet`` (a file or a directory of part files).
Readers return lazy DataFrames; Catalyst prunes the columns and pushes filters into
the Parquet scan, so callers select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
PRODUCTS = "products"
DEALS = "deals"
LEAD_REQUESTS = "lead_requests"
PREDICTION_LOG = "prediction_log"
RECORDINGS = "recordings"
FEEDBACK_TEXTS = "feedback_texts"
MODEL_REPLIES = "model_replies"
LEXICON = "lexicon"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_LINES)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCTS)


def deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEALS)


def lead_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEAD_REQUESTS)


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PREDICTION_LOG)


def recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RECORDINGS)


def feedback_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEEDBACK_TEXTS)


def model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_REPLIES)


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEXICON)
