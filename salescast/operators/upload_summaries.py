"""Profiles of growing tables from one stored summary per upload.

A summary holds counts, extremes and mergeable sketches: HyperLogLog for distinct ids, KLL for
quantiles. A new upload is summarised once; reading a profile merges a row per upload and never
goes back to the rows of earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast import workspace

#: Size of the distinct counters (2 to this power): a standard error of about 0.8 %.
DISTINCT_SIZE = 14
#: Size of the quantile sketches: ranks are off by about 0.3 %.
QUANTILE_SIZE = 1000


def summarise_orders(clean: DataFrame) -> DataFrame:
    """Per upload: lines, first and last order, and sketches of the customers and products."""
    return clean.groupBy("batch_id").agg(
        F.count("*").alias("lines"),
        F.min("order_time").alias("first_order"),
        F.max("order_time").alias("last_order"),
        F.hll_sketch_agg("customer_id", DISTINCT_SIZE).alias("customers"),
        F.hll_sketch_agg("product_id", DISTINCT_SIZE).alias("products"),
    )


def merged_order_profile(summaries: DataFrame) -> DataFrame:
    """One row over all uploads; ``customers`` and ``products`` are estimates."""
    distinct = lambda name: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).alias(name)
    return summaries.agg(
        F.count("*").alias("uploads"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        distinct("customers"),
        distinct("products"),
    )


def summarise_features(rows: DataFrame, features: list[str]) -> DataFrame:
    """Per upload: a sketch of the values of each numeric feature, nulls and NaN left out."""
    value = lambda f: F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double"))
    return rows.groupBy("batch_id").agg(*[F.kll_sketch_agg_double(value(f), QUANTILE_SIZE).alias(f) for f in features])


def merged_quantiles(summaries: DataFrame, features: list[str], shares: list[float]) -> DataFrame:
    """(feature, q, value) over all uploads; null for a feature without values."""
    merged = summaries.agg(*[F.kll_merge_agg_double(f, QUANTILE_SIZE).alias(f) for f in features])
    long = merged.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("sketch")) for f in features])))
    long = long.withColumn("filled", F.kll_sketch_get_n_double("sketch") > 0)
    value = lambda q: F.when(F.col("filled"), F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    return long.select("feature", F.inline(F.array(*[F.struct(F.lit(q).alias("q"), value(q).alias("value")) for q in shares])))


def refresh_summaries(rows: DataFrame, folder: str, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Summarise the uploads of ``rows`` that ``folder`` lacks or that have grown; return all summaries.

    Of earlier uploads only the ``batch_id`` column is read. Each upload has its own partition,
    which a second run replaces, so a job that broke off can simply start again.
    """
    spark = rows.sparkSession
    sizes = rows.groupBy("batch_id").agg(F.count("*").alias("raw_rows"))
    if workspace.path_exists(spark, folder):
        known = spark.read.parquet(folder).select(F.col("batch_id").cast("bigint").alias("batch_id"), "raw_rows")
        sizes = sizes.join(known, ["batch_id", "raw_rows"], "left_anti")
    workspace.ensure_checkpoint_dir(spark)
    sizes = sizes.checkpoint()
    low, high = sizes.agg(F.min("batch_id"), F.max("batch_id")).first()
    if low is not None:
        # The range reaches the scan, where it skips the row groups of earlier uploads.
        fresh = rows.where(F.col("batch_id").between(low, high)).join(sizes.select("batch_id"), "batch_id", "left_semi")
        found = sizes.join(summarise(fresh), "batch_id", "left")
        found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder)
    elif not workspace.path_exists(spark, folder):
        return sizes.join(summarise(rows), "batch_id", "left")
    return spark.read.parquet(folder)
