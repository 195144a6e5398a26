"""Profiles of the order and deal history that a new upload updates without a scan of the old rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import features, orders
from salescast.operators import upload_summaries as ops
from salescast.plans.deal_features import QUANTILES
from salescast.plans.stores import store_root
from salescast.sources import tables


def running_order_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Size, period and estimated customers and products of all clean order lines, upload by upload."""
    folder = os.path.join(store_root(spark, data_dir, root), "upload_summaries", "order_lines")
    summarise = lambda rows: ops.summarise_orders(orders.clean_order_lines(rows))
    return ops.merged_order_profile(ops.refresh_summaries(tables.order_lines(spark, data_dir), folder, summarise))


def running_deal_quantiles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Approximate quantiles of each numeric deal feature over all uploads."""
    deals = tables.deals(spark, data_dir)
    names = features.features_by_role(deals, "numeric")
    folder = os.path.join(store_root(spark, data_dir, root), "upload_summaries", "deals")
    summaries = ops.refresh_summaries(deals, folder, lambda rows: ops.summarise_features(rows, names))
    return ops.merged_quantiles(summaries, names, QUANTILES)
