"""Profiles merged from upload summaries, against exact values over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.operators import upload_summaries as ops
from salescast.plans import upload_profiles
from salescast.plans.orders import order_profile
from salescast.sources import tables


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_order_profile(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    exact = order_profile(spark, data_dir).first()
    for _ in range(2):  # the second call finds every upload summarised
        found = upload_profiles.running_order_profile(spark, data_dir, str(tmp_path)).first()
        assert (found.lines, found.first_order, found.last_order) == (exact.lines, exact.first_order, exact.last_order)
        assert found.customers == pytest.approx(exact.customers, rel=0.03)
        assert found.products == pytest.approx(exact.products, rel=0.03)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_deal_quantiles(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    deals = tables.deals(spark, data_dir).toPandas()
    found = upload_profiles.running_deal_quantiles(spark, data_dir, str(tmp_path)).collect()
    assert len(found) == 19 * 5
    for r in found:
        values = deals[r.feature].dropna().to_numpy(float)
        below, upto = np.mean(values < r.value), np.mean(values <= r.value)
        assert below - 0.01 <= r.q <= upto + 0.01


def test_only_new_and_grown_uploads_are_summarised(spark, tmp_path):
    read = []

    def summarise(rows):
        read.append(sorted(r.batch_id for r in rows.select("batch_id").distinct().collect()))
        return ops.summarise_features(rows, ["x", "y"])

    folder = str(tmp_path / "summaries")
    rows = spark.range(1000).select((F.col("id") % 4).alias("batch_id"), F.col("id").cast("double").alias("x"), F.lit(None).cast("double").alias("y"))
    ops.refresh_summaries(rows.where("batch_id < 2"), folder, summarise)
    ops.refresh_summaries(rows.where("batch_id < 3"), folder, summarise)
    grown = rows.where("batch_id < 3").union(rows.where("batch_id = 0"))
    found = ops.merged_quantiles(ops.refresh_summaries(grown, folder, summarise), ["x", "y"], [0.5]).collect()
    ops.refresh_summaries(grown, folder, summarise)
    assert read == [[0, 1], [2], [0]]
    assert {r.feature: r.value is None for r in found} == {"x": False, "y": True}


def test_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], "batch_id bigint, x double")
    summaries = ops.refresh_summaries(none, str(tmp_path / "none"), lambda rows: ops.summarise_features(rows, ["x"]))
    assert [tuple(r) for r in ops.merged_quantiles(summaries, ["x"], [0.5]).collect()] == [("x", 0.5, None)]
