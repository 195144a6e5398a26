"""The recurrent volume model: gradients against finite differences, partition independence, learning."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.operators import volume_model as vm
from salescast.plans import volume_jobs


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = vm.init_params(1)
    w = rng.uniform(0, 1, size=(5, 6))
    t = rng.uniform(0, 1, size=5)
    masks = vm.dropout_masks(np.arange(5, dtype=np.uint64), epoch=3, seed=42)
    g, _ = vm.gradient_sum(params, w, t, masks)
    theta = vm.flatten(params)

    def loss(th):
        y, _ = vm.forward(vm.unflatten(th), w, masks)
        return float(((y - t) ** 2).sum())

    idx = rng.choice(theta.size, size=40, replace=False)
    for i in idx:
        e = np.zeros_like(theta)
        e[i] = 1e-6
        num = (loss(theta + e) - loss(theta - e)) / 2e-6
        assert num == pytest.approx(g[i], rel=1e-4, abs=1e-7)


def test_masks_are_repeatable_and_keep_share():
    keys = np.arange(1000, dtype=np.uint64)
    a = vm.dropout_masks(keys, 2, 42)
    b = vm.dropout_masks(keys[::-1].copy(), 2, 42)[::-1]
    assert np.array_equal(a, b)
    assert abs((a > 0).mean() - 0.7) < 0.01


def _windows(spark, n_products=4, months=20):
    rows = []
    for p in range(n_products):
        series = [0.5 + 0.4 * np.sin((m + p) / 2.0) for m in range(months)]
        for m in range(6, months):
            rows.append((f"P{p}", dt.date(2020 + m // 12, m % 12 + 1, 1), [float(x) for x in series[m - 6:m]],
                         float(series[m])))
    return spark.createDataFrame(rows, "product_id string, target_month date, window array<double>, target double")


def test_training_is_partition_independent_and_learns(spark):
    w = _windows(spark)
    p1, log1 = vm.train(spark, w.repartition(1), epochs=30, rate=0.01)
    p3, log3 = vm.train(spark, w.repartition(3), epochs=30, rate=0.01)
    assert np.allclose(vm.flatten(p1), vm.flatten(p3), atol=1e-9)
    assert log1.losses[-1] < log1.losses[0]


def test_backtest_knows_only_earlier_months(spark, tmp_path):
    """The orders are made up: one regular product, one rare, one that starts too late."""
    def lines(late):
        rows = [("A", f"20{22 + m // 12}-{m % 12 + 1:02}-03", 10.0 + m % 4) for m in range(20)]
        rows += [("B", "2023-02-01", 7.0), ("B", "2023-03-01", 4.0), ("C", "2023-08-01", 5.0), ("A", "2023-08-09", late)]
        return [("C1", p, d, q, d, 1, "2024-01-01") for p, d, q in rows]

    results = []
    for i, late in enumerate((1.0, 900.0)):
        schema = "customer_id string, product_id string, order_date string, quantity double, last_refill_date string, batch_id long, t string"
        rows = spark.createDataFrame(lines(late), schema).withColumn("received_at", F.to_timestamp("t")).drop("t")
        rows.write.parquet(f"{tmp_path}/{i}/order_lines.parquet")
        found = volume_jobs.volume_forecast_backtest(spark, f"{tmp_path}/{i}", epochs=3).collect()
        results.append({(r.product_id, r.forecast_month.month): (r.forecast, r.naive, r.method) for r in found})
        actual = {(r.product_id, r.forecast_month.month): r.actual for r in found}
    assert results[0] == results[1] and set(actual) == {(p, m) for p in "AB" for m in (6, 7, 8)}
    assert {results[0]["B", m] for m in (6, 7, 8)} == {(5, 4, "mean")} and results[0]["A", 6][1:] == (10, "model")
    assert actual["A", 8] == 913
    assert actual["B", 8] == 0
