"""Demand tables against DuckDB, and the laws of the panel, its sample and the code dictionary."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from salescast.plans import demand as q
from salescast.plans import orders
from tests.compare import assert_same

CASES = [
    ("customer_product_codes", q.CUSTOMER_PRODUCT_CODES_SQL),
    ("demand_panel", q.DEMAND_PANEL_SQL),
    ("observed_pair_panel", q.OBSERVED_PAIR_PANEL_SQL),
    ("demand_scoring_grid", q.DEMAND_SCORING_GRID_SQL),
    ("demand_holdout_split", q.DEMAND_HOLDOUT_SPLIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, sql):
    assert_same(getattr(q, name)(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same(getattr(q, name)(spark, odd_dir), duck_odd, sql)


def test_panel_laws_and_sample(spark, sf_dir):
    clean = orders.clean_order_lines(spark, sf_dir)
    total = clean.agg(F.sum("quantity")).first()[0]
    panel = q.demand_panel(spark, sf_dir)
    assert panel.agg(F.sum("quantity")).first()[0] == total
    sample = q.demand_panel_sample(spark, sf_dir)
    assert sample.agg(F.sum(F.col("weight") * F.col("quantity"))).first()[0] == pytest.approx(total)
    empty = panel.where("ordered = 0").count()
    kept = sample.where("ordered = 0").count()
    assert abs(kept - 0.1 * empty) <= 0.05 * 0.1 * empty or 0.1 * empty < 10_000
    assert sample.where("ordered = 1").count() == panel.where("ordered = 1").count()
    again = q.demand_panel_sample(spark, sf_dir)
    assert again.exceptAll(sample).count() == 0


def test_observed_pairs_are_panel_rows_with_orders(spark, sf_dir):
    panel = q.demand_panel(spark, sf_dir)
    traded = panel.groupBy("customer_id", "product_id").agg(F.max("ordered").alias("m")).where("m = 1")
    expected = panel.join(traded.select("customer_id", "product_id"), ["customer_id", "product_id"])
    assert expected.exceptAll(q.observed_pair_panel(spark, sf_dir)).count() == 0
    assert q.observed_pair_panel(spark, sf_dir).count() == expected.count()
