"""Customer and lead reviews, drift and calibration, against DuckDB and small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from salescast.operators import customers, monitoring
from salescast.plans import accounts, deal_monitoring
from tests.compare import assert_same

CASES = [
    (accounts.customer_refill_due, accounts.CUSTOMER_REFILL_DUE_SQL),
    (accounts.customer_account_review, accounts.CUSTOMER_ACCOUNT_REVIEW_SQL),
    (accounts.lead_overview, accounts.LEAD_OVERVIEW_SQL),
    (deal_monitoring.lead_request_drift, deal_monitoring.LEAD_REQUEST_DRIFT_SQL),
    (deal_monitoring.deal_probability_calibration, deal_monitoring.DEAL_PROBABILITY_CALIBRATION_SQL),
]
NAMES = [query.__name__ for query, _ in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=NAMES)
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert assert_same(query(spark, sf_dir), duck, sql) > 0


@pytest.mark.parametrize("query,sql", CASES, ids=NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same(query(spark, odd_dir), duck_odd, sql)


def test_refill_rhythm(spark):
    days = [1, 1, 3, 11, 12]  # gaps 2, 8, 1
    rows = [("a", "p", dt.datetime(2024, 1, d, 9)) for d in days]
    rows += [("a", "q", dt.datetime(2024, 1, 20)), ("b", "p", dt.datetime(2024, 1, 4)), ("b", "p", dt.datetime(2024, 1, 19))]
    clean = spark.createDataFrame(rows, "customer_id string, product_id string, order_time timestamp_ntz")
    found = {(r.customer_id, r.product_id): (r.order_days, r.usual_gap, r.days_late) for r in customers.refill_due(clean).collect()}
    assert found == {("a", "p"): (4, 2.0, 6.0), ("b", "p"): (2, 15.0, -14.0)}


def test_drift_of_missing_and_disjoint_values(spark):
    schema = "x double, y double, c string"
    new = spark.createDataFrame([(1.0, None, "a"), (float("nan"), None, "a ")], schema)
    old = spark.createDataFrame([(2.0, 1.0, "a"), (3.0, 1.0, "b")], schema)
    found = {r.feature: tuple(r)[1:] for r in monitoring.feature_drift(new, old, ["x", "y"], ["c"]).collect()}
    assert found == {"x": (1, 2, 1.0), "y": (0, 2, None), "c": (2, 2, 0.5)}


def test_calibration_of_no_predictions(spark):
    none = spark.createDataFrame([], "model_version string, probability double, outcome int")
    assert monitoring.calibrated_probabilities(none).collect() == []
