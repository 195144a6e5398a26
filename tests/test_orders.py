"""Order-history queries against their DuckDB statements, on sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescast.operators import orders as ops
from salescast.plans import orders as q
from tests.compare import assert_same

CASES = [
    ("clean_order_lines", q.CLEAN_ORDER_LINES_SQL),
    ("rejected_order_lines", q.REJECTED_ORDER_LINES_SQL),
    ("order_lines_in_period", q.ORDER_LINES_IN_PERIOD_SQL),
    ("monthly_product_volume", q.MONTHLY_PRODUCT_VOLUME_SQL),
    ("monthly_volume_pivot", q.MONTHLY_VOLUME_PIVOT_SQL),
    ("product_volume_totals", q.PRODUCT_VOLUME_TOTALS_SQL),
    ("order_profile", q.ORDER_PROFILE_SQL),
    ("distinct_order_keys", q.DISTINCT_ORDER_KEYS_SQL),
    ("customer_monthly_volume", q.CUSTOMER_MONTHLY_VOLUME_SQL),
    ("dedupe_order_lines", q.DEDUPE_ORDER_LINES_SQL),
    ("gap_filled_monthly_volume", q.GAP_FILLED_MONTHLY_VOLUME_SQL),
    ("order_upload_merge", q.ORDER_UPLOAD_MERGE_SQL),
    ("customer_month_nested", q.CUSTOMER_MONTH_NESTED_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, sql):
    assert_same(getattr(q, name)(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same(getattr(q, name)(spark, odd_dir), duck_odd, sql)


def test_historical_report_cells(spark, sf_dir, duck):
    from salescast.plans import reports

    assert_same(reports.historical_volume_report(spark, sf_dir), duck, q.HISTORICAL_VOLUME_REPORT_SQL)


def test_clean_plus_rejected_is_everything(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/order_lines.parquet")
    assert ops.clean_order_lines(raw).count() + ops.rejected_order_lines(raw).count() == raw.count()


RAW_SCHEMA = (
    "customer_id string, product_id string, order_date string, quantity double, "
    "last_refill_date string, batch_id bigint, received_at timestamp"
)


def _raw(spark, rows):
    # made-up order lines for the test, loaded in one upload
    t = dt.datetime(2024, 7, 4)
    return spark.createDataFrame([(*r, 1, t) for r in rows], RAW_SCHEMA)


def test_cleaning_edge_cases(spark):
    rows = [
        ("C1", "P1", " 2024-02-29 16:20:07  ", 3.0, None),  # padded, leap day: kept
        ("C1", "P1", "2024-02-30", 3.0, None),  # impossible day
        ("C1", "P1", "31/12/2023", 3.0, None),
        ("C1", "P1", "2024-01-01T10:00:00", 3.0, None),
        ("C1", "P1", "", 3.0, None),
        ("C1", "P1", None, 3.0, None),
        (None, "P1", "2024-01-01", 3.0, None),
        ("C1", None, "2024-01-01", 3.0, None),
        ("C1", "P1", "2024-01-01", float("nan"), None),
        ("C1", "P1", "2024-01-01", None, None),
        ("C1", "P1", "2024-01-01", 0.0, None),
        ("C1", "P1", "2024-01-01", -1.0, None),
        ("C1", "sku-1 ", "2024-01-01", 2.0, None),  # id kept as stored
    ]
    raw = _raw(spark, rows)
    clean = ops.clean_order_lines(raw).collect()
    assert [(r.product_id, r.order_time, r.quantity) for r in clean] == [
        ("P1", dt.datetime(2024, 2, 29, 16, 20, 7), 3),
        ("sku-1 ", dt.datetime(2024, 1, 1), 2),
    ]
    reasons = [r.reason for r in ops.rejected_order_lines(raw).collect()]
    assert reasons == ["bad_date"] * 5 + [
        "missing_customer",
        "missing_product",
        "missing_quantity",
        "missing_quantity",
        "non_positive_quantity",
        "non_positive_quantity",
    ]


def test_period_end_day_modes(spark):
    rows = [("C1", "P1", "2024-12-31 15:00:00", 1.0, None), ("C1", "P1", "2024-12-31", 1.0, None)]
    clean = ops.clean_order_lines(_raw(spark, rows))
    whole = ops.order_lines_in_period(clean, dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    cut = ops.order_lines_in_period(clean, dt.date(2023, 1, 1), dt.date(2024, 12, 31), whole_end_day=False)
    assert whole.count() == 2
    assert cut.count() == 1


def test_dedupe_keeps_earliest_copy(spark):
    schema = RAW_SCHEMA
    rows = [
        ("C1", "P1", "2024-01-01 10:00:00", 2.0, None, 7, dt.datetime(2024, 8, 1)),
        ("C1", "P1", "2024-01-01 10:00:00", 2.0, "x", 3, dt.datetime(2024, 7, 1)),
        ("C1", "P1", "2024-01-01 10:00:00", 2.0, None, 2, dt.datetime(2024, 7, 1)),
    ]
    raw = spark.createDataFrame(rows, schema)
    out = ops.dedupe_order_lines(ops.clean_order_lines(raw, ("received_at",))).collect()
    assert len(out) == 1
    assert (out[0].batch_id, out[0].copies) == (2, 3)


def test_nested_month_cut(spark):
    rows = [(f"C{i:03d}", "P1", "2025-06-02", 1.0, None) for i in range(101)]
    clean = ops.clean_order_lines(_raw(spark, rows))
    out = ops.customer_month_nested(clean, 2025, 6).collect()
    assert len(out) == 100
    assert {r.total_customers for r in out} == {101}
    assert {r.total_units for r in out} == {101}
    assert out[0].products == {"P1": 1}


def test_approx_active_customers_within_ten_percent(spark, sf_dir):
    clean = q.clean_order_lines(spark, sf_dir)
    exact = clean.groupBy("product_id", "order_month").agg(F.count_distinct("customer_id").alias("n"))
    approx = ops.approx_monthly_active_customers(clean)
    bad = approx.join(exact, ["product_id", "order_month"]).where(
        F.abs(F.col("active_customers") - F.col("n")) > 0.1 * F.col("n")
    )
    assert bad.count() == 0
    assert approx.count() == exact.count()


def test_hot_customer_results_match_plain_python(spark):
    # made-up order lines for the test: one customer holds a third of all lines
    rows = []
    for i in range(3000):
        cust = "HOT" if i % 3 == 0 else f"C{i % 97:03d}"
        day = 1 + i % 28
        rows.append((cust, f"P{i % 5}", f"2024-{1 + i % 12:02d}-{day:02d} 10:00:00", float(1 + i % 4), None,
                     1 + i % 4, dt.datetime(2024, 1 + i % 4, 1)))
    rows += rows[:300]  # re-sent copies
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(7)
    clean = ops.clean_order_lines(raw, ("received_at",))
    monthly = {(r.product_id, r.order_month.month): r.quantity for r in ops.monthly_product_volume(clean).collect()}
    expected: dict = {}
    for c, p, d, q, _, _, _ in rows:
        key = (p, int(d[5:7]))
        expected[key] = expected.get(key, 0) + int(q)
    assert monthly == expected
    distinct = {(c, p, d, q) for c, p, d, q, _, _, _ in rows}
    assert ops.dedupe_order_lines(clean).count() == len(distinct)
    merged = ops.order_upload_merge(raw, 4).collect()
    hot = [r for r in merged if r.customer_id == "HOT"]
    assert hot and all(not r.new_customer for r in hot)
