"""Order-history queries over the ``order_lines`` table.

Each query takes ``(spark, data_dir)`` plus keyword parameters and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast import workspace
from salescast.operators import orders as ops
from salescast.sources import tables
from salescast.sources.uploads import read_order_files

REPORT_START = dt.date(2023, 1, 1)
REPORT_END = dt.date(2024, 12, 31)

# Clean lines in DuckDB: trimmed date in one of two shapes naming a real time, ids and a
# positive, non-NaN quantity present.
CLEAN_ORDER_LINES_SQL = r"""
SELECT customer_id, product_id, order_time,
       CAST(date_trunc('month', order_time) AS DATE) AS order_month,
       CAST(quantity AS BIGINT) AS quantity, batch_id
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(trim(order_date, ' '), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(trim(order_date, ' '), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(trim(order_date, ' '), '\d{4}-\d{2}-\d{2}')
           THEN try_strptime(trim(order_date, ' '), '%Y-%m-%d') END AS order_time
  FROM order_lines)
WHERE order_time IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity IS NOT NULL AND NOT isnan(quantity) AND quantity > 0
"""

_PARSED_SQL = r"""
SELECT *,
  CASE WHEN regexp_full_match(trim(order_date, ' '), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(trim(order_date, ' '), '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(trim(order_date, ' '), '\d{4}-\d{2}-\d{2}')
         THEN try_strptime(trim(order_date, ' '), '%Y-%m-%d') END AS order_time
FROM order_lines
"""

REJECTED_ORDER_LINES_SQL = f"""
SELECT customer_id, product_id, order_date, quantity, last_refill_date, batch_id, received_at, reason FROM (
  SELECT *, CASE WHEN order_time IS NULL THEN 'bad_date'
                 WHEN customer_id IS NULL THEN 'missing_customer'
                 WHEN product_id IS NULL THEN 'missing_product'
                 WHEN quantity IS NULL OR isnan(quantity) THEN 'missing_quantity'
                 WHEN quantity <= 0 THEN 'non_positive_quantity' END AS reason
  FROM ({_PARSED_SQL}))
WHERE reason IS NOT NULL
"""

ORDER_LINES_IN_PERIOD_SQL = f"""
SELECT * FROM ({CLEAN_ORDER_LINES_SQL})
WHERE order_time >= TIMESTAMP '2023-01-01 00:00:00' AND order_time < TIMESTAMP '2025-01-01 00:00:00'
"""

MONTHLY_PRODUCT_VOLUME_SQL = f"""
SELECT product_id, order_month, CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS lines
FROM ({CLEAN_ORDER_LINES_SQL}) GROUP BY product_id, order_month
"""

MONTHLY_VOLUME_PIVOT_SQL = f"""
WITH m AS ({MONTHLY_PRODUCT_VOLUME_SQL})
SELECT mo.order_month, p.product_id, CAST(coalesce(m.quantity, 0) AS BIGINT) AS quantity
FROM (SELECT DISTINCT order_month FROM m) mo CROSS JOIN (SELECT DISTINCT product_id FROM m) p
LEFT JOIN m ON m.order_month = mo.order_month AND m.product_id = p.product_id
"""

_REPORT_LINES_SQL = f"""
SELECT product_id, CAST(date_trunc('month', order_time) AS DATE) AS order_month,
       CASE WHEN NOT isnan(quantity) THEN quantity END AS quantity
FROM ({_PARSED_SQL})
WHERE order_time >= TIMESTAMP '2023-01-01 00:00:00' AND order_time < TIMESTAMP '2025-01-01 00:00:00'
  AND product_id IS NOT NULL
"""

PRODUCT_VOLUME_TOTALS_SQL = f"""
SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       count(DISTINCT order_month) AS months
FROM ({_REPORT_LINES_SQL}) GROUP BY product_id
"""

HISTORICAL_VOLUME_REPORT_SQL = f"""
WITH l AS ({_REPORT_LINES_SQL}),
c AS (SELECT order_month, product_id, coalesce(sum(quantity), 0) AS quantity FROM l GROUP BY 1, 2)
SELECT mo.order_month, p.product_id, CAST(coalesce(c.quantity, 0) AS BIGINT) AS quantity
FROM (SELECT DISTINCT order_month FROM c) mo CROSS JOIN (SELECT DISTINCT product_id FROM c) p
LEFT JOIN c ON c.order_month = mo.order_month AND c.product_id = p.product_id
"""

ORDER_PROFILE_SQL = f"""
SELECT count(*) AS lines, min(order_time) AS first_order, max(order_time) AS last_order,
       count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
       CAST(date_trunc('month', max(order_time)) AS DATE) AS last_month
FROM ({CLEAN_ORDER_LINES_SQL})
"""

DISTINCT_ORDER_KEYS_SQL = f"""
WITH c AS ({CLEAN_ORDER_LINES_SQL})
SELECT 'customer' AS kind, customer_id AS value, count(*) AS lines FROM c GROUP BY 2
UNION ALL SELECT 'product', product_id, count(*) FROM c GROUP BY 2
UNION ALL SELECT 'year', lpad(CAST(year(order_time) AS VARCHAR), 4, '0'), count(*) FROM c GROUP BY 2
UNION ALL SELECT 'month', CAST(month(order_time) AS VARCHAR), count(*) FROM c GROUP BY 2
"""

CUSTOMER_MONTHLY_VOLUME_SQL = f"""
SELECT customer_id, product_id, CAST(year(order_time) AS INTEGER) AS year,
       CAST(month(order_time) AS INTEGER) AS month,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS lines
FROM ({CLEAN_ORDER_LINES_SQL}) GROUP BY 1, 2, 3, 4
"""

_CLEAN_WITH_RECEIPT_SQL = CLEAN_ORDER_LINES_SQL.replace(
    "CAST(quantity AS BIGINT) AS quantity, batch_id", "CAST(quantity AS BIGINT) AS quantity, batch_id, received_at"
)

DEDUPE_ORDER_LINES_SQL = f"""
SELECT customer_id, product_id, order_time, quantity,
       CAST(date_trunc('month', order_time) AS DATE) AS order_month,
       arg_min(batch_id, (received_at, batch_id)) AS batch_id,
       min(received_at) AS received_at, count(*) AS copies
FROM ({_CLEAN_WITH_RECEIPT_SQL}) GROUP BY customer_id, product_id, order_time, quantity
"""

ORDER_UPLOAD_MERGE_SQL = f"""
WITH u AS (SELECT batch_id, min(received_at) AS t FROM order_lines GROUP BY batch_id),
b AS (SELECT batch_id AS upload, t AS upload_start FROM u ORDER BY t DESC, batch_id DESC LIMIT 1),
c AS ({_CLEAN_WITH_RECEIPT_SQL}),
g AS (SELECT c.*, c.received_at < b.upload_start AS in_history, c.batch_id = b.upload AS in_upload
      FROM c CROSS JOIN b WHERE c.received_at < b.upload_start OR c.batch_id = b.upload),
o AS (SELECT customer_id, product_id, order_time, quantity, bool_or(in_history) AS any_history
      FROM g GROUP BY customer_id, product_id, order_time, quantity),
k AS (SELECT DISTINCT customer_id AS known FROM g WHERE in_history)
SELECT o.customer_id, o.product_id, o.order_time, o.quantity,
       CASE WHEN any_history THEN 'history' ELSE 'upload' END AS source, k.known IS NULL AS new_customer
FROM o LEFT JOIN k ON k.known = o.customer_id
"""

GAP_FILLED_MONTHLY_VOLUME_SQL = f"""
WITH m AS ({MONTHLY_PRODUCT_VOLUME_SQL}),
s AS (SELECT product_id, min(order_month) AS lo, max(order_month) AS hi FROM m GROUP BY 1),
g AS (SELECT product_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS order_month FROM s)
SELECT g.product_id, g.order_month, CAST(coalesce(m.quantity, 0) AS BIGINT) AS quantity,
       m.lines IS NOT NULL AS observed
FROM g LEFT JOIN m ON m.product_id = g.product_id AND m.order_month = g.order_month
"""

CUSTOMER_MONTH_NESTED_SQL = f"""
WITH c AS (SELECT customer_id, product_id, CAST(sum(quantity) AS BIGINT) AS quantity
           FROM ({CLEAN_ORDER_LINES_SQL}) WHERE order_month = DATE '2025-06-01' GROUP BY 1, 2),
t AS (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units,
             count(DISTINCT customer_id) AS total_customers FROM c),
n AS (SELECT customer_id, map_from_entries(list(struct_pack(k := product_id, v := quantity) ORDER BY product_id))
             AS products FROM c GROUP BY 1 ORDER BY customer_id LIMIT 100)
SELECT n.customer_id, n.products, t.total_units, t.total_customers FROM n CROSS JOIN t
"""


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.order_lines(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return ops.clean_order_lines(_raw(spark, data_dir), extra)


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, valid order lines."""
    return _clean(spark, data_dir)


def import_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Clean order lines of all CSV uploads under ``folder``, whatever layout each file has."""
    return ops.clean_order_lines(read_order_files(spark, folder))


def rejected_order_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Raw lines that cleaning drops, with the first failing check, from the quarantine table they are written to."""
    quarantine = workspace.run_folder(spark, "rejected_order_lines", root)
    ops.rejected_order_lines(_raw(spark, data_dir)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def order_lines_in_period(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = REPORT_START,
    end: dt.date = REPORT_END,
    whole_end_day: bool = True,
) -> DataFrame:
    """Clean lines inside an inclusive date range."""
    return ops.order_lines_in_period(_clean(spark, data_dir), start, end, whole_end_day)


def monthly_product_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and lines per product and month."""
    return ops.monthly_product_volume(_clean(spark, data_dir))


def monthly_volume_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled month x product cells."""
    return ops.monthly_volume_pivot(_clean(spark, data_dir))


def product_volume_totals(
    spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END
) -> DataFrame:
    """Units and months per product under the history report's rule."""
    return ops.product_volume_totals(ops.report_lines(_raw(spark, data_dir), start, end))


def order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the clean history."""
    return ops.order_profile(_clean(spark, data_dir))


def distinct_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers, products, years and months with line counts."""
    return ops.distinct_order_keys(_clean(spark, data_dir))


def customer_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed customer x product x month cells."""
    return ops.customer_monthly_volume(_clean(spark, data_dir))


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders, each from its earliest-received copy."""
    return ops.dedupe_order_lines(_clean(spark, data_dir, ("received_at",)))


def latest_upload(raw: DataFrame) -> int:
    """Batch id of the upload that started last (a one-row aggregate)."""
    row = (
        raw.groupBy("batch_id")
        .agg(F.min("received_at").alias("t"))
        .orderBy(F.col("t").desc(), F.col("batch_id").desc())
        .first()
    )
    if row is None:
        raise ValueError("order_lines has no upload")
    return int(row["batch_id"])


def order_upload_merge(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Merge one upload (default: the latest) into the history received before it."""
    raw = _raw(spark, data_dir)
    b = latest_upload(raw) if batch_id is None else batch_id
    return ops.order_upload_merge(raw, b)


def gap_filled_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units per product with gaps between first and last sale filled with 0."""
    return ops.gap_filled_monthly_volume(_clean(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per product and month."""
    return ops.approx_monthly_active_customers(_clean(spark, data_dir))


def customer_month_nested(spark: SparkSession, data_dir: str, year: int = 2025, month: int = 6) -> DataFrame:
    """Product -> units maps of the first 100 customers of a month, with month totals."""
    return ops.customer_month_nested(_clean(spark, data_dir), year, month)
