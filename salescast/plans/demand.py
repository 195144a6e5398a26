"""Customer demand tables over ``order_lines``: dictionaries, panels, scoring grids and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import demand as ops
from salescast.operators import orders as order_ops
from salescast.plans.orders import CLEAN_ORDER_LINES_SQL
from salescast.sources import tables

SCORING_YEAR = 2025
SCORING_MONTH = 7

CUSTOMER_PRODUCT_CODES_SQL = f"""
WITH c AS ({CLEAN_ORDER_LINES_SQL})
SELECT 'customer' AS kind, customer_id AS value, row_number() OVER (ORDER BY customer_id) - 1 AS code
FROM (SELECT DISTINCT customer_id FROM c)
UNION ALL
SELECT 'product', product_id, row_number() OVER (ORDER BY product_id) - 1 FROM (SELECT DISTINCT product_id FROM c)
"""

_PANEL_PARTS_SQL = f"""
c AS ({CLEAN_ORDER_LINES_SQL}),
cal AS (SELECT CAST(unnest(generate_series(CAST(min(order_month) AS TIMESTAMP), CAST(max(order_month) AS TIMESTAMP),
                                           INTERVAL 1 MONTH)) AS DATE) AS order_month FROM c),
ce AS (SELECT customer_id, product_id, order_month, sum(quantity) AS q FROM c GROUP BY 1, 2, 3)
"""

DEMAND_PANEL_SQL = f"""
WITH {_PANEL_PARTS_SQL}
SELECT cu.customer_id, pr.product_id, CAST(year(cal.order_month) AS INTEGER) AS year,
       CAST(month(cal.order_month) AS INTEGER) AS month, CAST(coalesce(ce.q, 0) AS BIGINT) AS quantity,
       CAST(coalesce(ce.q, 0) > 0 AS INTEGER) AS ordered
FROM (SELECT DISTINCT customer_id FROM c) cu CROSS JOIN (SELECT DISTINCT product_id FROM c) pr CROSS JOIN cal
LEFT JOIN ce ON ce.customer_id = cu.customer_id AND ce.product_id = pr.product_id AND ce.order_month = cal.order_month
"""

OBSERVED_PAIR_PANEL_SQL = f"""
WITH {_PANEL_PARTS_SQL}
SELECT p.customer_id, p.product_id, CAST(year(cal.order_month) AS INTEGER) AS year,
       CAST(month(cal.order_month) AS INTEGER) AS month, CAST(coalesce(ce.q, 0) AS BIGINT) AS quantity,
       CAST(coalesce(ce.q, 0) > 0 AS INTEGER) AS ordered
FROM (SELECT DISTINCT customer_id, product_id FROM c) p CROSS JOIN cal
LEFT JOIN ce ON ce.customer_id = p.customer_id AND ce.product_id = p.product_id AND ce.order_month = cal.order_month
"""

DEMAND_SCORING_GRID_SQL = f"""
WITH d AS ({CUSTOMER_PRODUCT_CODES_SQL})
SELECT cu.value AS customer_id, pr.value AS product_id, cu.code AS customer_code, pr.code AS product_code,
       2025 AS year, 7 AS month
FROM (SELECT * FROM d WHERE kind = 'customer') cu CROSS JOIN (SELECT * FROM d WHERE kind = 'product') pr
"""

DEMAND_HOLDOUT_SPLIT_SQL = f"""
WITH p AS ({DEMAND_PANEL_SQL}), l AS (SELECT max(year * 12 + month) AS last FROM p)
SELECT p.*, CASE WHEN year * 12 + month > l.last - 3 THEN 'valid' ELSE 'train' END AS split,
       ordered = 1 AS quantity_row
FROM p CROSS JOIN l
"""


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.clean_order_lines(tables.order_lines(spark, data_dir))


def customer_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted dense codes for customers and products."""
    return ops.customer_product_codes(_clean(spark, data_dir))


def demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense customer x product x month panel."""
    return ops.demand_panel(_clean(spark, data_dir))


def observed_pair_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel limited to pairs that ever traded."""
    return ops.observed_pair_panel(_clean(spark, data_dir))


def demand_panel_sample(spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 42) -> DataFrame:
    """Ordered cells plus a weighted sample of empty cells."""
    return ops.demand_panel_sample(_clean(spark, data_dir), rate, seed)


def demand_scoring_grid(
    spark: SparkSession, data_dir: str, year: int = SCORING_YEAR, month: int = SCORING_MONTH
) -> DataFrame:
    """Every known customer x product for one month, with codes."""
    return ops.scoring_grid(ops.customer_product_codes(_clean(spark, data_dir)), year, month)


def demand_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows marked train or valid (last three months)."""
    clean = _clean(spark, data_dir)
    return ops.holdout_split(ops.demand_panel(clean), lines=ops.cells(clean))
