"""Deal feature queries over the ``deals`` table: roles, labels, statistics and encoders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import features as ops
from salescast.sources import tables

# Numeric deal features in table order (the columns whose role is 'numeric').
DEAL_NUMERIC_FEATURES = [
    "target_price", "proposed_price", "price_discount_pct", "expected_order_volume", "hod_approval",
    "emails_sent", "emails_opened", "calls_made", "meetings_held", "avg_response_time_hours",
    "last_contact_age_days", "complaint_logged", "buying_trend_percent", "previous_orders", "inactive_flag",
    "overdue_payments", "license_expiry_days_left", "training_completed", "deal_age_days",
]
# Categorical deal features in table order.
DEAL_CATEGORICAL_FEATURES = ["vertical", "territory", "lead_source", "product_stage", "expected_frequency"]

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]

DEAL_LABEL_DISTRIBUTION_SQL = """
SELECT class, count(*) AS rows, count(*) / (SELECT count(*) FROM deals) AS share FROM deals GROUP BY class
"""

DEAL_CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT class, count(*) AS rows FROM deals GROUP BY class)
SELECT class, rows, CAST((SELECT sum(rows) FROM c) AS DOUBLE) / ((SELECT count(*) FROM c) * rows) AS weight FROM c
"""

DEAL_FEATURE_MEDIANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, count({f}) AS non_null, median(CAST({f} AS DOUBLE)) AS median FROM deals"
    for f in DEAL_NUMERIC_FEATURES
)

DEAL_STANDARDIZED_FEATURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, count({f}) AS non_null, avg(CAST({f} AS DOUBLE)) AS mean, "
    f"stddev_pop(CAST({f} AS DOUBLE)) AS stddev, "
    f"CASE WHEN coalesce(stddev_pop(CAST({f} AS DOUBLE)), 0) = 0 THEN 1.0 "
    f"ELSE stddev_pop(CAST({f} AS DOUBLE)) END AS divisor FROM deals"
    for f in DEAL_NUMERIC_FEATURES
)

DEAL_MEDIAN_IMPUTATION_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(f"coalesce(median(CAST({f} AS DOUBLE)), 0) AS {f}" for f in DEAL_NUMERIC_FEATURES)
    + " FROM deals)\nSELECT d.lead_id, "
    + ", ".join(f"coalesce(CAST(d.{f} AS DOUBLE), m.{f}) AS {f}" for f in DEAL_NUMERIC_FEATURES)
    + ", d.class FROM deals d CROSS JOIN m"
)

DEAL_ONE_HOT_FEATURES_SQL = (
    "WITH l AS ("
    + "\nUNION\n".join(f"SELECT DISTINCT '{f}' AS feature, {f} AS level FROM deals" for f in DEAL_CATEGORICAL_FEATURES)
    + ")\nSELECT feature, level, CAST(row_number() OVER (PARTITION BY feature ORDER BY level ASC NULLS LAST) - 1 AS INTEGER)"
    " AS slot FROM l"
)

DEAL_CATEGORY_CODES_SQL = (
    "WITH l AS ("
    + "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, coalesce({f}, 'missing') AS value, loaded_at, lead_id FROM deals"
        for f in DEAL_CATEGORICAL_FEATURES
    )
    + "),\nf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feature, value ORDER BY loaded_at, lead_id) AS r"
    " FROM l) WHERE r = 1)\n"
    "SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY loaded_at, lead_id, value) - 1 AS code,"
    " loaded_at AS first_loaded_at FROM f"
)


def _deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.deals(spark, data_dir)


def deal_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per deals column with its normalised name and training role."""
    deals = _deals(spark, data_dir)
    roles = ops.column_roles(deals.schema)
    return spark.createDataFrame(
        [(r.position, r.column, r.name, r.role) for r in roles], "position int, column string, name string, role string"
    )


def deal_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per outcome class."""
    deals = _deals(spark, data_dir)
    return ops.label_distribution(deals, ops.label_column(deals))


def deal_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights."""
    deals = _deals(spark, data_dir)
    return ops.class_weights(deals, ops.label_column(deals))


def deal_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of every numeric feature."""
    deals = _deals(spark, data_dir)
    return ops.feature_medians(deals, ops.features_by_role(deals, "numeric"))


def approx_deal_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of every numeric feature."""
    deals = _deals(spark, data_dir)
    return ops.approx_quantiles(deals, ops.features_by_role(deals, "numeric"), QUANTILES)


def deal_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features with NULLs filled by the column median (0 for an empty column)."""
    deals = _deals(spark, data_dir)
    numeric = ops.features_by_role(deals, "numeric")
    label = ops.label_column(deals)
    filled = ops.impute_with_medians(deals, numeric, ops.feature_medians(deals, numeric))
    return filled.select("lead_id", *numeric, F.col(label).cast("int").alias("class"))


def deal_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and divisor per numeric feature."""
    deals = _deals(spark, data_dir)
    return ops.standardization(deals, ops.features_by_role(deals, "numeric"))


def deal_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slots per categorical feature."""
    deals = _deals(spark, data_dir)
    return ops.one_hot_levels(deals, ops.features_by_role(deals, "categorical"))


def deal_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-appearance codes per categorical feature."""
    deals = _deals(spark, data_dir)
    return ops.category_codes(deals, ops.features_by_role(deals, "categorical"))


def deal_train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Rows per class and side of the stratified 80/20 split."""
    deals = _deals(spark, data_dir)
    label = ops.label_column(deals)
    split = ops.train_test_split(deals, label, deals.columns, seed=seed)
    return split.groupBy(F.col(label).cast("int").alias("class"), "split").agg(F.count(F.lit(1)).alias("rows"))
