"""Customer demand jobs: train the two-part model, forecast a month, retrain after an upload."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast import workspace
from salescast.operators import demand as dops
from salescast.operators import demand_model
from salescast.operators import orders as oops
from salescast.operators.cell_boosting import BoostingSettings
from salescast.plans.orders import latest_upload
from salescast.plans.stores import model_store, store_root
from salescast.sources import files, tables

FORECAST_YEAR = 2025
FORECAST_MONTH = 7
HOLDOUT_MONTHS = 3


def customer_demand_training(spark: SparkSession, data_dir: str, root: str | None = None,
                             settings: BoostingSettings = BoostingSettings()) -> DataFrame:
    """Train both demand models on the dense panel and save them as one bundle; one row of counts."""
    clean = oops.clean_order_lines(tables.order_lines(spark, data_dir))
    trained = demand_model.train_demand_model(dops.cells(clean), model_store(spark, data_dir, root), settings)
    rows = [(0, 0, 0, 0)]
    if trained:
        _, panel, ordered = trained
        rows = [(panel.rows, ordered, panel.customers, panel.products)]
    return spark.createDataFrame(rows, "total_training_records bigint, ordered_records bigint, customers bigint, products bigint")


def customer_demand_forecast(spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR,
                             month: int = FORECAST_MONTH, root: str | None = None,
                             settings: BoostingSettings = BoostingSettings()) -> DataFrame:
    """Which customers order which products in a month, and how many units.

    Loads the current bundle once (training one if none exists), keeps pairs with a
    probability above 0.48, and writes the month's totals and the nested view of the first
    100 customers by id. Without any order there is nothing to forecast.
    """
    store = model_store(spark, data_dir, root)
    path = store.latest("demand_bundle")
    if path is None:
        clean = oops.clean_order_lines(tables.order_lines(spark, data_dir))
        trained = demand_model.train_demand_model(dops.cells(clean), store, settings)
        if trained is None:
            return spark.createDataFrame([], "customer_id string, product_id string, forecast_month date, predicted_quantity bigint")
        path = trained[0]
    pairs = demand_model.predict_demand(demand_model.load_demand_model(spark, path), year, month)
    out = workspace.run_folder(spark, "customer_demand_forecast", store_root(spark, data_dir, root))
    pairs.select("customer_id", "product_id", F.lit(dt.date(year, month, 1)).alias("forecast_month"), "predicted_quantity").write.parquet(os.path.join(out, "forecast"))
    result = spark.read.parquet(os.path.join(out, "forecast"))
    totals = result.agg(
        F.coalesce(F.sum("predicted_quantity"), F.lit(0)).cast("bigint").alias("total_units"),
        F.count_distinct("customer_id").alias("total_customers"),
    )
    files.write_csv_report(totals, os.path.join(out, "totals"))
    nested = result.groupBy("customer_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("product_id", "predicted_quantity")))).alias("products")
    ).orderBy("customer_id").limit(100)
    nested.coalesce(1).write.json(os.path.join(out, "first_customers"))
    return result


def merged_history(raw: DataFrame, batch_id: int) -> DataFrame:
    """Distinct orders of the history received before an upload plus the upload itself."""
    merged = oops.order_upload_merge(raw, batch_id)
    return merged.select(
        "customer_id", "product_id", "order_time", "quantity",
        F.trunc(F.to_date("order_time"), "month").alias("order_month"), F.lit(None).cast("bigint").alias("batch_id"),
    )


def customer_demand_retrain(spark: SparkSession, data_dir: str, batch_id: int | None = None,
                            root: str | None = None, settings: BoostingSettings = BoostingSettings()) -> DataFrame:
    """Merge upload ``batch_id`` (default: the latest) into history and retrain both models.

    The merged history is written first; codes are rebuilt from it, so new customers
    enter the panel. Models fitted on the panel's earlier months are scored on its last
    three months; models fitted on every month are saved as a new bundle version.
    """
    raw = tables.order_lines(spark, data_dir)
    b = latest_upload(raw) if batch_id is None else batch_id
    base = store_root(spark, data_dir, root)
    history_path = os.path.join(workspace.run_folder(spark, "customer_demand_retrain", base), "merged_history")
    merged_history(raw, b).write.parquet(history_path)
    merged = spark.read.parquet(history_path)
    trained = demand_model.train_demand_model(dops.cells(merged), model_store(spark, data_dir, root), settings, holdout=HOLDOUT_MONTHS)
    quality = demand_model.holdout_quality(spark, *trained[:2], HOLDOUT_MONTHS) if trained else (0.0, 0.0)
    return spark.createDataFrame(
        [(merged.count(), *quality)],
        "total_training_records bigint, order_prediction_accuracy double, quantity_mae double",
    )
