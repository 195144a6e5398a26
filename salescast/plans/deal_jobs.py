"""Deal jobs: train the win-probability model, score lead requests, keep the master table, retrain.

Each job reads the stored tables and keeps its state (master table, model versions,
metrics log, quarantine) under the per-dataset store, so jobs can be re-run or resumed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast import workspace
from salescast.operators import leads, models
from salescast.plans.stores import model_store, store_root
from salescast.sources import tables
from salescast.sources.uploads import read_deal_files


DEAL_UPLOAD_INGEST_SQL = """
WITH b AS (SELECT batch_id, count(*) AS rows, CAST(sum(CASE WHEN class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS won,
                  min(loaded_at) AS first_loaded_at FROM deals GROUP BY batch_id)
SELECT batch_id, rows, won, first_loaded_at,
       CAST(sum(rows) OVER (ORDER BY first_loaded_at, batch_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_rows
FROM b
"""


def current_deal_model(spark: SparkSession, data_dir: str, root: str | None) -> models.DealModel:
    store = model_store(spark, data_dir, root)
    path = store.latest("deal_model")
    if path is None:
        path, _ = models.train_deal_model(tables.deals(spark, data_dir), store)
    return models.DealModel.load(spark, path)


def deal_model_training(spark: SparkSession, data_dir: str, root: str | None = None,
                        settings: models.BoostingSettings = models.DEAL_BOOSTING) -> DataFrame:
    """Fit the win-probability pipeline on 80% of deals; holdout accuracy and ROC AUC.

    Saves the pipeline (preprocessing included) as a new version and appends a metrics
    record with model name, label and time.
    """
    store = model_store(spark, data_dir, root)
    metrics_log = os.path.join(store_root(spark, data_dir, root), "metrics", "deal_model")
    _, result = models.train_deal_model(tables.deals(spark, data_dir), store, settings, metrics_path=metrics_log)
    return result


def deal_batch_scoring(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Score every valid lead request with the current deal model (loaded once); quarantine the rest."""
    validated = leads.validate_requests(tables.lead_requests(spark, data_dir))
    quarantine = os.path.join(workspace.run_folder(spark, "deal_batch_scoring", store_root(spark, data_dir, root)),
                              "invalid_requests")
    leads.invalid_requests(validated).write.parquet(quarantine)
    model = current_deal_model(spark, data_dir, root)
    return models.score_leads(model, leads.valid_leads(validated))


def upload_order(deals: DataFrame) -> DataFrame:
    """Uploads in load order: (batch_id, first_loaded_at, load_rank), ties by batch id.

    The rank runs over one aggregated row per upload, never over deal rows.
    """
    first = deals.groupBy("batch_id").agg(F.min("loaded_at").alias("first_loaded_at"))
    w = Window.orderBy("first_loaded_at", "batch_id")
    return first.withColumn("load_rank", F.row_number().over(w))


def write_master(deals: DataFrame, master: str, part: str = "all") -> None:
    """Append uploads to the master table, one partition per batch and part of it.

    Dynamic partition overwrite makes each part replace its own partition, so a replayed
    upload adds nothing and a crashed write can simply be run again. Uploads that arrive
    in pieces need a ``part`` name for each piece.
    """
    (deals.withColumn("part", F.lit(part)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", "part").parquet(master))


def read_master(spark: SparkSession, master: str) -> DataFrame:
    """The master table; Spark reads folder names as int where they fit, so the id is cast back."""
    return spark.read.parquet(master).drop("part").withColumn("batch_id", F.col("batch_id").cast("bigint"))


def import_deal_files(spark: SparkSession, folder: str, master: str) -> DataFrame:
    """Append every deal file under ``folder`` to the ``master`` table once, and return the table.

    A file that comes again, or after a crash, replaces its own rows.
    """
    write_master(read_deal_files(spark, folder), master)
    return read_master(spark, master)


def master_summary(master: DataFrame) -> DataFrame:
    """Per batch in the master: rows, won, first load time and the cumulative size in load order.

    The running total runs over one aggregated row per upload, never over deal rows.
    """
    per = master.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("class") == 1).cast("long")).alias("won"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    w = Window.orderBy("first_loaded_at", "batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("cumulative_rows", F.sum("rows").over(w))


def _master_path(spark: SparkSession, data_dir: str, root: str | None) -> str:
    return os.path.join(store_root(spark, data_dir, root), "deal_master")


def deal_upload_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply every deal upload to the master table exactly once; summarise it per batch."""
    master = _master_path(spark, data_dir, root)
    write_master(tables.deals(spark, data_dir), master)
    return master_summary(read_master(spark, master)).select(
        "batch_id", "rows", "won", "first_loaded_at", "cumulative_rows"
    )


def _latest_batch(deals: DataFrame) -> int:
    row = upload_order(deals).orderBy(F.col("load_rank").desc()).first()
    if row is None:
        raise ValueError("deals has no upload")
    return int(row["batch_id"])


def deal_model_retrain_upload(spark: SparkSession, data_dir: str, batch_id: int | None = None,
                              root: str | None = None, trees: int = models.FOREST_TREES) -> DataFrame:
    """Append upload ``batch_id`` (default: the latest) and everything loaded before it, then retrain.

    The balanced forest is saved with its preprocessing as a new version; earlier
    versions stay as backups.
    """
    deals = tables.deals(spark, data_dir)
    b = _latest_batch(deals) if batch_id is None else batch_id
    order = upload_order(deals)
    rank = order.where(F.col("batch_id") == b).select("load_rank")
    upto = order.crossJoin(F.broadcast(rank.withColumnRenamed("load_rank", "_r"))).where(
        F.col("load_rank") <= F.col("_r")
    ).select("batch_id")
    master = _master_path(spark, data_dir, root)
    write_master(deals.join(F.broadcast(upto), "batch_id").select(*deals.columns), master)
    current = read_master(spark, master).join(F.broadcast(upto), "batch_id").select(*deals.columns)
    _, result = models.retrain_deal_forest(current, model_store(spark, data_dir, root), trees=trees)
    return result


def deal_model_weekly_retrain(spark: SparkSession, data_dir: str, root: str | None = None,
                              trees: int = models.FOREST_TREES) -> DataFrame:
    """Scheduled retraining on every deal row, appending nothing; no row when there are no deals.

    Meant for a weekly trigger (Sundays 02:00) from the cluster's scheduler.
    """
    deals = tables.deals(spark, data_dir)
    schema = "accuracy double, precision double, recall double, f1 double, total_samples bigint"
    if deals.isEmpty():
        return spark.createDataFrame([], schema)
    _, result = models.retrain_deal_forest(deals, model_store(spark, data_dir, root), trees=trees)
    return result
