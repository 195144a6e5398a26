"""Volume model jobs: train the recurrent model, forecast per product, accept uploads, fine-tune."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast import workspace
from salescast.functions import round_half_even
from salescast.operators import metrics as mops
from salescast.operators import orders as oops
from salescast.operators import series as sops
from salescast.operators import volume_model as vm
from salescast.plans.orders import latest_upload
from salescast.plans.stores import store_root
from salescast.sources import files, tables

TARGET_YEAR = 2025
TARGET_MONTH = 12
TRAIN_EPOCHS = 100
TRAIN_RATE = 0.001
FINETUNE_EPOCHS = 40
FINETUNE_RATE = 0.0005


def _model_dir(spark, data_dir, root):
    return os.path.join(store_root(spark, data_dir, root), "models", "volume_model")


def _dataset_dir(spark, data_dir, root):
    return os.path.join(store_root(spark, data_dir, root), "order_dataset")


def _new_version(folder: str) -> str:
    import datetime as dt
    import uuid

    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(folder, f"v{stamp}-{uuid.uuid4().hex[:6]}")


def current_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean order lines of the accepted-upload dataset (fine-tuning), else of the stored table."""
    versions = workspace.finished_folders(spark, _dataset_dir(spark, data_dir, root))
    if versions:
        return spark.read.parquet(versions[-1])
    return oops.clean_order_lines(tables.order_lines(spark, data_dir))


def _train_and_save(spark, clean, model_dir, params=None, epochs=TRAIN_EPOCHS, rate=TRAIN_RATE):
    monthly = oops.monthly_product_volume(clean)
    windows = sops.training_windows(sops.scaled_monthly_volume(monthly))
    trained, log = vm.train(spark, windows, params=params, epochs=epochs, rate=rate)
    path = _new_version(model_dir)
    vm.save(spark, trained, path)
    return trained, log, windows


def volume_model_training(spark: SparkSession, data_dir: str, root: str | None = None,
                          epochs: int = TRAIN_EPOCHS, rate: float = TRAIN_RATE) -> DataFrame:
    """Train the shared recurrent model on every product's windows; save a new weights version.

    One row per epoch: training windows and the full-batch MSE in scaled units. Without
    windows nothing is trained and there is no row.
    """
    schema = "epoch int, windows bigint, loss double"
    clean = oops.clean_order_lines(tables.order_lines(spark, data_dir))
    windows = sops.training_windows(sops.scaled_monthly_volume(oops.monthly_product_volume(clean)))
    if windows.isEmpty():
        return spark.createDataFrame([], schema)
    _, log, _ = _train_and_save(spark, clean, _model_dir(spark, data_dir, root), epochs=epochs, rate=rate)
    return spark.createDataFrame([(i, log.rows, float(loss)) for i, loss in enumerate(log.losses, 1)], schema)


def _load_or_train(spark, data_dir, root, clean):
    versions = workspace.finished_folders(spark, _model_dir(spark, data_dir, root))
    if versions:
        return vm.load(spark, versions[-1])
    params, _, _ = _train_and_save(spark, clean, _model_dir(spark, data_dir, root))
    return params


def _model_forecast(spark: SparkSession, params: dict, seeds: DataFrame, horizon: DataFrame) -> DataFrame:
    """Recursive forecast of each product with a seed window, back in units."""
    steps = horizon.groupBy("product_id").agg(F.array_sort(F.collect_list("forecast_month")).alias("months"))
    scaled = vm.rollout(spark, params, seeds.join(steps, "product_id"))
    span = (F.col("max_quantity") - F.col("min_quantity")).cast("double")
    units = F.col("scaled") * F.when(span == 0, 1.0).otherwise(span) + F.col("min_quantity")
    return scaled.join(seeds.select("product_id", "min_quantity", "max_quantity"), "product_id").select(
        "product_id", "forecast_month", round_half_even(units).cast("bigint").alias("quantity"), F.lit("model").alias("method"),
    )


def product_volume_forecast(spark: SparkSession, data_dir: str, year: int = TARGET_YEAR, month: int = TARGET_MONTH,
                            root: str | None = None) -> DataFrame:
    """Monthly units per product to a target month: recurrent model where a seed window exists.

    Products with fewer than six observed months take the mean (or the 150 default). The
    forecast and its per-product and grand totals are written as the job's output.
    """
    clean = oops.clean_order_lines(tables.order_lines(spark, data_dir))
    products = tables.products(spark, data_dir)
    monthly = oops.monthly_product_volume(clean)
    scaled = sops.scaled_monthly_volume(monthly)
    seeds = sops.seed_windows(scaled)
    horizon = sops.forecast_horizon(monthly, sops.product_universe(monthly, products), year, month)
    params = _load_or_train(spark, data_dir, root, clean)
    model_rows = _model_forecast(spark, params, seeds, horizon)
    forecast = sops.combine_with_fallback(model_rows, horizon, monthly, seeds)
    out = workspace.run_folder(spark, "product_volume_forecast", store_root(spark, data_dir, root))
    forecast.write.parquet(os.path.join(out, "forecast"))
    written = spark.read.parquet(os.path.join(out, "forecast"))
    sops.forecast_summary(written).write.parquet(os.path.join(out, "summary"))
    return written


def volume_forecast_backtest(spark: SparkSession, data_dir: str, months: int = 3, epochs: int = TRAIN_EPOCHS,
                             rate: float = TRAIN_RATE) -> DataFrame:
    """Forecast the last ``months`` months from the ones before, beside what was really ordered.

    Scaling, training windows, seeds and means use earlier months only, and the network is
    trained anew and not saved, so later orders cannot leak into the forecast. ``naive`` is the
    product's last observed quantity before the forecast. Products with fewer than six
    earlier months get their mean, as do all when there is nothing to train on.
    """
    workspace.ensure_checkpoint_dir(spark)
    monthly = oops.monthly_product_volume(oops.clean_order_lines(tables.order_lines(spark, data_dir))).checkpoint()
    last = F.lit(monthly.agg(F.max("order_month")).first()[0]).cast("date")
    past = monthly.where(F.col("order_month") <= F.add_months(last, -months))
    ahead = F.explode(F.transform(F.sequence(F.lit(1 - months), F.lit(0)), lambda i: F.add_months(last, i)))
    horizon = past.select("product_id").distinct().select("product_id", ahead.alias("forecast_month"))
    scaled = sops.scaled_monthly_volume(past)
    windows, seeds = sops.training_windows(scaled), sops.seed_windows(scaled)
    if windows.isEmpty():
        seeds = seeds.limit(0)
        params = vm.init_params(0)
    else:
        params, _ = vm.train(spark, windows, epochs=epochs, rate=rate)
    forecast = sops.combine_with_fallback(_model_forecast(spark, params, seeds, horizon), horizon, past, seeds)
    naive = past.groupBy("product_id").agg(F.max_by("quantity", "order_month").alias("naive"))
    actual = monthly.select("product_id", F.col("order_month").alias("forecast_month"), F.col("quantity").alias("actual"))
    rows = forecast.withColumnRenamed("quantity", "forecast").join(naive, "product_id").join(actual, ["product_id", "forecast_month"], "left")
    return rows.select("product_id", "forecast_month", "forecast", "naive", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"), "method")


def validate_upload(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, rejected lines with reasons) of an order upload, read by the fixed schema."""
    fixed = files.fixed_order_columns(raw)
    return oops.clean_order_lines(fixed, ("received_at",)), oops.rejected_order_lines(fixed)


def replace_dataset(spark: SparkSession, upload: DataFrame, data_dir: str, root: str | None = None) -> DataFrame:
    """Validate an upload; only when it has clean lines does it become the forecasting dataset.

    Rejected lines go to a quarantine folder. One row: raw, clean and rejected line counts
    and whether the dataset was replaced. The new dataset is written to a new version
    folder, so a failed write never leaves a half-replaced dataset.
    """
    base = store_root(spark, data_dir, root)
    run = workspace.run_folder(spark, "order_upload_validation", base)
    staged = os.path.join(run, "staged")
    files.fixed_order_columns(upload).write.parquet(staged)
    raw = spark.read.parquet(staged)
    clean, rejected = validate_upload(raw)
    rejected.write.parquet(os.path.join(run, "rejected"))
    counts = raw.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    n_rejected = spark.read.parquet(os.path.join(run, "rejected")).count()
    n_clean = counts - n_rejected
    replaced = n_clean > 0
    if replaced:
        clean.drop("received_at").write.parquet(_new_version(_dataset_dir(spark, data_dir, root)))
    return spark.createDataFrame(
        [(counts, n_clean, n_rejected, replaced)],
        "raw_lines bigint, clean_lines bigint, rejected_lines bigint, replaced boolean",
    )


def validated_order_replace(spark: SparkSession, data_dir: str, batch_id: int | None = None,
                            root: str | None = None) -> DataFrame:
    """The forecasting dataset after upload ``batch_id`` (default: the latest) was offered.

    An upload with a clean line becomes the dataset, repeats kept; after any other the
    dataset stays what it was: the clean lines received before that upload.
    """
    raw = tables.order_lines(spark, data_dir)
    b = latest_upload(raw) if batch_id is None else batch_id
    upload = raw.where(F.col("batch_id") == b)
    if replace_dataset(spark, upload, data_dir, root).first()["replaced"]:
        dataset = current_orders(spark, data_dir, root)
    else:
        began = upload.agg(F.min("received_at")).first()[0]
        dataset = oops.clean_order_lines(raw.where(F.col("received_at") < F.lit(began)))
    return dataset.select("customer_id", "product_id", "order_time", "order_month", "quantity", "batch_id")


def _largest_upload(raw: DataFrame) -> int:
    """Batch id of the upload with most lines: the load that brings whole years, not one month."""
    row = raw.groupBy("batch_id").count().orderBy(F.col("count").desc(), "batch_id").first()
    if row is None:
        raise ValueError("order_lines has no upload")
    return int(row["batch_id"])


def volume_model_finetune(spark: SparkSession, data_dir: str, batch_id: int | None = None, root: str | None = None,
                          epochs: int = FINETUNE_EPOCHS, rate: float = FINETUNE_RATE) -> DataFrame:
    """Validate an upload, make it the dataset, continue training on it, report errors.

    ``batch_id`` names the upload (default: the largest, since training needs at least ten
    months of a product). An upload without a clean line changes nothing and gives no row.
    Warm-starts from the saved weights (fresh weights when none exist) with a fresh
    optimizer. Errors are in-sample, on the training windows, in scaled units; rows
    processed counts the clean lines.
    """
    raw = tables.order_lines(spark, data_dir)
    b = _largest_upload(raw) if batch_id is None else batch_id
    accepted = replace_dataset(spark, raw.where(F.col("batch_id") == b), data_dir, root).first()
    if not accepted["replaced"]:
        return spark.createDataFrame([], "mse double, mae double, rmse double, rows_processed bigint")
    clean = current_orders(spark, data_dir, root)
    versions = workspace.finished_folders(spark, _model_dir(spark, data_dir, root))
    start = vm.load(spark, versions[-1]) if versions else None
    params, _, windows = _train_and_save(spark, clean, _model_dir(spark, data_dir, root), start, epochs, rate)
    workspace.ship_package(spark)
    bc = spark.sparkContext.broadcast(vm.flatten(params))

    def errors(batches):
        import numpy as np
        import pandas as pd

        p = vm.unflatten(bc.value)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            w = np.stack(pdf["window"].to_numpy()).astype(np.float64)
            y, _ = vm.forward(p, w)
            yield pd.DataFrame({"err": y - pdf["target"].to_numpy(dtype=np.float64)})

    err = windows.select("window", "target").mapInPandas(errors, "err double")
    m = mops.regression_metrics(err).first()
    return spark.createDataFrame(
        [(m["mse"], m["mae"], m["rmse"], int(accepted["clean_lines"]))],
        "mse double, mae double, rmse double, rows_processed bigint",
    )
