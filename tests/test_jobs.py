"""End-to-end jobs with small tree and epoch counts: models train, save, reload and score."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F
from salescast.plans import deal_jobs, volume_jobs


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="salescast-store-")


def test_master_table_is_idempotent(spark, sf_dir, root):
    first = deal_jobs.deal_upload_ingest(spark, sf_dir, root=root).orderBy("cumulative_rows").collect()
    again = deal_jobs.deal_upload_ingest(spark, sf_dir, root=root).orderBy("cumulative_rows").collect()
    assert first == again
    assert first[-1].cumulative_rows == spark.read.parquet(f"{sf_dir}/deals.parquet").count()


def test_upload_without_a_clean_line_changes_nothing(spark, root, tmp_path):
    """The order lines are made up for the test."""
    rows = [("C1", "P1", "2024-01-05 10:00:00", 2.0, 1, "2024-02-01 00:00:00"),
            ("C1", "P1", "N/A", 2.0, 2, "2024-03-01 00:00:00"),
            ("C2", "P1", "2024-03-05 10:00:00", 3.0, 3, "2024-04-01 00:00:00")]
    lines = spark.createDataFrame(rows, "customer_id string, product_id string, order_date string, quantity double, "
                                        "batch_id bigint, received_at string")
    lines.select("customer_id", "product_id", "order_date", "quantity", F.col("order_date").alias("last_refill_date"),
                 "batch_id", F.to_timestamp("received_at").alias("received_at")
                 ).write.parquet(f"{tmp_path}/order_lines.parquet")
    kept = volume_jobs.validated_order_replace(spark, str(tmp_path), batch_id=2, root=root).collect()
    assert [(r.customer_id, r.batch_id) for r in kept] == [("C1", 1)]
    assert volume_jobs.volume_model_finetune(spark, str(tmp_path), batch_id=2, root=root).collect() == []
    assert volume_jobs.volume_model_training(spark, str(tmp_path), root=root).collect() == []
