"""The history report job: monthly units per product over a period, as a wide CSV with totals."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from salescast import workspace
from salescast.operators import orders as ops
from salescast.sources import files, tables

REPORT_START = dt.date(2023, 1, 1)
REPORT_END = dt.date(2024, 12, 31)


def historical_volume_report(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = REPORT_START,
    end: dt.date = REPORT_END,
    output: str | None = None,
) -> DataFrame:
    """Write the wide month x product report and product totals; return the report's cells.

    Lines are read with the fixed five-column order schema. The cells are an aggregate
    (months x products), so the pivot's column list and the single-file CSV are small
    whatever the size of the history.
    """
    raw = files.fixed_order_columns(tables.order_lines(spark, data_dir))
    lines = ops.report_lines(raw, start, end).persist()
    cells = ops.report_cells(lines)
    totals = ops.product_volume_totals(lines)
    out = output or workspace.run_folder(spark, "historical_volume_report")
    product_ids = sorted(r[0] for r in cells.select("product_id").distinct().collect())
    files.write_csv_report(ops.wide_report(cells, product_ids), os.path.join(out, "monthly_volume"))
    files.write_csv_report(totals.orderBy("product_id"), os.path.join(out, "product_totals"))
    lines.unpersist()
    return cells
