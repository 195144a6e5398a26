"""Order-history operators: cleaning, quarantine, de-duplication, merging and aggregates.

All operators are DataFrame -> DataFrame and use built-in expressions only. Aggregates
group on product or month keys, whose partial (map-side) aggregation collapses the hot
distributor's rows before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions import month_start, parse_order_time

ORDER_KEY = ["customer_id", "product_id", "order_time", "quantity"]
BROADCAST_ROWS = 2_000_000
CLEAN_COLUMNS = ["customer_id", "product_id", "order_time", "order_month", "quantity", "batch_id"]
RAW_COLUMNS = ["customer_id", "product_id", "order_date", "quantity", "last_refill_date", "batch_id", "received_at"]

# Quarantine reasons, in the order the checks run.
REJECT_REASONS = ["bad_date", "missing_customer", "missing_product", "missing_quantity", "non_positive_quantity"]


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; larger frames are left to the planner."""
    return F.broadcast(df) if df.count() <= limit else df


def reject_reason(raw: DataFrame) -> Column:
    """First failed check of a raw order line, NULL when the line is clean."""
    t = parse_order_time("order_date")
    q = F.col("quantity")
    return (
        F.when(t.isNull(), F.lit("bad_date"))
        .when(F.col("customer_id").isNull(), F.lit("missing_customer"))
        .when(F.col("product_id").isNull(), F.lit("missing_product"))
        .when(q.isNull() | F.isnan(q), F.lit("missing_quantity"))
        .when(q <= 0, F.lit("non_positive_quantity"))
    )


def tag_order_lines(raw: DataFrame) -> DataFrame:
    """Raw lines plus the parsed ``order_time`` and the quarantine ``reason`` (NULL if clean)."""
    return raw.withColumn("order_time", parse_order_time("order_date")).withColumn("reason", reject_reason(raw))


def clean_order_lines(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed, valid order lines; repeated rows stay repeated; ids kept exactly as stored.

    ``extra`` names raw columns to carry along (for example ``received_at``).
    """
    t = parse_order_time("order_date")
    q = F.col("quantity")
    ok = (
        t.isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
        & q.isNotNull()
        & ~F.isnan(q)
        & (q > 0)
    )
    return (
        raw.where(ok)
        .select(
            "customer_id",
            "product_id",
            t.alias("order_time"),
            q.cast("bigint").alias("quantity"),
            "batch_id",
            *extra,
        )
        .withColumn("order_month", month_start("order_time"))
        .select(*CLEAN_COLUMNS, *extra)
    )


def rejected_order_lines(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every raw line cleaning drops, unchanged, with the first reason it fails; ``extra`` columns come along."""
    return raw.select(*RAW_COLUMNS, *extra, reject_reason(raw).alias("reason")).where(F.col("reason").isNotNull())


def _midnight(day: dt.date) -> Column:
    """Start of a day as a zoneless timestamp; from text, so the session time zone plays no part."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def order_lines_in_period(
    clean: DataFrame, start: dt.date, end: dt.date, whole_end_day: bool = True
) -> DataFrame:
    """Lines with ``start <= order_time`` and before the day after ``end`` (or at most ``end`` 00:00)."""
    lo = _midnight(start)
    if whole_end_day:
        hi = F.col("order_time") < _midnight(end + dt.timedelta(days=1))
    else:
        hi = F.col("order_time") <= _midnight(end)
    return clean.where((F.col("order_time") >= lo) & hi)


def monthly_product_volume(clean: DataFrame) -> DataFrame:
    """Units and line count per product and month that has a line."""
    return clean.groupBy("product_id", "order_month").agg(
        F.sum("quantity").cast("bigint").alias("quantity"), F.count(F.lit(1)).alias("lines")
    )


def zero_filled_grid(cells: DataFrame, row_key: str, col_key: str, value: str) -> DataFrame:
    """Long form of a pivot: every ``row_key`` x every ``col_key`` seen in ``cells``, 0 where empty.

    ``cells`` is already aggregated (one row per pair), so both key lists are small; the
    column keys are broadcast to the row keys once their count is checked.
    """
    rows = cells.select(row_key).distinct()
    cols = cells.select(col_key).distinct()
    grid = rows.crossJoin(broadcast_if_small(cols))
    return (
        grid.join(cells.select(row_key, col_key, value), [row_key, col_key], "left")
        .select(row_key, col_key, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))
    )


def monthly_volume_pivot(clean: DataFrame) -> DataFrame:
    """Months with lines x products with lines, zero-filled (the pivot's cells in long form)."""
    monthly = monthly_product_volume(clean)
    return zero_filled_grid(monthly, "order_month", "product_id", "quantity")


def report_lines(raw: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The history report's looser rule: readable date in the period and a product id.

    Customer and quantity are not checked; NULL and NaN quantities add nothing.
    """
    t = parse_order_time("order_date")
    lo = _midnight(start)
    hi = _midnight(end + dt.timedelta(days=1))
    q = F.col("quantity")
    return raw.select(
        "product_id", t.alias("order_time"), F.when(~F.isnan(q), q).alias("quantity")
    ).where(F.col("order_time").isNotNull() & (F.col("order_time") >= lo) & (F.col("order_time") < hi)
            & F.col("product_id").isNotNull()).withColumn("order_month", month_start("order_time"))


def product_volume_totals(lines: DataFrame) -> DataFrame:
    """Total units and months with a counted line, per product (from ``report_lines``)."""
    return lines.groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).cast("bigint").alias("total_quantity"),
        F.count_distinct("order_month").alias("months"),
    )


def report_cells(lines: DataFrame) -> DataFrame:
    """Month x product cells of the history report, zero-filled (from ``report_lines``)."""
    cells = lines.groupBy("order_month", "product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity")
    )
    return zero_filled_grid(cells, "order_month", "product_id", "quantity")


def wide_report(cells: DataFrame, product_ids: list[str]) -> DataFrame:
    """One row per month, one integer column per product in the given (sorted) order."""
    return (
        cells.groupBy("order_month")
        .pivot("product_id", product_ids)
        .agg(F.first("quantity"))
        .fillna(0)
        .orderBy("order_month")
    )


def order_profile(clean: DataFrame) -> DataFrame:
    """One row: line count, first and last order time, distinct customers and products, last month."""
    return clean.agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("order_time").alias("first_order"),
        F.max("order_time").alias("last_order"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
    ).withColumn("last_month", month_start("last_order"))


def distinct_order_keys(clean: DataFrame) -> DataFrame:
    """Distinct customers, products, years and months with their line counts, in one pass."""
    kinds = F.array(
        F.struct(F.lit("customer").alias("kind"), F.col("customer_id").alias("value")),
        F.struct(F.lit("product").alias("kind"), F.col("product_id").alias("value")),
        F.struct(F.lit("year").alias("kind"), F.lpad(F.year("order_time").cast("string"), 4, "0").alias("value")),
        F.struct(F.lit("month").alias("kind"), F.month("order_time").cast("string").alias("value")),
    )
    return (
        clean.select(F.inline(kinds))
        .groupBy("kind", "value")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def customer_monthly_volume(clean: DataFrame) -> DataFrame:
    """Units and lines per customer, product, calendar year and month."""
    return clean.groupBy(
        "customer_id", "product_id", F.year("order_time").alias("year"), F.month("order_time").alias("month")
    ).agg(F.sum("quantity").cast("bigint").alias("quantity"), F.count(F.lit(1)).alias("lines"))


def dedupe_order_lines(clean: DataFrame) -> DataFrame:
    """One row per distinct order; batch and load time of the earliest-received copy.

    ``clean`` must carry ``received_at``. ``min`` over a (received_at, batch_id) struct
    picks the earliest copy and aggregates partially on the map side.
    """
    first = F.min(F.struct("received_at", "batch_id"))
    return (
        clean.groupBy(*ORDER_KEY)
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(
            *ORDER_KEY,
            month_start("order_time").alias("order_month"),
            F.col("first.batch_id").alias("batch_id"),
            F.col("first.received_at").alias("received_at"),
            "copies",
        )
    )


def upload_start(raw: DataFrame, batch_id: int) -> DataFrame:
    """One row: the earliest ``received_at`` of an upload."""
    return raw.where(F.col("batch_id") == F.lit(batch_id)).agg(F.min("received_at").alias("upload_start"))


def order_upload_merge(raw: DataFrame, batch_id: int) -> DataFrame:
    """Merge one upload into the history received before it; one row per distinct order.

    ``source`` is ``history`` when any copy was already in history; ``new_customer`` is
    true when the customer had no clean line in history. The upload's start time is a
    one-row aggregate, broadcast to the scan.
    """
    clean = clean_order_lines(raw, extra=("received_at",))
    start = upload_start(raw, batch_id)
    tagged = (
        clean.crossJoin(F.broadcast(start))
        .withColumn("in_history", F.col("received_at") < F.col("upload_start"))
        .withColumn("in_upload", F.col("batch_id") == F.lit(batch_id))
        .where(F.col("in_history") | F.col("in_upload"))
    )
    orders = tagged.groupBy(*ORDER_KEY).agg(F.max("in_history").alias("any_history"))
    known = tagged.where("in_history").select("customer_id").distinct().withColumn("known", F.lit(True))
    return orders.join(known, "customer_id", "left").select(
        *ORDER_KEY,
        F.when(F.col("any_history"), F.lit("history")).otherwise(F.lit("upload")).alias("source"),
        F.col("known").isNull().alias("new_customer"),
    )


def gap_filled_monthly_volume(clean: DataFrame) -> DataFrame:
    """Every month between each product's first and last sale, 0 where no line."""
    monthly = monthly_product_volume(clean)
    span = monthly.groupBy("product_id").agg(F.min("order_month").alias("lo"), F.max("order_month").alias("hi"))
    months = span.select(
        "product_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("order_month")
    )
    return months.join(monthly, ["product_id", "order_month"], "left").select(
        "product_id",
        "order_month",
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
        F.col("lines").isNotNull().alias("observed"),
    )


def approx_monthly_active_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per product and month.

    Sketches merge on the map side, so the hot distributor costs nothing extra.
    """
    return clean.groupBy("product_id", "order_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("active_customers")
    )


def customer_month_nested(clean: DataFrame, year: int, month: int, first_n: int = 100) -> DataFrame:
    """First ``first_n`` customers by id with a product -> units map for one month.

    ``total_units`` and ``total_customers`` cover every customer of the month, before the cut.
    The first ids are a distributed top-k over distinct customers; maps are built for
    those ``first_n`` customers only.
    """
    first_day = dt.date(year, month, 1)
    month_lines = clean.where(F.col("order_month") == F.lit(first_day))
    cells = month_lines.groupBy("customer_id", "product_id").agg(F.sum("quantity").alias("quantity"))
    totals = cells.agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_units"),
        F.count_distinct("customer_id").alias("total_customers"),
    )
    first_ids = cells.select("customer_id").distinct().orderBy("customer_id").limit(first_n)
    nested = cells.join(F.broadcast(first_ids), "customer_id").groupBy("customer_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("product_id", F.col("quantity").cast("bigint")))))
        .alias("products")
    )
    return nested.crossJoin(F.broadcast(totals)).select("customer_id", "products", "total_units", "total_customers")
