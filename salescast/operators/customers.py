"""Customer accounts: reorder rhythm, and order volume beside the mood of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators.orders import dedupe_order_lines


def refill_due(clean: DataFrame) -> DataFrame:
    """When each customer is due to reorder each product, judged by their own order days.

    One row per pair with at least two order days: ``usual_gap`` is the median number of days
    between neighbouring order days, ``days_late`` the days since the last one beyond that gap
    (negative: not due yet), counted up to the latest order day of all. A pair gathers its distinct
    days only, so however many lines it has, it holds at most one value for each calendar day.
    """
    day = F.to_date("order_time")
    today = clean.agg(F.max(day).alias("today"))
    pairs = clean.groupBy("customer_id", "product_id").agg(F.array_sort(F.collect_set(day)).alias("days"))
    pairs = pairs.withColumn("order_days", F.size("days").cast("bigint")).where("order_days >= 2")
    later, earlier = F.slice("days", F.lit(2), F.size("days")), F.slice("days", F.lit(1), F.size("days") - 1)
    pairs = pairs.withColumn("gaps", F.array_sort(F.zip_with(later, earlier, F.date_diff)))
    middle = lambda shift: F.get("gaps", F.floor((F.size("gaps") - shift) / 2).cast("int"))
    last = F.element_at("days", -1)
    return (
        pairs.withColumn("usual_gap", (middle(1) + middle(0)) / F.lit(2.0))
        .crossJoin(F.broadcast(today))
        .select(
            "customer_id", "product_id", "order_days", last.alias("last_order"), "usual_gap",
            (F.date_diff("today", last) - F.col("usual_gap")).alias("days_late"),
        )
    )


def account_review(clean: DataFrame, texts: DataFrame) -> DataFrame:
    """Units of the last three months and the three before, beside the sentiment of messages.

    ``clean`` has ``received_at``; ``texts`` has ``customer_id``, ``text_id``, ``submitted_at`` and
    ``sentiment`` (null where unknown). Months are counted back from the latest order month of all
    customers. Re-sent lines count once; only the six months that matter are searched for them.
    """
    customers = clean.where("customer_id is not null").groupBy("customer_id").agg(F.max("order_month").alias("month"))
    latest = F.broadcast(customers.agg(F.max("month").alias("latest")))
    recent = clean.crossJoin(latest).where(F.col("order_month") >= F.add_months("latest", -5)).drop("latest")
    is_new = F.col("order_month") >= F.add_months("latest", -2)
    units = dedupe_order_lines(recent).crossJoin(latest).groupBy("customer_id").agg(
        F.sum(F.when(is_new, F.col("quantity"))).alias("recent_units"),
        F.sum(F.when(~is_new, F.col("quantity"))).alias("previous_units"),
    )
    known = F.when(F.col("sentiment").isNotNull(), F.struct("submitted_at", "text_id", "sentiment"))
    moods = texts.where("customer_id is not null").groupBy("customer_id").agg(
        F.count("*").alias("texts"),
        F.count_if(F.col("sentiment") == "positive").alias("positive_texts"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_texts"),
        F.max(known)["sentiment"].alias("latest_sentiment"),
    )
    number = lambda name: F.coalesce(F.col(name).cast("bigint"), F.lit(0).cast("bigint")).alias(name)
    counts = ["recent_units", "previous_units", "texts", "positive_texts", "negative_texts"]
    rows = customers.select("customer_id").join(units, "customer_id", "left").join(moods, "customer_id", "full")
    return rows.select("customer_id", *map(number, counts), "latest_sentiment")
