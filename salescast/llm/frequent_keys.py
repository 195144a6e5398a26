"""Joins by keys of which one may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than this share of the rows, so there are at most 1,000 such keys.
SHARE = 1000


def join_by_frequent_key(rows: DataFrame, table: DataFrame, key: str, value: str, spread_by: str) -> DataFrame:
    """``rows`` plus ``value`` from ``table`` (one row for each ``key``), null where it has none.

    Frequent keys get their value by broadcast. Their rows, and those without a key, are then
    spread over all tasks by ``spread_by``, while the others meet the table by their key. ``rows``
    is read twice and should be written down; ``_known``, ``_often`` and ``_part`` are names that it
    must not have.
    """
    limit = rows.count() // SHARE
    frequent = rows.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > limit + 1).select(key)
    often = frequent.join(table.select(key, F.col(value).alias("_often")), key, "left").withColumn("_known", F.lit(True))
    placed = rows.join(F.broadcast(often), key, "left")
    apart = F.col("_known").isNotNull() | F.col(key).isNull()
    placed = placed.withColumn("_part", F.when(apart, F.xxhash64(spread_by)).otherwise(F.xxhash64(key)))
    # A constant here would be folded into a filter, and the join left with the key alone.
    rest = table.select(key, value, F.xxhash64(key).alias("_part"))
    joined = placed.join(rest, [key, "_part"], "left")
    return joined.select(*rows.columns, F.coalesce("_often", value).alias(value))
