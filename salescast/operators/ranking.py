"""Exact order statistics per group without gathering a whole group in one task.

Medians count equal values first and find the middle by running counts over range partitions.
To select a number of rows, those near a target quantile are found in two passes: ``percentile_approx``
(a mergeable sketch) brackets the target rank, then only the rows inside the bracket are
ranked exactly, offset by the count of rows below it. The bracket holds about
``8 / accuracy`` of the group, so even a group holding a third of all rows is ranked on a
bounded slice. Groups of at most ``small_group`` rows are ranked whole.

The number of groups must be small (columns of a table, outcome classes): the per-group
bounds are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast import workspace

ACCURACY = 100_000
SMALL_GROUP = 50_000


def band_ranks(
    df: DataFrame,
    group: str,
    value: str,
    fraction: float,
    accuracy: int = ACCURACY,
    small_group: int = SMALL_GROUP,
) -> tuple[DataFrame, DataFrame]:
    """Rows of each group near its ``fraction`` quantile of ``value``, with exact 0-based ranks.

    Returns ``(band, stats)``: ``band`` holds the bracketed rows with ``_rank``; ``stats``
    holds per group ``_n`` (rows), ``_lo``/``_hi`` (the bracket, NULL when ranked whole)
    and ``_below`` (rows under the bracket). Rows under the bracket rank below every band
    row and rows over it rank above. ``value`` must be non-NULL.
    """
    margin = 8.0 / accuracy
    bounds = F.percentile_approx(value, [max(0.0, fraction - margin), min(1.0, fraction + margin)], accuracy)
    stats = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), bounds.alias("_b"))
    stats = stats.select(
        group,
        "_n",
        F.when(F.col("_n") > small_group, F.col("_b")[0]).alias("_lo"),
        F.when(F.col("_n") > small_group, F.col("_b")[1]).alias("_hi"),
    )
    tagged = df.join(F.broadcast(stats), group)
    below = (
        tagged.where(F.col("_lo").isNotNull() & (F.col(value) < F.col("_lo")))
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("_below"))
    )
    stats = stats.join(below, group, "left").withColumn("_below", F.coalesce("_below", F.lit(0)))
    in_band = tagged.where(F.col("_lo").isNull() | F.col(value).between(F.col("_lo"), F.col("_hi")))
    w = Window.partitionBy(group).orderBy(value)
    band = (
        in_band.drop("_n", "_lo", "_hi")
        .join(F.broadcast(stats.select(group, "_below")), group)
        .withColumn("_rank", F.row_number().over(w) - 1 + F.col("_below"))
        .drop("_below")
    )
    return band, stats


def exact_medians(long: DataFrame, group: str = "feature", value: str = "value") -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count).

    ``long`` holds non-NULL values only. Groups with no value do not appear. Equal values are
    counted before they are ordered, so a value that fills a column stays one row.
    """
    counts = long.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    placed = running_sum_below(counts, group, value, "_c")
    totals = placed.groupBy(group).agg(F.sum("_c").alias("_n"))
    holds = lambda rank: (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_c"))
    lower, upper = F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2)
    middle = placed.join(F.broadcast(totals), group).where(holds(lower) | holds(upper))
    return middle.groupBy(group).agg(
        F.first("_n").alias("non_null"),
        ((F.min(value) + F.max(value)) / 2).cast("double").alias("median"),
    )


def smallest_per_group(df: DataFrame, group: str, key: str, quota: DataFrame, fraction: float) -> DataFrame:
    """Flag (``_selected``) the ``quota._k`` rows with the smallest ``key`` in each group.

    ``fraction`` is the expected share selected (it places the bracket); ``key`` should be
    a near-unique number such as a hash, so equal keys only occur on identical rows.
    """
    band, stats = band_ranks(df, group, key, fraction)
    limits = stats.join(F.broadcast(quota), group).select(group, "_lo", "_hi", "_k")
    flagged_band = band.join(F.broadcast(limits.select(group, "_k")), group).withColumn(
        "_selected", F.col("_rank") < F.col("_k")
    ).drop("_rank", "_k")
    outside = (
        df.join(F.broadcast(limits), group)
        .where(F.col("_lo").isNotNull() & ~F.col(key).between(F.col("_lo"), F.col("_hi")))
        .withColumn("_selected", F.col(key) < F.col("_lo"))
        .drop("_lo", "_hi", "_k")
    )
    return flagged_band.unionByName(outside)


def running_sum_below(df: DataFrame, group: str, order: str, value: str, partitions: int | None = None) -> DataFrame:
    """Add ``_below``: the sum of ``value`` over rows of the same group with a smaller ``order``.

    ``df`` holds one row per (group, order). Rows are range-partitioned on (group, order);
    each partition sums locally and adds the totals of the same group in earlier
    partitions (per-partition totals are the only rows that reach the driver), so a
    group with millions of distinct ``order`` values is never held by one task.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    workspace.ensure_checkpoint_dir(spark)
    # Written down, because a second run of the same range partitioning may cut elsewhere.
    ranged = df.repartitionByRange(n, group, order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_pid", group).agg(F.sum(value).alias("_t")).collect()
    by_group: dict = {}
    for r in totals:
        by_group.setdefault(r[group], []).append((r["_pid"], r["_t"] or 0))
    offsets = []
    for g, parts in by_group.items():
        parts.sort()
        acc = 0
        for pid, t in parts:
            offsets.append((g, pid, float(acc)))
            acc += t
    schema = df.schema[group].dataType.simpleString()
    off = spark.createDataFrame(offsets, f"{group} {schema}, _pid int, _offset double")
    w = Window.partitionBy("_pid", group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(w), F.lit(0)))
    return local.join(F.broadcast(off), [group, "_pid"]).withColumn(
        "_below", F.col("_offset") + F.col("_local")
    ).drop("_pid", "_local", "_offset")
