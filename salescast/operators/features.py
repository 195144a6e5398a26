"""Deal features: column roles, label handling, statistics and encoders fitted on rows.

Fitted statistics (medians, means, deviations, codes, one-hot levels) are small tables,
one row per feature or per (feature, level); applying them is a broadcast join or a
compiled expression per column.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.functions import uniform_hash
from salescast.operators.ranking import exact_medians, smallest_per_group

# Names that mark the label column when training, checked against each column in table order.
TRAINING_LABEL_NAMES = ["class", "target", "label", "outcome", "won", "status"]
# Label candidates when retraining, tried in this order, case-sensitively.
RETRAINING_LABEL_CANDIDATES = ["class", "deal_closed", "won", "target"]

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def normalize_name(name: str) -> str:
    """Strip, turn each run of non-word characters into ``_``, lower-case."""
    return re.sub(r"[^\w]+", "_", name.strip()).lower()


@dataclass(frozen=True)
class ColumnRole:
    position: int
    column: str
    name: str
    role: str


def column_roles(schema: T.StructType, match: str = "token", label: str | None = None) -> list[ColumnRole]:
    """Role of each column: label, identifier, numeric, categorical or other.

    The label is the first column, in table order, whose normalised name is a training
    label name. An identifier has ``id`` as one of its ``_``-separated tokens
    (``match="substring"`` tests for the substring instead). Exactly one label must exist;
    ``label`` names its column where the caller knows it.
    """
    roles: list[ColumnRole] = []
    label_seen = False
    for i, f in enumerate(schema.fields, start=1):
        name = normalize_name(f.name)
        is_id = ("id" in name.split("_")) if match == "token" else ("id" in name)
        if not label_seen and (f.name == label if label else name in TRAINING_LABEL_NAMES):
            role, label_seen = "label", True
        elif is_id:
            role = "identifier"
        elif isinstance(f.dataType, _INTEGRAL + _FRACTIONAL):
            role = "numeric"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        else:
            role = "other"
        roles.append(ColumnRole(i, f.name, name, role))
    if not label_seen:
        raise ValueError("no label column among " + ", ".join(TRAINING_LABEL_NAMES))
    return roles


def features_by_role(df: DataFrame, role: str) -> list[str]:
    return [r.column for r in column_roles(df.schema) if r.role == role]


def label_column(df: DataFrame) -> str:
    return next(r.column for r in column_roles(df.schema) if r.role == "label")


def retraining_label(df: DataFrame) -> str:
    """First present candidate among class, deal_closed, won, target (case-sensitive)."""
    for c in RETRAINING_LABEL_CANDIDATES:
        if c in df.columns:
            return c
    raise ValueError("no label among " + ", ".join(RETRAINING_LABEL_CANDIDATES))


def label_distribution(df: DataFrame, label: str = "class") -> DataFrame:
    """Rows and share per class, repeats counted."""
    counts = df.groupBy(F.col(label).cast("int").alias("class")).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "class", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def class_weights(df: DataFrame, label: str = "class") -> DataFrame:
    """Balanced weights n / (k * rows_c): rarer classes weigh more."""
    counts = df.groupBy(F.col(label).cast("int").alias("class")).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return counts.crossJoin(F.broadcast(totals)).select(
        "class", "rows", (F.col("_n") / (F.col("_k") * F.col("rows"))).cast("double").alias("weight")
    )


def unpivot_numeric(df: DataFrame, features: list[str]) -> DataFrame:
    """Long form (feature, value double) of the non-NULL numeric values."""
    long = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
        )
    )
    return long.where(F.col("value").isNotNull())


def _feature_frame(df: DataFrame, features: list[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _pos int")


def feature_medians(df: DataFrame, features: list[str]) -> DataFrame:
    """Exact median and non-NULL count per numeric feature; NULL median for an empty column."""
    med = exact_medians(unpivot_numeric(df, features))
    return (
        _feature_frame(df, features)
        .join(F.broadcast(med), "feature", "left")
        .select("feature", F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"), "median")
    )


def approx_quantiles(df: DataFrame, features: list[str], qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per feature: rank within ``n / accuracy`` of the target."""
    long = unpivot_numeric(df, features)
    est = long.groupBy("feature").agg(F.percentile_approx("value", qs, accuracy).alias("vals"))
    grid = _feature_frame(df, features).crossJoin(
        df.sparkSession.createDataFrame([(i, q) for i, q in enumerate(qs)], "_qi int, q double")
    )
    return grid.join(F.broadcast(est), "feature", "left").select(
        "feature", "q", F.col("vals")[F.col("_qi")].cast("double").alias("value")
    )


def impute_with_medians(df: DataFrame, features: list[str], medians: DataFrame) -> DataFrame:
    """Numeric features as double, a NULL replaced by its column median, or 0 when none."""
    row = medians.agg(*[F.max(F.when(F.col("feature") == f, F.col("median"))).alias(f) for f in features]).first()
    fills = {f: (row[f] if row is not None and row[f] is not None else 0.0) for f in features}
    return df.select(
        *[F.coalesce(F.col(f).cast("double"), F.lit(float(fills[f]))).alias(f) if f in fills else F.col(f)
          for f in df.columns]
    )


def standardization(df: DataFrame, features: list[str]) -> DataFrame:
    """Mean and population deviation per feature; divisor is 1 where the deviation is 0 or NULL."""
    long = unpivot_numeric(df, features)
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("non_null"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev")
    )
    return (
        _feature_frame(df, features)
        .join(F.broadcast(stats), "feature", "left")
        .select(
            "feature",
            F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
            "mean",
            "stddev",
            F.when(F.col("stddev").isNull() | (F.col("stddev") == 0), F.lit(1.0)).otherwise(F.col("stddev")).alias(
                "divisor"
            ),
        )
    )


def standardize_expr(feature: str, mean: float | None, divisor: float) -> Column:
    """(x - mean) / divisor; NULL stays NULL."""
    m = 0.0 if mean is None else float(mean)
    return ((F.col(feature).cast("double") - F.lit(m)) / F.lit(float(divisor))).alias(feature)


def category_codes(df: DataFrame, features: list[str], order_cols: tuple[str, str] = ("loaded_at", "lead_id")) -> DataFrame:
    """Codes by first appearance, rows ordered by ``order_cols`` then value; NULL is ``missing``.

    Each (feature, value) keeps the smallest (loaded_at, lead_id) of its rows; the rank
    runs over one feature's distinct values only.
    """
    t, k = order_cols
    long = df.select(
        t,
        k,
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit("missing")).alias("value"))
                      for c in features])
        ),
    )
    first = long.groupBy("feature", "value").agg(F.min(F.struct(t, k)).alias("_first"))
    from pyspark.sql import Window

    w = Window.partitionBy("feature").orderBy(F.col("_first")[t], F.col("_first")[k], F.col("value"))
    return first.select(
        "feature",
        "value",
        (F.row_number().over(w) - 1).cast("bigint").alias("code"),
        F.col("_first")[t].alias("first_loaded_at"),
    )


def one_hot_levels(df: DataFrame, features: list[str]) -> DataFrame:
    """Slots per feature: sorted distinct values, then one more slot for NULL when present."""
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in features]))
    )
    levels = long.groupBy("feature", "level").agg(F.lit(1).alias("_x")).drop("_x")
    from pyspark.sql import Window

    w = Window.partitionBy("feature").orderBy(F.col("level").asc_nulls_last())
    return levels.select("feature", "level", (F.row_number().over(w) - 1).cast("int").alias("slot"))


def split_quota(df: DataFrame, label: str, test_share: float = 0.2) -> DataFrame:
    """Test rows per class: ``ceil(share * n)`` in total, each class within 1 of its share.

    Classes get ``floor(share * n_c)`` and the remaining rows go to the classes with the
    largest remainders (ties by class). Without stratification (a class under 2 rows) the
    whole table is one group.
    """
    counts = df.groupBy(F.col(label).cast("int").alias("_class")).agg(F.count(F.lit(1)).alias("_nc")).collect()
    n = sum(r["_nc"] for r in counts)
    total = math.ceil(test_share * n - 1e-9)
    stratified = len(counts) > 0 and all(r["_nc"] >= 2 for r in counts)
    if not stratified:
        return df.sparkSession.createDataFrame([(0, total)], "_g int, _k bigint"), False
    base = {r["_class"]: int(math.floor(test_share * r["_nc"] + 1e-9)) for r in counts}
    rem = sorted(counts, key=lambda r: (-(test_share * r["_nc"] - base[r["_class"]]), r["_class"]))
    extra = total - sum(base.values())
    for r in rem[:extra]:
        base[r["_class"]] += 1
    return df.sparkSession.createDataFrame(list(base.items()), "_g int, _k bigint"), True


def train_test_split(df: DataFrame, label: str, key_cols: list[str], test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test'): a reproducible, stratified 80/20 split.

    Rows are ordered within their class by a hash of ``seed`` and ``key_cols`` (so the
    split does not depend on partitioning) and the first quota rows of each class go to
    test. The class counts behind the quota are a tiny aggregate.
    """
    quota, stratified = split_quota(df, label, test_share)
    group = F.col(label).cast("int") if stratified else F.lit(0)
    keyed = df.withColumn("_g", group).withColumn("_u", uniform_hash(*key_cols, seed=seed))
    flagged = smallest_per_group(keyed, "_g", "_u", quota, test_share)
    return flagged.withColumn("split", F.when(F.col("_selected"), F.lit("test")).otherwise(F.lit("train"))).drop(
        "_g", "_u", "_selected"
    )
