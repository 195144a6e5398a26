"""Is the deal model still reliable? Drift of its inputs and calibration of its probabilities."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast import workspace
from salescast.operators.features import unpivot_numeric
from salescast.operators.ranking import running_sum_below


def _value_counts(new: DataFrame, old: DataFrame) -> DataFrame:
    """Per (feature, value): how often it occurs on each side, as counts and as shares."""
    sides = new.withColumn("is_new", F.lit(True)).unionByName(old.withColumn("is_new", F.lit(False)))
    counts = sides.groupBy("feature", "value").agg(
        F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("old")
    )
    totals = counts.groupBy("feature").agg(F.sum("new").alias("all_new"), F.sum("old").alias("all_old"))
    return counts.join(F.broadcast(totals), "feature").withColumn(
        "excess", F.try_divide("new", "all_new") - F.try_divide("old", "all_old")
    )


def _text_values(df: DataFrame, features: list[str]) -> DataFrame:
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features]
    return df.select(F.inline(F.array(*values))).where("value is not null")


def feature_drift(new: DataFrame, old: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """How far the values of each feature in ``new`` lie from those in ``old``, from 0 to 1.

    For numbers the largest gap between the two cumulative shares (Kolmogorov-Smirnov), for
    categories half the summed difference of shares (total variation). Nulls and NaN are left
    out; ``distance`` is null where a side has no value. Equal values are counted before they are
    ordered, and the running sum over them is split by ranges, so no task holds a whole feature.
    """
    spark = new.sparkSession
    numbers = lambda df: unpivot_numeric(df, numeric).where(~F.isnan("value"))
    placed = running_sum_below(_value_counts(numbers(new), numbers(old)), "feature", "value", "excess")
    sizes = [F.first("all_new").alias("new_values"), F.first("all_old").alias("old_values")]
    found = placed.groupBy("feature").agg(*sizes, F.max(F.abs(F.col("_below") + F.col("excess"))).alias("distance"))
    levels = _value_counts(_text_values(new, categorical), _text_values(old, categorical))
    found = found.unionByName(levels.groupBy("feature").agg(*sizes, (F.sum(F.abs("excess")) / 2).alias("distance")))
    features = spark.createDataFrame([(f,) for f in numeric + categorical], "feature string")
    both = (F.col("new_values") > 0) & (F.col("old_values") > 0)
    return features.join(found, "feature", "left").select(
        "feature",
        F.coalesce("new_values", F.lit(0)).alias("new_values"),
        F.coalesce("old_values", F.lit(0)).alias("old_values"),
        F.when(both, F.least("distance", F.lit(1.0))).alias("distance"),
    )


def calibrated_probabilities(scored: DataFrame) -> DataFrame:
    """Per model version and distinct probability, how often such deals were really won.

    ``scored`` has ``model_version``, ``probability`` and ``outcome`` (1: won). The corrected value
    is the least-squares fit among functions that never fall as the probability rises. Each
    version has a fit of its own; versions are few, one for each training.
    """
    workspace.ensure_checkpoint_dir(scored.sparkSession)
    counts = scored.groupBy("model_version", "probability").agg(
        F.count("*").alias("predictions"), F.count_if(F.col("outcome") == 1).alias("won")
    )
    counts = counts.withColumns(
        {"share": F.col("won") / F.col("predictions"), "weight": F.col("predictions").cast("double")}
    ).checkpoint()
    fit = IsotonicRegression(featuresCol="probability", labelCol="share", weightCol="weight", predictionCol="calibrated")
    fitted = []
    for (version,) in counts.select("model_version").distinct().collect():
        rows = counts.where(F.col("model_version").eqNullSafe(F.lit(version)))
        fitted.append(fit.fit(rows).transform(rows))
    if not fitted:
        fitted = [counts.withColumn("calibrated", F.lit(None).cast("double"))]
    return reduce(DataFrame.unionByName, fitted).select("model_version", "probability", "predictions", "won", "calibrated")
