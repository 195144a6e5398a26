"""Model quality metrics as aggregations: accuracy, ROC AUC, weighted precision/recall/F1, errors.

Every metric is computed from small per-group aggregates (confusion counts, counts per
distinct score), so no group's rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions import round_half_even
from salescast.operators.ranking import running_sum_below


def _div(a: Column, b: Column) -> Column:
    """a / b, with 0 on division by zero."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def roc_auc(scored: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Chance a random positive outscores a random negative (ties half), per group.

    Rows are first counted per (group, distinct score); the count of negatives below each
    score is a range-partitioned running sum, so no group's scores sit in one task. NULL
    when a class is absent.
    """
    per_score = scored.groupBy(group, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("_neg"),
    )
    ranked = running_sum_below(per_score, group, score, "_neg")
    pairs = ranked.select(
        group, "_pos", "_neg", (F.col("_pos") * (F.col("_below") + F.col("_neg") * 0.5)).alias("_wins")
    )
    return pairs.groupBy(group).agg(
        F.when(
            (F.sum("_pos") > 0) & (F.sum("_neg") > 0),
            F.sum("_wins") / (F.sum("_pos").cast("double") * F.sum("_neg").cast("double")),
        ).alias("roc_auc")
    )


def binary_metrics(scored: DataFrame, group: str, prob: str = "probability", label: str = "outcome",
                   threshold: float = 0.5, digits: int = 4) -> DataFrame:
    """Count, accuracy and ROC AUC per group, rounded half to even."""
    hit = ((F.col(prob) >= threshold) == (F.col(label) == 1)).cast("double")
    acc = scored.groupBy(group).agg(F.count(F.lit(1)).alias("predictions"), F.avg(hit).alias("accuracy"))
    auc = roc_auc(scored, group, prob, label)
    return acc.join(auc, group, "left").select(
        group,
        "predictions",
        round_half_even("accuracy", digits).alias("accuracy"),
        round_half_even("roc_auc", digits).alias("roc_auc"),
    )


def weighted_metrics(scored: DataFrame, group: str, pred: str = "predicted", label: str = "outcome",
                     digits: int = 4) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 over classes 0 and 1, per group."""
    y, p = F.col(label) == 1, F.col(pred) == 1
    c = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((y & p).cast("long")).alias("tp"),
        F.sum((~y & p).cast("long")).alias("fp"),
        F.sum((y & ~p).cast("long")).alias("fn"),
        F.sum((~y & ~p).cast("long")).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    f1_1, f1_0 = _div(2 * p1 * r1, p1 + r1), _div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1

    def weighted(m0: Column, m1: Column) -> Column:
        return round_half_even(_div(m0 * s0 + m1 * s1, n), digits)

    return c.select(
        group,
        "rows",
        round_half_even(_div(tp + tn, n), digits).alias("accuracy"),
        weighted(p0, p1).alias("precision"),
        weighted(r0, r1).alias("recall"),
        weighted(f1_0, f1_1).alias("f1"),
    )


def regression_metrics(errors: DataFrame, err: str = "err") -> DataFrame:
    """MSE (6 places), MAE and RMSE (2 places) of an error column."""
    mse = F.avg(F.pow(F.col(err), 2))
    return errors.agg(
        F.count(F.lit(1)).alias("rows"),
        round_half_even(mse, 6).alias("mse"),
        round_half_even(F.avg(F.abs(err)), 2).alias("mae"),
        round_half_even(F.sqrt(mse), 2).alias("rmse"),
    )
