"""Lead request validation, logged-score labels and prediction quality per model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast import workspace
from salescast.functions import deal_verdict, round_half_even
from salescast.operators import leads, metrics
from salescast.sources import tables


def _validation_sql() -> str:
    checks = []
    for name, kind in leads.LEAD_FIELDS:
        t = f"json_type(b, '$.{name}')"
        s = f"json_extract_string(b, '$.{name}')"
        if kind == "string":
            ok = f"{t} = 'VARCHAR'"
        elif kind == "double":
            ok = (f"({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR ({t} = 'VARCHAR' AND "
                  f"regexp_full_match(trim({s}, ' '), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')))")
        else:
            ok = (f"({t} IN ('BIGINT', 'UBIGINT') OR ({t} = 'DOUBLE' AND "
                  f"CAST({s} AS DOUBLE) = floor(CAST({s} AS DOUBLE))) OR "
                  f"({t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?\\d+')))")
        checks.append(f"CASE WHEN {ok} THEN NULL ELSE '{name}' END")
    field_list = ", ".join(checks)
    return f"""
WITH j AS (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '[]' END AS b FROM lead_requests),
r AS (SELECT *, json_type(b) = 'OBJECT' AS obj FROM j)
SELECT request_id, received_at,
       CASE WHEN obj AND json_type(b, '$.lead_id') = 'VARCHAR' THEN json_extract_string(b, '$.lead_id') END
         AS lead_id,
       len(errors) = 0 AS valid, errors
FROM (SELECT *, CASE WHEN obj THEN list_filter([{field_list}], lambda x: x IS NOT NULL) ELSE ['body'] END AS errors
      FROM r)
"""


LEAD_REQUEST_VALIDATION_SQL = _validation_sql()

DEAL_SCORE_LABELS_SQL = """
SELECT prediction_id, lead_id, model_version,
       CASE WHEN probability >= 0.5 THEN 'Likely to Close' ELSE 'Unlikely to Close' END AS prediction,
       round_even(probability, 4) AS score
FROM prediction_log
"""

SCORED_OUTCOMES_SQL = """
WITH o AS (SELECT lead_id, min(class) AS outcome FROM deals GROUP BY lead_id HAVING min(class) = max(class))
SELECT p.model_version, p.probability, o.outcome FROM prediction_log p JOIN o USING (lead_id)
"""

DEAL_PREDICTION_METRICS_SQL = f"""
WITH s AS ({SCORED_OUTCOMES_SQL}),
a AS (SELECT model_version, count(*) AS predictions,
             avg(CASE WHEN (probability >= 0.5) = (outcome = 1) THEN 1.0 ELSE 0.0 END) AS accuracy FROM s GROUP BY 1),
u AS (SELECT p.model_version,
             avg(CASE WHEN p.probability > n.probability THEN 1.0 WHEN p.probability = n.probability THEN 0.5
                      ELSE 0.0 END) AS roc_auc
      FROM s p JOIN s n ON p.model_version = n.model_version AND p.outcome = 1 AND n.outcome = 0 GROUP BY 1)
SELECT a.model_version, a.predictions, round_even(a.accuracy, 4) AS accuracy, round_even(u.roc_auc, 4) AS roc_auc
FROM a LEFT JOIN u USING (model_version)
"""

DEAL_PREDICTION_WEIGHTED_METRICS_SQL = f"""
WITH s AS ({SCORED_OUTCOMES_SQL}),
c AS (SELECT model_version, count(*) AS n,
             sum(CASE WHEN outcome = 1 AND probability >= 0.5 THEN 1 ELSE 0 END) AS tp,
             sum(CASE WHEN outcome = 0 AND probability >= 0.5 THEN 1 ELSE 0 END) AS fp,
             sum(CASE WHEN outcome = 1 AND probability < 0.5 THEN 1 ELSE 0 END) AS fn,
             sum(CASE WHEN outcome = 0 AND probability < 0.5 THEN 1 ELSE 0 END) AS tn FROM s GROUP BY 1),
m AS (SELECT *,
        CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
        CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0
      FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
               CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0 FROM m)
SELECT model_version, n AS rows, round_even((tp + tn) / n, 4) AS accuracy,
       round_even((p0 * (tn + fp) + p1 * (tp + fn)) / n, 4) AS precision,
       round_even((r0 * (tn + fp) + r1 * (tp + fn)) / n, 4) AS recall,
       round_even((f1_0 * (tn + fp) + f1_1 * (tp + fn)) / n, 4) AS f1
FROM f
"""


def lead_request_validation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each request's validity and the failing declared fields.

    The requests are parsed once and stored: folder ``valid=true`` keeps the typed fields for
    scoring, ``valid=false`` is the quarantine with each request's errors.
    """
    folder = workspace.run_folder(spark, "lead_request_validation", root)
    validated = leads.validate_requests(tables.lead_requests(spark, data_dir))
    validated.write.partitionBy("valid").parquet(folder)
    stored = spark.read.schema(validated.schema).parquet(folder)
    return stored.select("request_id", "received_at", "lead_id", "valid", "errors")


def deal_score_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and 4-place score of every logged probability."""
    log = tables.prediction_log(spark, data_dir)
    return log.select(
        "prediction_id",
        "lead_id",
        "model_version",
        deal_verdict("probability").alias("prediction"),
        round_half_even("probability", 4).alias("score"),
    )


def scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions of leads whose deal rows all agree on the outcome."""
    deals = tables.deals(spark, data_dir)
    outcome = (
        deals.groupBy("lead_id")
        .agg(F.min("class").alias("lo"), F.max("class").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select("lead_id", F.col("lo").alias("outcome"))
    )
    log = tables.prediction_log(spark, data_dir).select("lead_id", "model_version", "probability")
    return log.join(outcome, "lead_id")


def deal_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and ROC AUC of logged predictions per model version."""
    return metrics.binary_metrics(scored_outcomes(spark, data_dir), "model_version")


def deal_prediction_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted precision, recall and F1 of logged predictions per model version."""
    scored = scored_outcomes(spark, data_dir).withColumn(
        "predicted", (F.col("probability") >= 0.5).cast("int")
    )
    return metrics.weighted_metrics(scored, "model_version")
