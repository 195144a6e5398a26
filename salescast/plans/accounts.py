"""What sales staff work from: customers due to reorder or slipping away, leads, the open pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions import deal_verdict, round_half_even, strip_unicode
from salescast.operators import customers, leads, models
from salescast.operators import orders as oops
from salescast.plans.deal_jobs import current_deal_model
from salescast.plans.deal_scoring import LEAD_REQUEST_VALIDATION_SQL
from salescast.plans.orders import CLEAN_ORDER_LINES_SQL, DEDUPE_ORDER_LINES_SQL
from salescast.plans.text import LEAD_VERDICT_VALIDATION_SQL, RECORDING_SCREENING_SQL
from salescast.plans.text import SENTIMENT_VERDICT_VALIDATION_SQL, TEXT_SCREENING_SQL
from salescast.plans.text_jobs import recording_lead_scoring, text_sentiment_analysis
from salescast.sources import tables

CUSTOMER_REFILL_DUE_SQL = f"""
WITH c AS ({CLEAN_ORDER_LINES_SQL}),
d AS (SELECT DISTINCT customer_id, product_id, CAST(order_time AS DATE) AS day FROM c),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id, product_id ORDER BY day) AS gap FROM d)
SELECT customer_id, product_id, count(*) AS order_days, max(day) AS last_order, median(gap) AS usual_gap,
       (SELECT max(day) FROM d) - max(day) - median(gap) AS days_late
FROM g GROUP BY customer_id, product_id HAVING count(*) >= 2
"""

CUSTOMER_ACCOUNT_REVIEW_SQL = f"""
WITH o AS (SELECT * FROM ({DEDUPE_ORDER_LINES_SQL}) WHERE customer_id IS NOT NULL),
l AS (SELECT max(order_month) AS m FROM o),
u AS (SELECT customer_id,
             sum(CASE WHEN order_month >= m - INTERVAL 2 MONTH THEN quantity ELSE 0 END) AS recent,
             sum(CASE WHEN order_month < m - INTERVAL 2 MONTH AND order_month >= m - INTERVAL 5 MONTH
                      THEN quantity ELSE 0 END) AS previous
      FROM o CROSS JOIN l GROUP BY 1),
v AS (SELECT s.*, r.replied_at FROM ({SENTIMENT_VERDICT_VALIDATION_SQL}) s JOIN model_replies r USING (reply_id)
      WHERE s.error IS NULL),
b AS (SELECT text_id, arg_max(sentiment, (replied_at, reply_id)) AS mood FROM v GROUP BY 1),
t AS (SELECT f.customer_id, f.text_id, f.submitted_at, CASE WHEN s.accepted THEN b.mood END AS mood
      FROM feedback_texts f JOIN ({TEXT_SCREENING_SQL}) s USING (text_id) LEFT JOIN b USING (text_id)
      WHERE f.customer_id IS NOT NULL),
g AS (SELECT customer_id, count(*) AS texts, count(*) FILTER (mood = 'positive') AS positive,
             count(*) FILTER (mood = 'negative') AS negative,
             arg_max(mood, (submitted_at, text_id)) FILTER (mood IS NOT NULL) AS latest
      FROM t GROUP BY 1)
SELECT customer_id, CAST(coalesce(recent, 0) AS BIGINT) AS recent_units,
       CAST(coalesce(previous, 0) AS BIGINT) AS previous_units, coalesce(texts, 0) AS texts,
       coalesce(positive, 0) AS positive_texts, coalesce(negative, 0) AS negative_texts, latest AS latest_sentiment
FROM u FULL JOIN g USING (customer_id)
"""

LEAD_OVERVIEW_SQL = f"""
WITH p AS (SELECT lead_id, max(scored_at) AS scored_at, arg_max(probability, (scored_at, prediction_id)) AS p
           FROM prediction_log WHERE lead_id IS NOT NULL GROUP BY 1),
v AS (SELECT v.*, r.replied_at FROM ({LEAD_VERDICT_VALIDATION_SQL}) v JOIN model_replies r USING (reply_id)
      WHERE v.error IS NULL),
b AS (SELECT recording_id, arg_max(struct_pack(s := score, e := explanation), (replied_at, reply_id)) AS best
      FROM v GROUP BY 1),
c AS (SELECT r.lead_id, r.recording_id, r.uploaded_at, CASE WHEN s.accepted THEN b.best END AS best
      FROM recordings r JOIN ({RECORDING_SCREENING_SQL}) s USING (recording_id) LEFT JOIN b USING (recording_id)
      WHERE r.lead_id IS NOT NULL),
k AS (SELECT lead_id, count(*) AS calls,
             arg_max(struct_pack(i := recording_id, b := best), (uploaded_at, recording_id)) FILTER (best IS NOT NULL) AS c
      FROM c GROUP BY 1),
d AS (SELECT lead_id, CASE WHEN min(class) = max(class) THEN min(class) END AS outcome
      FROM deals WHERE lead_id IS NOT NULL GROUP BY 1)
SELECT lead_id, scored_at,
       CASE WHEN p >= 0.5 THEN 'Likely to Close' WHEN p < 0.5 THEN 'Unlikely to Close' END AS prediction,
       round_even(p, 4) AS win_score, coalesce(calls, 0) AS calls, c.i AS recording_id, c.b.s AS call_score,
       c.b.e AS call_explanation, outcome
FROM p FULL JOIN k USING (lead_id) FULL JOIN d USING (lead_id)
"""

# The columns of the open pipeline that do not depend on the model.
TERRITORY_VALUE_SQL = f"""
WITH v AS (SELECT request_id, lead_id, received_at FROM ({LEAD_REQUEST_VALIDATION_SQL}) WHERE valid),
l AS (SELECT lead_id, arg_max(request_id, (received_at, request_id)) AS request_id FROM v GROUP BY 1),
r AS (SELECT lower(trim(json_extract_string(body, '$.territory'))) AS territory,
             CAST(trim(json_extract_string(body, '$.proposed_price')) AS DOUBLE)
             * CAST(trim(json_extract_string(body, '$.expected_order_volume')) AS DOUBLE) AS value
      FROM l JOIN lead_requests USING (request_id))
SELECT territory, count(*) AS leads, sum(value) AS value FROM r GROUP BY 1
"""


def customer_refill_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each customer is due to reorder each product, and how late they are."""
    return customers.refill_due(oops.clean_order_lines(tables.order_lines(spark, data_dir)))


def customer_account_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent order volume of each customer beside the mood of their messages."""
    clean = oops.clean_order_lines(tables.order_lines(spark, data_dir), ("received_at",))
    texts = tables.feedback_texts(spark, data_dir).select("text_id", "customer_id", "submitted_at")
    moods = text_sentiment_analysis(spark, data_dir).select("text_id", "sentiment")
    return customers.account_review(clean, texts.join(moods, "text_id"))


def lead_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest win probability, latest scored call and known outcome of every lead."""
    log = tables.prediction_log(spark, data_dir).where("lead_id is not null").groupBy("lead_id").agg(
        F.max(F.struct("scored_at", "prediction_id", "probability")).alias("last")
    )
    scores = recording_lead_scoring(spark, data_dir).select("recording_id", "score", "explanation")
    recordings = tables.recordings(spark, data_dir).select("recording_id", "lead_id", "uploaded_at")
    scored = F.when(F.col("score").isNotNull(), F.struct("uploaded_at", "recording_id", "score", "explanation"))
    calls = recordings.where("lead_id is not null").join(scores, "recording_id").groupBy("lead_id").agg(
        F.count("*").alias("calls"), F.max(scored).alias("call")
    )
    same = F.min("class") == F.max("class")
    deals = tables.deals(spark, data_dir).where("lead_id is not null").groupBy("lead_id").agg(
        F.when(same, F.min("class")).alias("outcome")
    )
    probability = F.col("last.probability")
    return log.join(calls, "lead_id", "full").join(deals, "lead_id", "full").select(
        "lead_id",
        "last.scored_at",
        F.when(probability.isNotNull(), deal_verdict(probability)).alias("prediction"),
        round_half_even(probability, 4).alias("win_score"),
        F.coalesce("calls", F.lit(0)).alias("calls"),
        "call.recording_id",
        F.col("call.score").alias("call_score"),
        F.col("call.explanation").alias("call_explanation"),
        "outcome",
    )


def open_pipeline_value(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Value and expected sales of open leads per territory.

    A lead counts by its latest valid request, and only that one is scored. Its value is the
    proposed price times the expected volume, its expected value that times the chance of winning.
    """
    valid = leads.valid_leads(leads.validate_requests(tables.lead_requests(spark, data_dir)))
    latest = valid.groupBy("lead_id").agg(F.max_by(F.struct(*valid.columns), F.struct("received_at", "request_id")).alias("r"))
    scored = models.win_probability(current_deal_model(spark, data_dir, root), latest.select("r.*"))
    value = F.col("proposed_price") * F.col("expected_order_volume")
    return scored.groupBy(F.lower(strip_unicode("territory")).alias("territory")).agg(
        F.count("*").alias("leads"),
        F.sum(value).alias("value"),
        F.sum(value * F.col("win_probability")).alias("expected_value"),
        F.count_if(F.col("win_probability") >= 0.5).alias("likely_leads"),
    )
