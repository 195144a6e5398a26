"""Watch the deal model in service: drift of incoming requests, calibration of its probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import features, leads, monitoring
from salescast.plans.deal_features import DEAL_CATEGORICAL_FEATURES, DEAL_NUMERIC_FEATURES
from salescast.plans.deal_scoring import LEAD_REQUEST_VALIDATION_SQL, SCORED_OUTCOMES_SQL, scored_outcomes
from salescast.sources import tables


def _long_sql(names: list[str], kind: str) -> str:
    """(feature, value, side) of all values: side 1 for requests, 0 for deals."""
    return "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, CAST({f} AS {kind}) AS value, 0 AS side FROM deals\nUNION ALL\n"
        f"SELECT '{f}', CAST(json_extract_string(body, '$.{f}') AS {kind}), 1 FROM r"
        for f in names
    )


LEAD_REQUEST_DRIFT_SQL = f"""
WITH r AS (SELECT body FROM lead_requests JOIN ({LEAD_REQUEST_VALIDATION_SQL}) USING (request_id) WHERE valid),
n AS (SELECT * FROM ({_long_sql(DEAL_NUMERIC_FEATURES, "DOUBLE")}) WHERE value IS NOT NULL AND NOT isnan(value)),
c AS (SELECT * FROM ({_long_sql(DEAL_CATEGORICAL_FEATURES, "VARCHAR")}) WHERE value IS NOT NULL),
t AS (SELECT feature, sum(side) AS requests, sum(1 - side) AS deals
      FROM (SELECT feature, side FROM n UNION ALL SELECT feature, side FROM c) GROUP BY 1),
np AS (SELECT feature, value, sum(side) AS x, sum(1 - side) AS y FROM n GROUP BY 1, 2),
nc AS (SELECT feature, sum(x) OVER w AS x, sum(y) OVER w AS y FROM np
       WINDOW w AS (PARTITION BY feature ORDER BY value)),
cp AS (SELECT feature, value, sum(side) AS x, sum(1 - side) AS y FROM c GROUP BY 1, 2),
d AS (SELECT feature, max(abs(x / requests - y / deals)) AS distance FROM nc JOIN t USING (feature) GROUP BY 1
      UNION ALL
      SELECT feature, sum(abs(x / requests - y / deals)) / 2 FROM cp JOIN t USING (feature) GROUP BY 1)
SELECT feature, CAST(requests AS BIGINT) AS requests, CAST(deals AS BIGINT) AS deals,
       CASE WHEN requests > 0 AND deals > 0 THEN distance END AS distance
FROM t JOIN d USING (feature)
"""

# The fitted value of a row is the largest, over all starts before it, of the smallest mean from there to any later end.
DEAL_PROBABILITY_CALIBRATION_SQL = f"""
WITH c AS (SELECT model_version, probability, count(*) AS n, count(*) FILTER (outcome = 1) AS w
           FROM ({SCORED_OUTCOMES_SQL}) GROUP BY 1, 2),
s AS (SELECT *, sum(n) OVER v AS sn, sum(w) OVER v AS sw FROM c
      WINDOW v AS (PARTITION BY model_version ORDER BY probability)),
m AS (SELECT b.model_version, b.probability,
             min((b.sw - a.sw + a.w) / (b.sn - a.sn + a.n))
               OVER (PARTITION BY a.model_version, a.probability ORDER BY b.probability DESC) AS low
      FROM s a JOIN s b ON a.model_version = b.model_version AND a.probability <= b.probability),
f AS (SELECT model_version, probability, max(low) AS calibrated FROM m GROUP BY 1, 2)
SELECT model_version, probability, n AS predictions, w AS won, calibrated FROM c JOIN f USING (model_version, probability)
"""


def lead_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of valid lead requests lie from the deals that the model learns from."""
    deals = tables.deals(spark, data_dir)
    requests = leads.valid_leads(leads.validate_requests(tables.lead_requests(spark, data_dir)))
    numeric, categorical = (features.features_by_role(deals, role) for role in ("numeric", "categorical"))
    drift = monitoring.feature_drift(requests, deals, numeric, categorical)
    return drift.withColumnsRenamed({"new_values": "requests", "old_values": "deals"})


def deal_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win probabilities of each model version, corrected to how often such deals were won."""
    return monitoring.calibrated_probabilities(scored_outcomes(spark, data_dir))
