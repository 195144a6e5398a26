"""Lead validation, score labels and prediction metrics against DuckDB and a plain-Python validator."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from salescast.operators import leads
from salescast.plans import deal_scoring as q
from tests.compare import assert_same

CASES = [
    ("lead_request_validation", q.LEAD_REQUEST_VALIDATION_SQL),
    ("deal_score_labels", q.DEAL_SCORE_LABELS_SQL),
    ("deal_prediction_metrics", q.DEAL_PREDICTION_METRICS_SQL),
    ("deal_prediction_weighted_metrics", q.DEAL_PREDICTION_WEIGHTED_METRICS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, sql):
    assert_same(getattr(q, name)(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same(getattr(q, name)(spark, odd_dir), duck_odd, sql)


def _python_errors(body: str) -> list[str]:
    try:
        obj = json.loads(body)
    except ValueError:
        return ["body"]
    if not isinstance(obj, dict):
        return ["body"]
    errs = []
    for name, kind in leads.LEAD_FIELDS:
        v = obj.get(name)
        if kind == "string":
            ok = isinstance(v, str)
        elif kind == "double":
            ok = (isinstance(v, (int, float)) and not isinstance(v, bool)) or (
                isinstance(v, str) and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v.strip(" ")) is not None
            )
        else:
            ok = (isinstance(v, (int, float)) and not isinstance(v, bool) and float(v).is_integer()) or (
                isinstance(v, str) and re.fullmatch(r"[+-]?\d+", v) is not None
            )
        if not ok:
            errs.append(name)
    return errs


CRAFTED = [
    '{"lead_id": 5}',  # made-up request bodies for the test
    '[1, 2]',
    '{"lead_id": "LD-1", "emails_sent": 3.5, "target_price": " 12.5 ", "calls_made": "7", "extra": 1}',
    '{"lead_id": "LD-1", "emails_sent": 3.0, "target_price": "1,200", "calls_made": " 7"}',
    '{"lead_id": "LD-1"',
    '{"lead_id": "LD-1"} trailing',
]


def test_against_python_validator(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/lead_requests.parquet")
    extra = spark.createDataFrame(
        [(-(i + 1), None, b) for i, b in enumerate(CRAFTED)], "request_id bigint, received_at timestamp, body string"
    )
    out = leads.validate_requests(df.unionByName(extra)).select("request_id", "errors").collect()
    bodies = {r.request_id: r.body for r in df.unionByName(extra).collect()}
    for r in out:
        assert list(r.errors) == _python_errors(bodies[r.request_id]), bodies[r.request_id]


def test_auc_matches_pairwise_count_across_partitions(spark):
    import random

    from salescast.operators import metrics

    rng = random.Random(7)
    rows = [("a", round(rng.random(), 2), rng.randint(0, 1)) for _ in range(3000)]
    rows += [("b", 0.5, 1), ("b", 0.5, 0), ("b", 0.7, 1)]
    df = spark.createDataFrame(rows, "g string, p double, y int")
    got = {r.g: r.roc_auc for r in metrics.roc_auc(df, "g", "p", "y").collect()}
    for g in ("a", "b"):
        pos = [p for gg, p, y in rows if gg == g and y == 1]
        neg = [p for gg, p, y in rows if gg == g and y == 0]
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)))


def test_request_validation_stays_a_small_query(spark, capsys):
    requests = spark.createDataFrame([(1, "{}")], "request_id long, body string").withColumn("received_at", F.current_timestamp())
    leads.valid_leads(leads.validate_requests(requests)).explain(True)
    assert capsys.readouterr().out.count("variant_get(") < 100
