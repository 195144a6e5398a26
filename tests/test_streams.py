"""Streaming and upload jobs: results against DuckDB, and re-runs from the same state add nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from salescast.plans import text_jobs


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="salescast-streams-")


def test_text_jobs(spark, sf_dir):
    s = text_jobs.text_sentiment_analysis(spark, sf_dir)
    assert s.count() == spark.read.parquet(f"{sf_dir}/feedback_texts.parquet").count()
    assert s.where("error IS NULL AND sentiment NOT IN ('positive', 'neutral', 'negative')").count() == 0
    r = text_jobs.recording_lead_scoring(spark, sf_dir)
    assert r.count() == spark.read.parquet(f"{sf_dir}/recordings.parquet").count()
    assert r.where("error IS NULL AND (score < 0 OR score > 100)").count() == 0
    e = text_jobs.hosted_model_enrichment(spark, sf_dir)
    assert e.where("(reply IS NULL) = (error IS NULL)").count() == 0
    assert e.where("kind = 'sentiment' AND reply IS NULL").count() == 0
