"""End-to-end text jobs: sentiment of customer texts and lead scores of call recordings.

Model replies are stored rows (``model_replies``), so scoring a text or a recording is a
join of the screened inputs with the latest valid verdict of their replies; the model
call itself is ``hosted_model_enrichment``, which writes such rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import enrichment
from salescast.operators import text as ops
from salescast.plans import text as text_q
from salescast.plans.stores import store_root
from salescast.sources import tables

_LEXICON_LIMIT = 100_000


def text_sentiment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer text: the validated sentiment verdict of its latest valid reply.

    Rejected texts carry their screening reason as error; accepted texts without any
    reply carry 'no_reply'.
    """
    screened = ops.screen_texts(tables.feedback_texts(spark, data_dir)).select("text_id", "accepted", "reason")
    verdicts = ops.latest_reply(text_q.sentiment_verdicts(spark, data_dir).where(F.col("text_id").isNotNull()),
                                "text_id")
    joined = screened.join(verdicts, "text_id", "left")
    error = F.when(~F.col("accepted"), F.col("reason")).when(F.col("reply_id").isNull(), F.lit("no_reply")).otherwise(
        F.col("error")
    )
    ok = error.isNull()
    return joined.select(
        "text_id",
        "reply_id",
        F.when(ok, F.col("sentiment")).alias("sentiment"),
        F.when(ok, F.col("explanation")).alias("explanation"),
        F.when(ok, F.col("confidence_score")).alias("confidence_score"),
        error.alias("error"),
    )


def recording_lead_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording: screening, then the validated lead score of its latest valid reply."""
    rec = tables.recordings(spark, data_dir).select("recording_id", "filename", "content_type", "length")
    screened = ops.screen_recordings(rec).select("recording_id", F.col("_name").alias("name"), "accepted", "reason")
    verdicts = ops.latest_reply(
        text_q.lead_verdicts(spark, data_dir).drop("filename").where(F.col("recording_id").isNotNull()),
        "recording_id",
    )
    joined = screened.join(verdicts, "recording_id", "left")
    error = F.when(~F.col("accepted"), F.col("reason")).when(F.col("reply_id").isNull(), F.lit("no_reply")).otherwise(
        F.col("error")
    )
    ok = error.isNull()
    return joined.select(
        "recording_id",
        F.col("name").alias("filename"),
        "reply_id",
        F.when(ok, F.col("score")).alias("score"),
        F.when(ok, F.col("explanation")).alias("explanation"),
        error.alias("error"),
    )


def hosted_model_enrichment(spark: SparkSession, data_dir: str, make_backend=None, root: str | None = None) -> DataFrame:
    """Send every prepared request to a model backend and return each raw reply or error.

    Without a backend, the offline word-list backend answers text requests; recording
    requests need a hosted model and get an error row. Replies are kept in a ledger, so a job
    that runs again sends only what has no reply yet.
    """
    requests = text_q.model_prompt_requests(spark, data_dir, with_audio=True)
    if make_backend is None:
        lexicon = tables.lexicon(spark, data_dir)
        if lexicon.count() > _LEXICON_LIMIT:
            raise ValueError("the word list is too large to ship to every task")
        make_backend = enrichment.word_list_backend_factory(
            [(r.term, r.polarity, r.weight) for r in lexicon.select("term", "polarity", "weight").collect()]
        )
    ledger = os.path.join(store_root(spark, data_dir, root), "model_requests")
    return enrichment.answer_requests(requests, make_backend, ledger, payload="content", mime="content_type")
