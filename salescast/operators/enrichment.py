"""Calling a hosted language model from Spark: one backend per partition, one reply or error per row.

``apply_model`` runs in ``mapInPandas``: each task builds its backend once (connections,
credentials), sends the partition's requests with bounded concurrency and retries, and
returns ``reply`` and ``error`` columns. A failed call never fails the job. Because calls
are not repeatable, callers store the raw replies before parsing them.
"""

from __future__ import annotations

import json
import re
import time
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators.orders import broadcast_if_small
from salescast.workspace import path_exists, ship_package

Backend = Callable[[str, bytes | None, str | None], str]

OUTPUT_FIELDS = [T.StructField("reply", T.StringType()), T.StructField("error", T.StringType())]


@dataclass
class HttpJsonBackend:
    """POSTs ``{"prompt": ..., "mime_type": ..., "data": <base64>}`` to ``url`` and returns the body."""

    url: str
    headers: dict[str, str]
    timeout: float = 60.0

    def __call__(self, prompt: str, payload: bytes | None, mime: str | None) -> str:
        import base64

        body = {"prompt": prompt}
        if payload is not None:
            body["mime_type"] = mime
            body["data"] = base64.b64encode(payload).decode("ascii")
        req = urllib.request.Request(self.url, data=json.dumps(body).encode(), method="POST",
                                     headers={"Content-Type": "application/json", **self.headers})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return resp.read().decode("utf-8")


@dataclass
class WordListBackend:
    """An offline stand-in that answers sentiment requests from a weighted word list.

    Replies use the hosted model's envelope, so the same parsers apply. Requests that
    carry audio cannot be answered offline and get an error.
    """

    words: dict[str, float]

    def __call__(self, prompt: str, payload: bytes | None, mime: str | None) -> str:
        if payload is not None:
            raise RuntimeError("audio transcription needs a hosted model")
        message = prompt.split("Message:\n", 1)[-1]
        score, hits = 0.0, 0
        for tok in re.findall(r"[^\W_]+", message):
            w = self.words.get(tok.lower())
            if w is not None:
                score += w
                hits += 1
        label = "positive" if score > 0 else "negative" if score < 0 else "neutral"
        verdict = {
            "sentiment": label,
            "explanation": f"{hits} weighted word matches, net weight {score:.2f}",
            "confidence_score": round(min(1.0, 0.5 + abs(score) / 10.0), 2),
        }
        return json.dumps({"candidates": [{"content": {"parts": [{"text": json.dumps(verdict)}]}}]})


def apply_model(requests: DataFrame, make_backend: Callable[[], Backend], prompt: str = "prompt",
                payload: str | None = None, mime: str | None = None, concurrency: int = 4,
                retries: int = 2, backoff: float = 0.5) -> DataFrame:
    """Add ``reply`` and ``error`` to every request row (exactly one of them is set)."""
    schema = T.StructType(requests.schema.fields + OUTPUT_FIELDS)
    ship_package(requests.sparkSession)

    def run(batches):
        backend = make_backend()

        def call(args):
            text, data, kind = args
            last = None
            for attempt in range(retries + 1):
                try:
                    return backend(text, data, kind), None
                except Exception as exc:
                    last = f"{type(exc).__name__}: {exc}"
                    if isinstance(exc, RuntimeError):
                        break
                    time.sleep(backoff * (2 ** attempt))
            return None, last

        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                args = zip(
                    pdf[prompt],
                    pdf[payload] if payload else [None] * len(pdf),
                    pdf[mime] if mime else [None] * len(pdf),
                )
                out = list(pool.map(call, args))
                pdf = pdf.copy()
                pdf["reply"] = [r for r, _ in out]
                pdf["error"] = [e for _, e in out]
                yield pdf

    return requests.mapInPandas(run, schema)


def request_digest(prompt: str, payload: str | None, mime: str | None) -> Column:
    """Names a request by everything that is sent, so equal requests have equal names."""
    parts = [F.sha2(F.coalesce(F.col(c).cast("binary"), F.lit(b"")), 256) for c in (prompt, payload, mime) if c]
    return F.sha2(F.concat(*parts), 256)


def answer_requests(requests: DataFrame, make_backend: Callable[[], Backend], ledger: str, prompt: str = "prompt",
                    payload: str | None = None, mime: str | None = None, waves: int = 4, **options) -> DataFrame:
    """Reply or error of every request, each sent only while the ``ledger`` has no reply to it.

    The ledger is a table of (digest, reply, error, replied_at) that grows by one write a wave. A
    job that was stopped goes on behind its last wave; failed requests are sent again. More
    waves repeat less after a stop, but each one reads the payloads. Returns the columns of
    ``requests`` without the payload, and ``reply``, ``error`` and ``replied_at``.
    """
    spark = requests.sparkSession
    keyed = requests.withColumn("digest", request_digest(prompt, payload, mime))

    def stored() -> DataFrame:
        schema = "digest string, reply string, error string, replied_at timestamp"
        return spark.read.schema(schema).parquet(ledger) if path_exists(spark, ledger) else spark.createDataFrame([], schema)

    for wave in range(waves):
        answered = broadcast_if_small(stored().where("reply IS NOT NULL").select("digest"))
        pending = keyed.where(F.pmod(F.xxhash64("digest"), F.lit(waves)) == wave).join(answered, "digest", "left_anti")
        sent = apply_model(pending, make_backend, prompt, payload, mime, **options)
        sent.select("digest", "reply", "error", F.current_timestamp().alias("replied_at")).write.mode("append").parquet(ledger)
    best = F.max(F.struct(F.col("reply").isNotNull(), "replied_at", "reply", "error")).alias("best")
    last = stored().groupBy("digest").agg(best).select("digest", "best.reply", "best.error", "best.replied_at")
    return keyed.drop(*[c for c in (payload, mime) if c]).join(last, "digest").drop("digest")


def word_list_backend_factory(lexicon_rows: list[tuple[str, str, float]]) -> Callable[[], Backend]:
    """A factory for ``WordListBackend`` from (term, polarity, weight) rows."""
    words = {t: (w if p == "positive" else -w) for t, p, w in lexicon_rows if p in ("positive", "negative")}
    return lambda: WordListBackend(words)

