"""Text, recording and reply queries against DuckDB, plus hand-built reply and screening cases."""

from __future__ import annotations

import json
import re
import uuid

import pytest
from pyspark.sql import functions as F

from salescast.operators import enrichment
from salescast.operators import text as ops


def _envelope(text):
    return json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]})


# Made-up model replies for the test.
LEAD_CASES = [
    (_envelope('```json\n{"transcription": "hi", "score": 72, "explanation": "ok"}\n```'), ("hi", 72, "ok", None)),
    (_envelope('{"transcription": "t", "score": 5, "explanation": "e"}'), ("t", 5, "e", None)),
    (_envelope("{}"), ("", 0, "", None)),
    (_envelope('```json\n{"score": 1,}\n```'), (None, None, None, "unparseable")),
    (_envelope('{"score": 0.85}'), ("", 0, "", None)),
    (_envelope('{"score": "72"}'), ("", 72, "", None)),
    (_envelope('{"score": "7.5"}'), (None, None, None, "bad_score")),
    (_envelope("   \n\t"), (None, None, None, "empty_reply")),
    (json.dumps({"candidates": []}), (None, None, None, "empty_reply")),
    ('Error: quota exceeded "text": "{\\"score\\": 3}', (None, None, None, "unparseable")),
    ('not json "text": "{}" tail', ("", 0, "", None)),
    (_envelope('prose ```json\n{"score": -3, "explanation": "x"}\n``` more'), ("", -3, "x", None)),
    (_envelope('```json\nnote first: {"score": 9, "explanation": "in"} trailing\n``` ```json\n{"score": 1}\n```'),
     ("", 9, "in", None)),
]


def test_lead_reply_cases(spark):
    rows = [(i, r) for i, (r, _) in enumerate(LEAD_CASES)]
    df = spark.createDataFrame(rows, "reply_id long, reply string")
    df = df.withColumn("text", ops.extract_reply_text(F.col("reply")))
    out = {r.reply_id: r for r in ops.parse_lead_replies(df).collect()}
    for i, (_, expected) in enumerate(LEAD_CASES):
        r = out[i]
        assert (r.transcription, r.score, r.explanation, r.error) == expected, (LEAD_CASES[i][0], r)
    verdicts = {r.reply_id: r for r in ops.validate_lead_verdicts(ops.parse_lead_replies(df)).collect()}
    assert verdicts[11].error == "score_out_of_range" and verdicts[11].score is None


def test_sentiment_reply_cases(spark):
    # made-up model replies for the test
    cases = [
        ('{"sentiment": "positive", "explanation": "e", "confidence_score": 1.4}', ("positive", 1.4, None)),
        ('{"sentiment": "mixed", "explanation": "e", "confidence_score": 0.5}', (None, None, "bad_sentiment")),
        ('{"sentiment": "Positive", "explanation": "e", "confidence_score": 0.5}', (None, None, "bad_sentiment")),
        ('{"sentiment": "neutral", "explanation": 3, "confidence_score": 0.5}', (None, None, "bad_explanation")),
        ('{"sentiment": "neutral", "explanation": "e", "confidence_score": "high"}', (None, None, "bad_confidence")),
        ('{"sentiment": "negative", "explanation": "e", "confidence_score": "-0.2"}', ("negative", -0.2, None)),
    ]
    df = spark.createDataFrame([(i, _envelope(t)) for i, (t, _) in enumerate(cases)], "reply_id long, reply string")
    df = df.withColumn("text", ops.extract_reply_text(F.col("reply")))
    out = {r.reply_id: r for r in ops.parse_sentiment_replies(df).collect()}
    for i, (_, expected) in enumerate(cases):
        r = out[i]
        assert (r.sentiment, r.confidence_score, r.error) == expected


def test_recording_edge_cases(spark):
    # made-up recording listings for the test
    big = 20 * 1024 * 1024
    rows = [
        (1, "a.WAV", "audio/wav", big),
        (2, "a.wav", "audio/wav", big + 1),
        (3, "a.txt", "audio/wav", 10),
        (4, ".wav", "audio/wav", 10),
        (5, None, "audio/wav", 10),
        (6, "call.final.Mp3", "AUDIO/MP3", 10),
        (7, "x.ogg", None, 10),
    ]
    df = spark.createDataFrame(rows, "recording_id long, filename string, content_type string, length long")
    out = {r.recording_id: r for r in ops.screen_recordings(df).collect()}
    assert out[1].accepted and out[1].extension == ".wav"
    assert out[2].reason == "too_large"
    assert out[3].reason == "bad_extension"
    assert out[4].extension == "" and out[4].reason == "bad_extension"
    assert out[5]._name == "unknown" and out[5].reason == "bad_extension"
    assert out[6].extension == ".mp3" and out[6].reason == "bad_mime"
    assert out[7].reason == "bad_mime"


def test_text_screening_white_space(spark):
    # made-up customer texts for the test
    rows = [(1, None), (2, ""), (3, " \t\n 　 "), (4, "  Hi there \n")]
    df = spark.createDataFrame(rows, "text_id long, text string")
    out = {r.text_id: r for r in ops.screen_texts(df).collect()}
    assert out[1].reason == "missing" and out[2].reason == "blank" and out[3].reason == "blank"
    assert out[4].accepted and out[4].clean_text == "Hi there"


def test_lexicon_sentiment_brute_force(spark, odd_dir):
    texts = ops.screen_texts(spark.read.parquet(f"{odd_dir}/feedback_texts.parquet")).where("accepted")
    lex = spark.read.parquet(f"{odd_dir}/lexicon.parquet")
    got = {r.text_id: r for r in ops.lexicon_sentiment(texts, lex).collect()}
    words = {r.term: (r.polarity, r.weight) for r in lex.collect()}
    for r in texts.select("text_id", "clean_text").collect():
        score, matches = 0.0, 0
        for tok in re.findall(r"[^\W_]+", r.clean_text):
            pol, w = words.get(tok.lower(), (None, 0.0))
            if pol == "positive":
                score, matches = score + w, matches + 1
            elif pol == "negative":
                score, matches = score - w, matches + 1
        g = got[r.text_id]
        assert g.matches == matches and g.score == pytest.approx(score)


def test_loose_reply_text(spark):
    """Replies that are no JSON, made up for the test."""
    replies = {
        '{"text": "", "text": "later"': "", '"text":"a\\nb" x': "a\nb", '{"text": "open end': None, "busy": None,
        '{"candidates": []} "text": "tail"': "tail",
    }
    rows = spark.createDataFrame([(r,) for r in replies], "reply string")
    assert {r[0]: r[1] for r in rows.select("reply", ops.extract_reply_text(F.col("reply"))).collect()} == replies


def test_answered_requests_are_not_sent_again(spark, tmp_path):
    """The requests and replies are made up; each call leaves a file behind."""
    calls = tmp_path / "calls"
    calls.mkdir()

    def backend():
        def call(prompt, payload, mime):
            (calls / uuid.uuid4().hex).write_text(prompt)
            if prompt == "fails" and len([c for c in calls.iterdir() if c.read_text() == "fails"]) == 1:
                raise RuntimeError("busy")
            return prompt.upper()
        return call

    ask = lambda prompts: {r.prompt: (r.reply, r.error) for r in enrichment.answer_requests(
        spark.createDataFrame([(p, b"x") for p in prompts], "prompt string, audio binary"), backend, f"{tmp_path}/ledger", payload="audio").collect()}
    assert ask(["a", "fails"]) == {"a": ("A", None), "fails": (None, "RuntimeError: busy")}
    assert ask(["a", "fails", "b"]) == {"a": ("A", None), "fails": ("FAILS", None), "b": ("B", None)}
    assert sorted(c.read_text() for c in calls.iterdir()) == ["a", "b", "fails", "fails"]
