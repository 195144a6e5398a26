"""Texts, call recordings and hosted-model replies.

Screening, reply extraction, parsing and validation are compiled expressions over the
VARIANT type and Java regular expressions. Word-list scoring explodes tokens and joins a
small, size-checked word table, then aggregates per text with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions import file_extension, strip_unicode
from salescast.functions.columns import pin, plain_decimal_text, plain_integer_text

# Accepted recording suffixes and declared MIME types (case-sensitive), and the size limit.
AUDIO_EXTENSIONS = [".mp3", ".wav", ".flac", ".aac", ".ogg", ".webm"]
AUDIO_MIME_TYPES = [
    "audio/mp3", "audio/mpeg", "audio/wav", "audio/x-wav", "audio/wave",
    "audio/flac", "audio/x-flac", "audio/aac", "audio/ogg", "audio/webm",
]
MAX_RECORDING_BYTES = 20 * 1024 * 1024

SENTIMENT_LABELS = ["positive", "neutral", "negative"]

# A fenced JSON block: the first opening json fence up to the next fence; its object runs
# from the block's first { to its last }.
FENCED_BLOCK = r"(?s)```json(.*?)```"
BLOCK_OBJECT = r"(?s)(\{.*\})"
# What comes before a text value in a reply that is not valid JSON.
TEXT_OPENING = r'"text":\s*"'
# Tokens: maximal runs of Unicode letters and digits.
TOKEN = r"[\p{L}\p{N}]+"

_NUMBER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
_BROADCAST_LIMIT = 100_000


# ---------------------------------------------------------------- screening

def screen_texts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``clean_text`` (edge white space removed), ``accepted`` and ``reason`` per text."""
    clean = strip_unicode(F.col(text))
    return texts.select(
        "*",
        clean.alias("clean_text"),
        F.when(F.col(text).isNull(), F.lit("missing")).when(clean == "", F.lit("blank")).alias("reason"),
    ).withColumn("accepted", F.col("reason").isNull())


def screen_recordings(recordings: DataFrame, max_bytes: int = MAX_RECORDING_BYTES) -> DataFrame:
    """Extension, MIME type and size checks in that order; the first failure is the reason."""
    name = F.coalesce(F.col("filename"), F.lit("unknown"))
    ext = file_extension(name)
    reason = (
        F.when(~ext.isin(*AUDIO_EXTENSIONS), F.lit("bad_extension"))
        .when(F.col("content_type").isNull() | ~F.col("content_type").isin(*AUDIO_MIME_TYPES), F.lit("bad_mime"))
        .when(F.col("length") > max_bytes, F.lit("too_large"))
    )
    return recordings.select(
        "*", name.alias("_name"), ext.alias("extension"), reason.alias("reason")
    ).withColumn("accepted", F.col("reason").isNull())


# ---------------------------------------------------------------- replies

def parse_json(raw: Column) -> Column:
    """VARIANT of a JSON text, NULL when it is not valid JSON.

    The parser stops after the first value. Text behind it shows when the whole is put into an
    array and into an object: no text closes the value in both.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), raw, F.lit("}")))
    return F.when(in_object.isNotNull(), F.try_variant_get(in_array, "$[0]", "variant"))


def extract_reply_text(reply: Column) -> Column:
    """Text of the first part of the first candidate; a loose match when the reply is not JSON."""
    parsed = parse_json(reply)
    path = "$.candidates[0].content.parts[0].text"
    strict = F.when(
        F.schema_of_variant(F.try_variant_get(parsed, path, "variant")) == "STRING",
        F.try_variant_get(parsed, path, "string"),
    )
    behind = F.get(F.split(reply, TEXT_OPENING, 2), F.lit(1))
    value = F.when(F.contains(behind, F.lit('"')), F.substring_index(behind, '"', 1))
    loose = F.replace(value, F.lit("\\n"), F.lit("\n"))
    return F.when(parsed.isNotNull(), strict).otherwise(loose)


def reply_object(text: Column) -> Column:
    """VARIANT object of a reply text, NULL when there is none: fenced block first, else the whole text."""
    has_block = text.rlike(FENCED_BLOCK)
    block_object = F.regexp_extract(F.regexp_extract(text, FENCED_BLOCK, 1), BLOCK_OBJECT, 1)
    body = F.when(has_block, block_object).otherwise(strip_unicode(text))
    parsed = parse_json(body)
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def reply_error(text: Column, obj: Column) -> Column:
    """'empty_reply' for a missing or blank text, 'unparseable' when no JSON object was found."""
    return (
        F.when(text.isNull() | text.rlike(r"(?U)^\s*$"), F.lit("empty_reply"))
        .when(obj.isNull(), F.lit("unparseable"))
    )


def _key(obj: Column, name: str) -> tuple[Column, Column]:
    sub = F.try_variant_get(obj, f"$.{name}", "variant")
    return sub, F.schema_of_variant(sub)


def parse_lead_replies(replies: DataFrame, text: str = "text") -> DataFrame:
    """Transcription, integer score and explanation of lead replies, with one error rule.

    Missing keys default to '', 0 and ''. A whole or fractional JSON number is truncated
    toward zero; a string of sign and digits is read as an integer; anything else is
    ``bad_score``. On an error all three fields are NULL.
    """
    obj = reply_object(F.col(text))
    err = reply_error(F.col(text), F.col("_obj"))
    score_sub, score_t = _key(F.col("_obj"), "score")
    num = F.try_variant_get(F.col("_obj"), "$.score", "double")
    stext = F.try_variant_get(F.col("_obj"), "$.score", "string")
    score = (
        F.when(score_sub.isNull(), F.lit(0))
        .when(score_t.rlike(_NUMBER_TYPE), F.when(F.abs(num) < 2147483648.0, num.cast("int")))
        .when((score_t == "STRING") & stext.rlike(plain_integer_text()), stext.try_cast("int"))
    )
    staged = pin(replies, _obj=obj).withColumn("_err", err)
    staged = staged.withColumn("_score", score).withColumn(
        "_err", F.coalesce(F.col("_err"), F.when(F.col("_score").isNull(), F.lit("bad_score")))
    )

    def text_key(name: str) -> Column:
        sub, _ = _key(F.col("_obj"), name)
        return F.when(sub.isNull(), F.lit("")).otherwise(F.try_variant_get(F.col("_obj"), f"$.{name}", "string"))

    ok = F.col("_err").isNull()
    return staged.select(
        *[c for c in replies.columns],
        F.when(ok, text_key("transcription")).alias("transcription"),
        F.when(ok, F.col("_score")).alias("score"),
        F.when(ok, text_key("explanation")).alias("explanation"),
        F.col("_err").alias("error"),
    )


def validate_lead_verdicts(parsed: DataFrame) -> DataFrame:
    """Score must be 0-100; score and explanation kept only without error."""
    err = F.coalesce(
        F.col("error"), F.when((F.col("score") < 0) | (F.col("score") > 100), F.lit("score_out_of_range"))
    )
    return parsed.withColumn("error", err).select(
        *[c for c in parsed.columns if c not in ("score", "explanation", "error", "transcription")],
        F.when(err.isNull(), F.col("score")).alias("score"),
        F.when(err.isNull(), F.col("explanation")).alias("explanation"),
        "error",
    )


def parse_sentiment_replies(replies: DataFrame, text: str = "text") -> DataFrame:
    """Sentiment label, explanation and confidence of sentiment replies, first failure wins."""
    obj = reply_object(F.col(text))
    err = reply_error(F.col(text), F.col("_obj"))
    o = F.col("_obj")
    s_sub, s_t = _key(o, "sentiment")
    e_sub, e_t = _key(o, "explanation")
    c_sub, c_t = _key(o, "confidence_score")
    label = F.try_variant_get(o, "$.sentiment", "string")
    c_text = F.try_variant_get(o, "$.confidence_score", "string")
    c_num = F.try_variant_get(o, "$.confidence_score", "double")
    confidence = F.when(c_t.rlike(_NUMBER_TYPE), c_num).when(
        (c_t == "STRING") & c_text.rlike(plain_decimal_text()), c_text.try_cast("double")
    )
    error = F.coalesce(
        F.col("_err"),
        F.when(~((s_t == "STRING") & label.isin(*SENTIMENT_LABELS)) | s_sub.isNull(), F.lit("bad_sentiment")),
        F.when((e_t != "STRING") | e_sub.isNull(), F.lit("bad_explanation")),
        F.when(confidence.isNull(), F.lit("bad_confidence")),
    )
    staged = pin(replies, _obj=obj).withColumn("_err", err)
    staged = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    return staged.select(
        *[c for c in replies.columns],
        F.when(ok, label).alias("sentiment"),
        F.when(ok, F.try_variant_get(o, "$.explanation", "string")).alias("explanation"),
        F.when(ok, confidence).alias("confidence_score"),
        "error",
    )


def latest_reply(verdicts: DataFrame, key: str, order: tuple[str, str] = ("replied_at", "reply_id")) -> DataFrame:
    """Per ``key``, the latest reply without error, else the latest reply.

    ``max`` over a (valid, replied_at, reply_id) struct aggregates partially on the map
    side, so retried sources never gather their replies in one place.
    """
    t, r = order
    fields = [c for c in verdicts.columns if c != key]
    pick = F.max(F.struct(F.col("error").isNull().alias("_valid"), F.col(t), F.col(r),
                          *[F.col(c).alias(f"_f_{c}") for c in fields if c not in (t, r)]))
    chosen = verdicts.groupBy(key).agg(pick.alias("_p"))
    return chosen.select(
        key, *[F.col(f"_p.{c}").alias(c) if c in (t, r) else F.col(f"_p._f_{c}").alias(c) for c in fields]
    )


# ---------------------------------------------------------------- word lists

def _small(table: DataFrame) -> DataFrame:
    """Broadcast a word table after checking its size."""
    n = table.count()
    return F.broadcast(table) if n <= _BROADCAST_LIMIT else table


def raw_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits, as written."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def exploded_tokens(texts: DataFrame, keys: list[str], text: str, outer: bool = False) -> DataFrame:
    """One row per token (lower-cased one by one, so casing never merges or splits tokens)."""
    explode = F.explode_outer if outer else F.explode
    return texts.select(*keys, explode(raw_tokens(F.col(text))).alias("_raw")).select(
        *keys, F.lower("_raw").alias("_tok")
    )


def lexicon_sentiment(texts: DataFrame, lexicon: DataFrame, key: str = "text_id", text: str = "clean_text") -> DataFrame:
    """Weighted word-list sentiment per text: positive minus negative weights."""
    words = lexicon.where(F.col("polarity").isin("positive", "negative")).select(
        F.col("term").alias("_tok"),
        F.when(F.col("polarity") == "positive", F.col("weight")).otherwise(-F.col("weight")).alias("_w"),
    )
    toks = exploded_tokens(texts, [key], text, outer=True)
    scored = toks.join(_small(words), "_tok", "left").groupBy(key).agg(
        F.coalesce(F.sum("_w"), F.lit(0.0)).alias("score"), F.count("_w").alias("matches")
    )
    return scored.select(
        key,
        F.when(F.col("score") > 0, F.lit("positive")).when(F.col("score") < 0, F.lit("negative"))
        .otherwise(F.lit("neutral")).alias("sentiment"),
        F.col("score").cast("double").alias("score"),
        F.col("matches").cast("bigint").alias("matches"),
    )


def signal_cues(texts: DataFrame, lexicon: DataFrame, keys: list[str], text: str = "transcription") -> DataFrame:
    """Occurrences and summed weight of buying-signal words per text and signal."""
    words = lexicon.where(F.col("signal").isNotNull()).select(F.col("term").alias("_tok"), "signal", "weight")
    toks = exploded_tokens(texts, keys, text)
    return (
        toks.join(_small(words), "_tok")
        .groupBy(*keys, "signal")
        .agg(F.count(F.lit(1)).alias("cues"), F.sum("weight").alias("weight"))
    )


# ---------------------------------------------------------------- prompts

SENTIMENT_INSTRUCTION = (
    "Classify the sentiment of the customer message below as exactly one of positive, neutral or negative. "
    "Reply with a JSON object with the keys sentiment, explanation (a short reason) and confidence_score "
    "(a number from 0 to 1).\n\nMessage:\n"
)
LEAD_INSTRUCTION = (
    "Listen to the attached sales call recording. Transcribe it, then rate how likely the lead is to buy "
    "with a score from 0 to 100, weighing interest, pain points, urgency, budget, decision-maker presence, "
    "objections and agreed next steps. Reply with a JSON object with the keys transcription, score "
    "(an integer from 0 to 100) and explanation."
)


def sentiment_prompt(clean_text: Column) -> Column:
    return F.concat(F.lit(SENTIMENT_INSTRUCTION), clean_text)


def lead_prompt(filename: Column) -> Column:
    return F.concat(F.lit(LEAD_INSTRUCTION), F.lit(" Recording: "), filename)
