"""Lead scoring requests: validation against the declared 25-field lead schema.

Bodies are parsed once into Spark's VARIANT type; each field's JSON type is read with
``schema_of_variant`` so a number in a text field, a fraction in a whole-number field or
an unreadable string fails exactly as declared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.columns import pin, plain_decimal_text, plain_integer_text
from salescast.operators.text import parse_json

# The declared lead fields and their types, in declared order.
LEAD_FIELDS: list[tuple[str, str]] = [
    ("lead_id", "string"),
    ("vertical", "string"),
    ("territory", "string"),
    ("lead_source", "string"),
    ("product_stage", "string"),
    ("target_price", "double"),
    ("proposed_price", "double"),
    ("price_discount_pct", "double"),
    ("expected_order_volume", "double"),
    ("expected_frequency", "string"),
    ("hod_approval", "bigint"),
    ("emails_sent", "bigint"),
    ("emails_opened", "bigint"),
    ("calls_made", "bigint"),
    ("meetings_held", "bigint"),
    ("avg_response_time_hours", "double"),
    ("last_contact_age_days", "bigint"),
    ("complaint_logged", "bigint"),
    ("buying_trend_percent", "double"),
    ("previous_orders", "bigint"),
    ("inactive_flag", "bigint"),
    ("overdue_payments", "bigint"),
    ("license_expiry_days_left", "bigint"),
    ("training_completed", "bigint"),
    ("deal_age_days", "bigint"),
]

_NUMBER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _read(field: Column) -> Column:
    """A declared field with its text or its number, whichever the document has."""
    found, kind = field["found"], F.schema_of_variant(field["found"])
    text = F.when(kind == "STRING", F.try_variant_get(found, "$", "string"))
    number = F.when(kind.rlike(_NUMBER_TYPE), F.try_variant_get(found, "$", "double"))
    return F.struct(field["name"].alias("name"), field["kind"].alias("kind"), text.alias("text"), number.alias("number"))


def _typed(field: Column) -> Column:
    """The value of a field that was read, in the column of its declared type; null where it does not fit."""
    text, number = field["text"], field["number"]
    decimal = F.when(number.isNotNull(), number).when(F.trim(text).rlike(plain_decimal_text()), F.trim(text).try_cast("double"))
    whole = F.when(number == F.floor(number), number.try_cast("bigint")).when(text.rlike(plain_integer_text()), text.try_cast("bigint"))
    values = {"string": text, "double": decimal, "bigint": whole}
    return F.struct(field["name"].alias("name"), *[F.when(field["kind"] == kind, value).alias(kind) for kind, value in values.items()])


def validate_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """One row per request: ``lead_id``, ``valid``, ``errors`` and the typed ``lead`` struct.

    A body that is not a JSON object gives ``errors = ['body']``. Otherwise ``errors``
    lists the failing declared fields in order; extra keys are ignored. One expression
    reads all fields in turn, so the query stays small however many there are.
    """
    found = lambda name: F.element_at("_fields", name).alias("found")
    declared = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(kind).alias("kind"), found(name)) for name, kind in LEAD_FIELDS])
    parsed = pin(requests, _v=parse_json(F.col(body)))
    is_object = F.schema_of_variant("_v").startswith("OBJECT")
    parsed = pin(parsed, _fields=F.when(is_object, F.try_variant_get("_v", "$", "map<string,variant>")))
    typed = pin(parsed, _typed=F.transform(F.transform(declared, _read), _typed))
    failing = F.filter("_typed", lambda f: f["string"].isNull() & f["double"].isNull() & f["bigint"].isNull())
    value = {name: F.get("_typed", F.lit(i))[kind].alias(name) for i, (name, kind) in enumerate(LEAD_FIELDS)}
    return typed.select(
        *[c for c in requests.columns if c != body],
        value["lead_id"],
        F.when(F.col("_fields").isNull(), F.array(F.lit("body"))).otherwise(failing["name"]).alias("errors"),
        F.struct(*value.values()).alias("lead"),
    ).withColumn("valid", F.size("errors") == 0)


def valid_leads(validated: DataFrame) -> DataFrame:
    """Typed lead fields of the valid requests, with the request id."""
    return validated.where("valid").select("request_id", "received_at", "lead.*")


def invalid_requests(validated: DataFrame) -> DataFrame:
    """Quarantine rows: the invalid requests with their errors."""
    return validated.where(~F.col("valid")).select("request_id", "received_at", "lead_id", "errors")
