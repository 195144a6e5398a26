"""Deal feature queries against DuckDB, and hand-built edge cases for roles, medians and the split."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators import features as ops
from salescast.operators.ranking import exact_medians
from salescast.plans import deal_features as q
from tests.compare import assert_same

CASES = [
    ("deal_label_distribution", q.DEAL_LABEL_DISTRIBUTION_SQL),
    ("deal_class_weights", q.DEAL_CLASS_WEIGHTS_SQL),
    ("deal_feature_medians", q.DEAL_FEATURE_MEDIANS_SQL),
    ("deal_standardized_features", q.DEAL_STANDARDIZED_FEATURES_SQL),
    ("deal_median_imputation", q.DEAL_MEDIAN_IMPUTATION_SQL),
    ("deal_one_hot_features", q.DEAL_ONE_HOT_FEATURES_SQL),
    ("deal_category_codes", q.DEAL_CATEGORY_CODES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, sql):
    assert_same(getattr(q, name)(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same(getattr(q, name)(spark, odd_dir), duck_odd, sql)


def test_column_roles(spark, sf_dir):
    roles = {r.column: r.role for r in q.deal_column_roles(spark, sf_dir).collect()}
    assert roles["class"] == "label"
    assert roles["lead_id"] == "identifier" and roles["batch_id"] == "identifier"
    assert roles["loaded_at"] == "other"
    assert sorted(c for c, r in roles.items() if r == "numeric") == sorted(q.DEAL_NUMERIC_FEATURES)
    assert sorted(c for c, r in roles.items() if r == "categorical") == sorted(q.DEAL_CATEGORICAL_FEATURES)


def test_name_rules():
    schema = T.StructType(
        [
            T.StructField(" Deal Age (days) ", T.LongType()),
            T.StructField("lead_id", T.StringType()),
            T.StructField("paid", T.DoubleType()),
            T.StructField("won", T.IntegerType()),
            T.StructField("class", T.IntegerType()),
        ]
    )
    roles = ops.column_roles(schema)
    assert [r.name for r in roles] == ["deal_age_days_", "lead_id", "paid", "won", "class"]
    assert [r.role for r in roles] == ["numeric", "identifier", "numeric", "label", "numeric"]
    with pytest.raises(ValueError):
        ops.column_roles(T.StructType([T.StructField("x", T.LongType())]))


def test_medians_exact_and_band(spark):
    rows = [("a", float(v)) for v in (1, 2, 3, 10)] + [("b", 7.0)]
    df = spark.createDataFrame(rows, "feature string, value double")
    got = {r.feature: r.median for r in exact_medians(df).collect()}
    assert got == {"a": 2.5, "b": 7.0}


def test_band_ranking_on_a_large_group(spark):
    # 120,001 values in one group exceed the whole-group limit, so the bracket path runs.
    n = 120_001
    df = spark.range(n).select(F.lit("g").alias("feature"), ((F.col("id") * 7919) % n).cast("double").alias("value"))
    got = exact_medians(df).collect()
    assert got[0].median == (n - 1) / 2 and got[0].non_null == n


def test_split_quota_and_reproducibility(spark):
    # made-up labelled rows for the test
    rows = [(i, 1 if i < 6 else 0) for i in range(15)]
    df = spark.createDataFrame(rows, "k int, class int")
    a = ops.train_test_split(df, "class", ["k"])
    counts = {(r["class"], r.split): r["count"] for r in a.groupBy("class", "split").count().collect()}
    assert counts[(1, "test")] == 1 or counts[(1, "test")] == 2
    assert counts.get((0, "test"), 0) + counts.get((1, "test"), 0) == 3
    b = ops.train_test_split(df.repartition(5), "class", ["k"])
    assert sorted(r.k for r in a.where("split = 'test'").collect()) == sorted(
        r.k for r in b.where("split = 'test'").collect()
    )


def test_split_laws_on_deals(spark, odd_dir):
    deals = spark.read.parquet(f"{odd_dir}/deals.parquet")
    out = q.deal_train_test_split(spark, odd_dir).collect()
    n = deals.count()
    test = sum(r.rows for r in out if r.split == "test")
    assert test == math.ceil(0.2 * n)
    assert sum(r.rows for r in out) == n
    per_class = {}
    for r in out:
        per_class.setdefault(r["class"], {})[r.split] = r.rows
    for c, d in per_class.items():
        total = d.get("test", 0) + d.get("train", 0)
        assert abs(d.get("test", 0) - 0.2 * total) < 1


def test_approx_quantiles_rank_bounds(spark, sf_dir):
    deals = spark.read.parquet(f"{sf_dir}/deals.parquet")
    out = q.approx_deal_feature_quantiles(spark, sf_dir).collect()
    assert len(out) == len(q.DEAL_NUMERIC_FEATURES) * len(q.QUANTILES)
    values = {f: sorted(r[0] for r in deals.select(f).where(F.col(f).isNotNull()).collect()) for f in ["target_price", "emails_sent"]}
    for r in out:
        if r.feature not in values:
            continue
        vs = values[r.feature]
        n = len(vs)
        lo = sum(1 for v in vs if v < r.value)
        hi = sum(1 for v in vs if v <= r.value)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_median_of_a_column_filled_by_two_values(spark):
    flags = spark.range(200_000).selectExpr("'flag' AS feature", "CAST(id % 10 = 0 AS DOUBLE) AS value")
    halves = spark.range(200_000).selectExpr("'half' AS feature", "CAST(id % 2 AS DOUBLE) AS value")
    got = {r.feature: (r.non_null, r.median) for r in exact_medians(flags.union(halves)).collect()}
    assert got == {"flag": (200_000, 0.0), "half": (200_000, 0.5)}


def test_a_named_label_needs_no_usual_name(spark):
    schema = spark.createDataFrame([], "deal_closed int, amount double, stage string, lead_id string").schema
    roles = {r.column: r.role for r in ops.column_roles(schema, label="deal_closed")}
    assert roles == {"deal_closed": "label", "amount": "numeric", "stage": "categorical", "lead_id": "identifier"}
