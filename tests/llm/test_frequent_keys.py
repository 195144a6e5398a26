"""A join by frequent keys returns what a plain left join does."""

from __future__ import annotations

from salescast.llm.frequent_keys import join_by_frequent_key


def test_equals_a_left_join(spark):
    keys = [1] * 3000 + [2] * 500 + [None] * 400 + list(range(3, 800))
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key long")
    table = spark.createDataFrame([(k, f"v{k}") for k in range(1, 700) if k != 2], "key long, name string")
    found = join_by_frequent_key(rows, table, "key", "name", spread_by="id").collect()
    assert sorted((r.id, r.key, r.name) for r in found) == [
        (i, k, f"v{k}" if k and k != 2 and k < 700 else None) for i, k in enumerate(keys)
    ]


def test_empty_tables(spark):
    rows, table = spark.createDataFrame([], "id long, key long"), spark.createDataFrame([], "key long, name string")
    assert join_by_frequent_key(rows, table, "key", "name", spread_by="id").collect() == []
