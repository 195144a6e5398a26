"""The whole pipeline on a small table with odd rows. All texts and personal data are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in ("ka", "lo", "mi") for b in ("ba", "da", "fi", "go") for c in ("ne", "ru", "so", "ty")]


def test_all_stages(spark, tmp_path):
    draw = random.Random(12)
    prose = lambda n: " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))
    shared = prose(40)
    texts = [prose(90) for _ in range(30)] + [f"{prose(60)} {shared} {prose(60)}" for _ in range(3)]
    texts += [texts[0], texts[0] + " more", prose(60) + " call anna.miller@example.com " + prose(20)]
    texts += [" ".join(w + "$$$" for w in prose(80).split()) for _ in range(4)] + [None, "", "too short", prose(6_000)]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[1]], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    pieces = sequences.select("capacity", "used", F.explode("pieces").alias("p")).select("capacity", "used", "p.*").collect()
    found = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        found[p.doc_id] = found.get(p.doc_id, "") + p.text
        assert p.used <= p.capacity
    assert set(found) == {*range(33), 35, 43}
    assert all(found[i] == texts[i] for i in (*range(31), 43))
    assert [shared in found[i] for i in (30, 31, 32)] == [True, False, False]
    assert "anna.miller" not in found[35] and "@" in found[35]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
