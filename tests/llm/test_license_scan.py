"""Licence scans against a search word by word, and edited notices. All texts are made up."""

from __future__ import annotations

import random
import re

from salescast.llm import license_scan

SCHEMA = "doc_id long, text string, label string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def base(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for phrase, label in PHRASES.items():
        p = phrase.split()
        places += [(k, label) for k in range(len(words)) if words[k : k + len(p)] == p]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases(spark):
    draw = random.Random(4)
    parts = ["MIT", "license", "License", "apache", "general", "public", "é", "mit", "İ"]
    texts = ["".join(draw.choice(parts) + draw.choice((" ", "-", "\n", "")) for _ in range(draw.randrange(30))) for _ in range(200)]
    texts += [None, "", "...", "mit license", "mit license " * 5_000, "word " * 20_000 + "general public license", texts[0]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], None)] * 2 + [(None, "mit license", None)]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted([tuple(r)[:6] for r in got], key=str) == sorted([(i, *base(t)) for i, t, _ in rows], key=str)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in got)
    assert license_scan.scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_edited_notices(spark):
    notice = next(t.text for t in license_scan.NOTICES if t.label == "bsd")
    words = notice.split()
    texts = {
        1: (f"intro {notice} end", "bsd"),
        2: (" ".join([*words[:8], "also", *words[8:]]), "bsd"),  # one word more: two diagonals
        3: (" ".join(words[:8] + words[9:]).upper(), "bsd"),
        4: (" ".join(words[:8]), ""),  # less than half of it
        5: (" filler ".join(words), ""),
        6: (" ".join(reversed(words)), ""),
    }
    docs = spark.createDataFrame([(i, t, None) for i, (t, _) in texts.items()], SCHEMA)
    assert {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()} == {i: label for i, (_, label) in texts.items()}
