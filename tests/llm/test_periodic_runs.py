"""The run search against comparing all words one period apart. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from salescast.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string"


def lyndon_lengths(codes):
    ends = []
    for i in range(len(codes)):
        j = i + 1
        while j < len(codes) and codes[j:] > codes[i:]:
            j += 1
        ends.append(j - i)
    return ends


def all_runs(words):
    found = []
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            run = words[i : j + p]
            smaller = any(run[q:] == run[: len(run) - q] for q in range(1, p))
            if len(run) >= max(6, 4 * p) and not smaller:
                found.append((i, len(run), p))
            i = max(j, i + 1)
    return sorted(found)


def periodic(draw, n, letters):
    """Random letters whose end may repeat."""
    words = [draw.randrange(1, letters + 1) for _ in range(n)]
    if n and draw.random() < 0.6:
        a = draw.randrange(n)
        p = draw.randrange(1, 7)
        words = [w if i < a + p else words[a + (i - a) % p] for i, w in enumerate(words)]
    return words


def test_runs_of_random_sequences():
    draw = random.Random(9)
    for _ in range(600):
        codes = periodic(draw, draw.randrange(60), draw.randrange(1, 4))
        assert periodic_runs.lyndon_lengths(codes) == lyndon_lengths(codes)
        assert periodic_runs.find_runs(np.array(codes, np.int64)).tolist() == [list(r) for r in all_runs(codes)]


def test_report(spark):
    draw = random.Random(10)
    texts = [" ".join("abcé"[c] for c in periodic(draw, draw.randrange(80), 3)) for _ in range(120)]
    texts += [None, "", " \n ", "x", "\tno break  " * 7, "a b " * 30_000, texts[0], " ".join(map(str, range(3_000)))]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "z " * 6, None), (1, "z " * 5, None)]
    expected = []
    for i, t, _ in rows:
        words = [w.decode() for w in (t or "").encode().split()]
        runs = all_runs(words) if len(words) < 1_000 else [(0, 60_000, 2)] if words[0] == "a" else []
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        shown = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        expected.append((i, len(runs), *longest, 1000 * longest[1] // longest[2] if runs else None, *(hashlib.sha256(x.encode()).hexdigest() for x in (shown, kept))))
    got = periodic_runs.run_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert periodic_runs.run_report(spark.createDataFrame([], SCHEMA)).count() == 0
