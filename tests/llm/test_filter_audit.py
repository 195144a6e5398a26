"""The filter audit against removing documents one filter after another. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from salescast.llm import filter_audit

DOCS = "doc_id long, source string, text string, failed string"
LABELS = "doc_id long, quality int, toxic int"


def failing(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": earlier,
    }
    return {k for k, v in checks.items() if v}


def test_every_order_equals_removing_in_turn(spark):
    draw = random.Random(3)
    rows = []
    for i in range(150):
        words = [draw.choice("abcdefgh") + str(draw.randrange(draw.choice((20, 400)))) for _ in range(draw.choice((0, 20, 49, 50, 90)))]
        text = " ".join(words) + draw.choice(("", "", " #", " €", " ABCDEFGHIJKLMNOPQRST"))
        rows.append((i, draw.choice(("web", "web", "news", "", None)), draw.choice((text, text, None)), "clash"))
        if draw.random() < 0.4:  # a copy, perhaps in another part
            rows[-1] = (i, rows[-1][1], draw.choice(rows)[2], "clash")
    rows += [rows[7], rows[7], (None, "web", rows[3][2], None), (None, None, None, None)]
    labels = [(i, draw.choice((0, 1, None)), draw.choice((0, 1))) for i in range(0, 150, 2)] + [(4, 1, 1), (4, 0, 0), (None, 1, 1)]
    good, toxic = ({r[0] for r in labels if r[k] == 1 and r[0] is not None} for k in (1, 2))
    key = lambda i: -1 if i is None else i
    first = {}
    for i, _, text, _ in rows:
        first[text or ""] = min(first.get(text or "", 1 << 40), key(i))
    docs = [(part or "", failing(text or "", first[text or ""] < key(i)), i) for i, part, text, _ in rows]

    expected, total = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            everyone = left
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                total[part, f] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[1] for d in everyone) - len(gone), sum(d[1] == {f} for d in everyone),
                    sum(d[2] in good for d in gone), sum(d[2] in toxic for d in gone), f,
                ]
    for (part, order, step), row in expected.items():
        row.insert(6, total[part, order[step - 1]])
    got = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(labels, LABELS))
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in got.collect()} == expected


def test_no_documents_no_parts(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
