"""How five text filters interact: what each removes, alone, after others and on average.

Filters that run one after another hide each other's work, so what a filter removes depends on
its place. A document is described by the set of filters that it fails, and documents with the
same set are alike here, so a part of the corpus shrinks to 32 counts. From them follows how
many documents each coalition of filters removes. The potential of that removal game (Hart and
Mas-Colell) gives each filter's Shapley value, its removals averaged over all orders, and
differences between coalitions give every step of every order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.columns import pin
from salescast.llm.text_statistics import count_matches, word_array

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
MARKS = "[#$%&*|]"

_COPIES = 1 << FILTERS.index("E")
_ALL = (1 << len(FILTERS)) - 1
_NO_ID = -(1 << 63)


def _failures(text: Column, words: Column) -> Column:
    """Bit k is set when the text fails filter k of A to D."""
    fails = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * count_matches(text, "[^A-Z]+") > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike(MARKS),
    ]
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents for each ``part`` and each set of failed filters (``failed``, one bit a filter).

    ``n`` counts all of them, ``good`` those labelled quality 1 and ``toxic`` those labelled
    toxic 1. Copies of a text are counted by its digest, before anything is shuffled, so a text
    that fills a third of the table is one row of each task.
    """
    texts = pin(docs.select("doc_id", "source", "text"), _text=F.coalesce("text", F.lit("")))
    texts = pin(texts, _words=word_array(F.col("_text")))
    texts = texts.select(
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2("_text", 256)).alias("digest"), _failures(F.col("_text"), F.col("_words")).alias("failed"),
    )
    marks = [F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))]
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(*marks)
    rows = texts.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    alike = ["digest", "part", "failed", "good", "toxic"]
    # Rows of one id lie together after the join, so this counts repeated rows without a shuffle.
    rows = rows.groupBy("id", *alike).agg(F.count("*").alias("n"))
    rows = rows.groupBy(*alike).agg(F.min(F.struct("id", "n")).alias("first"), F.sum("n").alias("n"))
    rows = rows.withColumn("earliest", F.min("first.id").over(Window.partitionBy("digest")))
    originals = F.when(F.col("first.id") == F.col("earliest"), F.col("first.n")).otherwise(0)
    both = F.array(F.struct(F.col("failed"), originals.alias("n")), F.struct((F.col("failed") + _COPIES).alias("failed"), (F.col("n") - originals).alias("n")))
    rows = rows.select("part", "good", "toxic", F.inline(both)).where("n > 0")
    return rows.groupBy("part", "failed").agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(c)).alias(c) for c in ("good", "toxic")])


def _removed(count: str) -> Column:
    """For each coalition of filters, the documents that at least one of them removes."""
    return F.expr(f"transform(sequence(0, {_ALL}), s -> aggregate(cells, 0L, (sum, c) -> sum + if((c.failed & s) != 0, c.{count}, 0L)))")


def _potentials() -> Column:
    """The potential of each coalition, times the number of orders so that it stays whole.

    The potential of a coalition is what it removes plus the potentials of all coalitions with
    one filter less, divided by its size; coalitions come in an order that has those first.
    """
    smaller = f"aggregate(sequence(0, {len(FILTERS) - 1}), 0L, (sum, k) -> sum + if(getbit(s, k) = 1, p[s ^ shiftleft(1, k)], 0L))"
    step = f"({factorial(len(FILTERS))} * removed[s] + {smaller}) div bit_count(s)"
    return F.expr(f"aggregate(sequence(1, {_ALL}), cast(array(0L) as array<bigint>), (p, s) -> concat(p, array({step})))")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, for each part of the corpus.

    Filters: A fewer than 50 words; B fewer than 65 % distinct words; C more than 5 % capitals
    (A to Z); D any of ``#$%&*|``; E the text of a smaller ``doc_id``, anywhere in the table.
    A part is a ``source``; a missing source counts as the empty string, a missing text as
    empty, a missing ``doc_id`` as the smallest. Rows that share an id are no copies of each
    other; of several labels for one id any that applies counts. Documents without label are
    neither good nor toxic. An empty table has no parts and gives no rows.

    Returns for each ``part``, ``filter_order`` and ``step``: ``filter``, documents ``kept`` so
    far, ``removed`` here, ``redundant`` (fail this filter, but were removed before),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (of those removed
    here) and ``shapley``, the filter's removals summed over all orders.
    """
    cells = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    parts = cells.select("part", F.expr("aggregate(cells, 0L, (sum, c) -> sum + c.n)").alias("total"), _removed("n").alias("removed"), _removed("good").alias("good"), _removed("toxic").alias("toxic"))
    parts = pin(parts, potential=_potentials())
    orders = F.array(*[F.lit("".join(o)) for o in permutations(FILTERS)])
    steps = parts.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    bit = lambda i: f"shiftleft(1, ascii(substr(filter_order, {i}, 1)) - {ord(FILTERS[0])})"
    after = F.expr(f"aggregate(sequence(1, step), 0, (s, i) -> s | {bit('i')})")
    steps = pin(steps, own=F.expr(bit("step")), after=after)
    at = lambda values, coalition: F.get(F.col(values), coalition)
    own, after, everyone = F.col("own"), F.col("after"), F.lit(_ALL)
    before = after - own
    gain = lambda values: at(values, after) - at(values, before)
    return steps.select(
        "part", "filter_order", "step",
        (F.col("total") - at("removed", after)).alias("kept"),
        gain("removed").alias("removed"),
        (at("removed", own) - gain("removed")).alias("redundant"),
        (at("removed", everyone) - at("removed", everyone - own)).alias("unique_fails"),
        gain("good").alias("good_lost"),
        gain("toxic").alias("toxic_lost"),
        (at("potential", everyone) - at("potential", everyone - own)).alias("shapley"),
        F.substring("filter_order", F.col("step"), F.lit(1)).alias("filter"),
    )
