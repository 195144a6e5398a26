"""Quality filtering by weak supervision: rules vote or abstain, none of them decides alone.

A document is good or has one of several faults, and the rules that look for one fault overlap.
Expectation-maximisation over the counts of all vote patterns estimates, without labels, how
common each fault is and how often each rule votes bad on documents with its fault and on all
others. A rule whose votes the others on its fault seldom share thereby loses weight. A document
stays when its votes make good quality more likely than not. Patterns are few whatever the size
of the corpus (three votes to the power of the number of rules), so only their counts reach
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast import workspace
from salescast.llm.names import free_prefix
from salescast.llm.text_statistics import with_counts

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
ROUNDS = 100
#: What is assumed before any vote: the share of documents with each fault, and how often a rule
#: votes bad with its fault and without. The assumption weighs as much as ``PRIOR`` documents.
FAULT_SHARE, HIT, FALSE_ALARM, PRIOR = 0.05, 0.8, 0.05, 10
#: No rule is taken to be surer than this, and each finds so much of its fault at least: a vote
#: that other rules on the fault seldom share is then a false alarm, not a fault of its own.
SUREST, LEAST_HIT = 0.001, 0.6


@dataclass(frozen=True)
class Rule:
    """Votes bad above ``bad``, good below ``good``, and abstains between them."""

    name: str
    fault: str
    amount: str
    good: float
    bad: float
    per: str = "n_words"

    def vote(self, prefix: str) -> Column:
        share = F.col(f"{prefix}{self.amount}") / F.greatest(F.col(f"{prefix}{self.per}"), F.lit(1))
        if self.amount == "word_chars":
            share = F.abs(share - F.lit(6.5))  # distance from a usual word
        return F.when(share > self.bad, BAD).when(share < self.good, GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "symbols", "n_symbols", good=0.05, bad=0.25),
    Rule("symbol_characters", "symbols", "n_symbols", good=0.01, bad=0.05, per="word_chars"),
    Rule("repeated_windows", "repetition", "n_repeat_words", good=0.1, bad=0.3),
    Rule("repeated_lines", "repetition", "n_dup_lines", good=0.2, bad=0.5, per="n_lines"),
    Rule("capitals", "shouting", "n_capitals", good=0.15, bad=0.4, per="word_chars"),
    Rule("exclamation", "shouting", "n_marks", good=0.05, bad=0.25),
    Rule("word_length", "wording", "word_chars", good=3.0, bad=5.0),
)


@dataclass(frozen=True)
class VoteModel:
    """``share`` is how common each fault is; ``hit`` and ``false`` how often each rule votes bad.

    ``hit`` holds for documents with the rule's fault and is never below ``false``, which holds
    for all others. So one more bad vote never speaks for good quality.
    """

    share: dict[str, float]
    hit: tuple[float, ...]
    false: tuple[float, ...]
    rules: tuple[Rule, ...] = RULES

    def odds(self, votes: list, choose) -> dict:
        """For each fault, how much likelier it is than good quality, given the votes.

        ``choose(vote, bad, good)`` picks a factor by a vote, and 1 for an abstention.
        """
        good = 1 - sum(self.share.values())
        odds = {fault: share / good for fault, share in self.share.items()}
        for rule, vote, hit, false in zip(self.rules, votes, self.hit, self.false, strict=True):
            odds[rule.fault] = odds[rule.fault] * choose(vote, hit / false, (1 - hit) / (1 - false))
        return odds

    def faults(self, votes: list[int]) -> dict[str, float]:
        """Probability of each fault."""
        odds = self.odds(votes, lambda v, bad, good: bad if v == BAD else good if v == GOOD else 1.0)
        return {fault: x / (1 + sum(odds.values())) for fault, x in odds.items()}

    def posterior(self, votes: list[Column]) -> Column:
        """Probability of good quality as a column expression."""
        odds = self.odds(votes, lambda v, bad, good: F.when(v == BAD, bad).when(v == GOOD, good).otherwise(1.0))
        return 1 / sum(odds.values(), F.lit(1.0))


def fit(patterns: list[tuple[list[int], int]], rules: tuple[Rule, ...] = RULES) -> VoteModel:
    """Estimate the model from how many documents show each pattern of votes.

    Without any document the assumptions are returned.
    """
    names = dict.fromkeys(r.fault for r in rules)
    model = VoteModel(dict.fromkeys(names, FAULT_SHARE), (HIT,) * len(rules), (FALSE_ALARM,) * len(rules), rules)
    total = sum(n for _, n in patterns)
    bounded = lambda p: min(max(p, SUREST), 1 - SUREST)
    for _ in range(ROUNDS if total else 0):
        found = [(votes, n, model.faults(votes)) for votes, n in patterns]
        share = {f: (PRIOR * FAULT_SHARE + sum(n * p[f] for _, n, p in found)) / (PRIOR + total) for f in names}
        hits, falses = [], []
        for r, rule in enumerate(rules):
            voted = [(votes[r] == BAD, n * p[rule.fault], n) for votes, n, p in found if votes[r] != ABSTAIN]
            bad, cast = PRIOR * HIT + sum(w for b, w, _ in voted if b), PRIOR + sum(w for _, w, _ in voted)
            others_bad, others = PRIOR * FALSE_ALARM + sum(n - w for b, w, n in voted if b), PRIOR + sum(n - w for _, w, n in voted)
            hit, false = max(bad / cast, LEAST_HIT), others_bad / others
            if hit < false:
                hit = false = (bad + others_bad) / (cast + others)
            hits.append(bounded(hit))
            falses.append(bounded(false))
        model = VoteModel(share, tuple(hits), tuple(falses), rules)
    return model


def _votes(prefix: str) -> list[Column]:
    return [r.vote(prefix) for r in RULES]


def _fitted(counted: DataFrame, prefix: str) -> VoteModel:
    """Fit on the documents that have enough words to judge."""
    judged = counted.where(F.col(f"{prefix}n_words") >= MIN_WORDS)
    patterns = judged.groupBy(F.array(*_votes(prefix)).alias("votes")).count().collect()
    return fit(sorted((list(r.votes), r["count"]) for r in patterns))


def _base_failed(prefix: str) -> Column:
    words = F.col(f"{prefix}n_words")
    return (words < MIN_WORDS) | (100 * F.col(f"{prefix}n_repeat_words") > MAX_REPEAT_PERCENT * words)


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts, base rule, posterior probability and verdict of every document.

    One row per input row. Documents with fewer than 50 words (so also missing and empty
    texts), or with more than half of their words in repeated windows, fail the base rule.
    """
    workspace.ensure_checkpoint_dir(docs.sparkSession)
    counted = with_counts(docs.select("doc_id", "text")).drop("text").checkpoint()
    quality = _fitted(counted, "").posterior(_votes(""))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _base_failed("").alias("base_failed"), quality.alias("quality"),
        (~_base_failed("") & (quality >= 0.5)).alias("kept"),
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that ``quality_report`` keeps, with their columns unchanged.

    The documents are written down with their counts, so texts are counted once.
    """
    spark, prefix = docs.sparkSession, free_prefix(docs)
    folder = workspace.run_folder(spark, "quality-counts")
    with_counts(docs, prefix).write.parquet(folder)
    counted = spark.read.parquet(folder)
    quality = _fitted(counted, prefix).posterior(_votes(prefix))
    return counted.where(~_base_failed(prefix) & (quality >= 0.5)).select(*docs.columns)
