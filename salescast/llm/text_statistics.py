"""Counts over whole texts, built from SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.columns import pin
from salescast.llm.words import WORD_SEPARATORS

_SPACES = " \t\n\x0b\x0c\r"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_stops"]


def word_array(text: Column) -> Column:
    """Words of a text that is not null; no empty strings."""
    trimmed = F.btrim(text, F.lit(_SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_SEPARATORS))


def count_matches(text: Column, others: str) -> Column:
    """Characters of ``text`` that are left when the runs matching ``others`` are taken out."""
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def with_counts(docs: DataFrame, prefix: str = "") -> DataFrame:
    """Add the counts of ``COUNTS`` for each whole text, as long columns named with ``prefix``.

    ``n_symbols`` counts the characters ``#*$%&|<>``; ``n_dup_lines`` lines with a word that
    equal an earlier line; ``n_repeat_words`` words inside three-word windows that the text
    holds twice or more; ``n_marks`` exclamation marks and ``n_stops`` full stops. A missing
    text counts as empty.

    Repeated windows are found by sorting: each window becomes one number, its hash in the
    upper bits and its position in as few lower bits as the text needs. Equal neighbours are
    compared word by word.
    """
    text, words, keys, bits, repeated = (f"{prefix}_{n}" for n in ("text", "words", "keys", "bits", "repeated"))
    docs = pin(docs, **{text: F.coalesce("text", F.lit(""))})
    docs = pin(docs, **{words: word_array(F.col(text))})
    docs = docs.withColumn(bits, F.expr(f"length(bin(size({words})))"))
    window = f"xxhash64({words}[i], {words}[i + 1], {words}[i + 2])"
    hashes = f"if(size({words}) < 3, cast(array() as array<bigint>), transform(sequence(0, size({words}) - 3), i -> {window}))"
    docs = pin(docs, **{keys: F.expr(hashes)})
    # Most texts repeat no window; only the others are sorted.
    packed = f"sort_array(transform({keys}, (h, i) -> shiftleft(h, {bits}) | i))"
    docs = pin(docs, **{keys + "_sorted": F.expr(f"if(size(array_distinct({keys})) = size({keys}), cast(array() as array<bigint>), {packed})")})
    keys += "_sorted"

    position = lambda k: f"cast({k} & (shiftleft(1L, {bits}) - 1) as int)"

    def equals(other: str) -> str:
        same = [f"{words}[{position('x')} + {i}] = {words}[{position(other)} + {i}]" for i in range(3)]
        return f"shiftrightunsigned(x ^ {other}, {bits}) = 0 and " + " and ".join(same)

    before = f"(j > 0 and {equals(f'{keys}[j - 1]')})"
    after = f"(j < size({keys}) - 1 and {equals(f'{keys}[j + 1]')})"
    found = f"sort_array(transform(filter({keys}, (x, j) -> {before} or {after}), x -> {position('x')}))"
    docs = pin(docs, **{repeated: F.expr(found)})
    covered = f"aggregate(transform({repeated}, (p, k) -> if(k = 0, 3, least(3, p - {repeated}[k - 1]))), 0L, (a, n) -> a + n)"

    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACES)) != "")
    docs = pin(docs, **{f"{prefix}_lines": lines})
    counts = {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": count_matches(F.col(text), "[^#*$%&|<>]+"),
        "n_dup_lines": (F.size(f"{prefix}_lines") - F.size(F.array_distinct(f"{prefix}_lines"))).cast("long"),
        "n_repeat_words": F.expr(covered),
        "n_lines": F.size(f"{prefix}_lines").cast("long"),
        "n_capitals": count_matches(F.col(text), r"\P{Lu}+"),
        "n_marks": count_matches(F.col(text), "[^!]+"),
        "n_stops": count_matches(F.col(text), "[^.]+"),
    }
    docs = pin(docs, **{f"{prefix}{k}": v for k, v in counts.items()})
    return docs.drop(text, words, keys, keys.removesuffix("_sorted"), bits, repeated, f"{prefix}_lines")
