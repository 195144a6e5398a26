"""Exact token counts of a byte-level pair-merging vocabulary, without building tokens.

Texts are cut into pre-tokens; the distinct ones of a batch are held together as ragged
arrays of symbols. In each round every pre-token merges its own lowest-ranked pair, all at
the same time, until no pair has a rank. The symbols that are left are the tokens.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast import workspace

_NO_RANK = np.iinfo(np.int64).max
_TABLE_SHIFT = np.uint64(44)  # leaves 20 bits for a slot
_CACHED_WORDS = 400_000
# Characters that Python's str.split() cuts at although they are no Unicode white space.
_NOT_SPACE = regex.compile("[\x1c-\x1f]")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class TokenCounter:
    """Counts the tokens of texts for a vocabulary file in the tokenizers library's JSON form.

    Supported is what such word vocabularies use: lower-casing after NFC, a split pattern
    that never crosses white space, byte-level symbols, an optional end-of-word suffix.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, pre = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or [p["type"] for p in pre] != ["Split", "ByteLevel"]:
            raise ValueError("not a lower-casing byte-level pair-merging vocabulary")
        self.pattern = regex.compile(pre[0]["pattern"]["Regex"] + r"|\n")
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols])
        self.last = np.array([vocab[s + suffix] for s in symbols])
        self.size = max(vocab.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.uint64)
        self.tables = self._hash_tables()
        self.merged = np.array([vocab[a + b] if not suffix else vocab[a.removesuffix(suffix) + b] for a, b in pairs])
        self.cache: dict[str, int] = {}

    def _hash_tables(self) -> list[tuple[np.uint64, np.ndarray]]:
        """Rank of a pair by a hash of its key; pairs whose slot is taken go to the next table."""
        tables, left = [], np.arange(len(self.keys))
        while len(left):
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(tables))
            slots = self.keys[left] * factor >> _TABLE_SHIFT
            table = np.zeros(1 << (64 - int(_TABLE_SHIFT)), dtype=np.int32)
            table[slots] = left
            tables.append((factor, table))
            left = left[table[slots] != left]
        return tables

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours; those that never merge have ``_NO_RANK``."""
        key = left.astype(np.uint64) * np.uint64(self.size) + right.astype(np.uint64)
        out = np.full(len(key), _NO_RANK)
        for factor, table in self.tables:
            rank = table[key * factor >> _TABLE_SHIFT]
            np.copyto(out, rank, where=self.keys[rank] == key)
        return out

    def merge_counts(self, pre_tokens: list[str]) -> np.ndarray:
        """Number of symbols left of each (non-empty) pre-token after all merges."""
        raw = [t.encode() for t in pre_tokens]
        counts = np.array([len(r) for r in raw], dtype=np.int64)
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(counts)
        if len(ends):
            symbols[ends - 1] = self.last[data[ends - 1]]
        owner = np.repeat(np.arange(len(raw)), counts)
        while len(symbols) > 1:
            rank = np.full(len(symbols), _NO_RANK)
            rank[:-1] = self._rank(symbols[:-1], symbols[1:])
            rank[:-1][owner[:-1] != owner[1:]] = _NO_RANK
            begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(rank, begins)
            sizes = np.diff(np.r_[begins, len(owner)])
            busy = np.repeat(lowest < _NO_RANK, sizes)
            hit = busy & (rank == np.repeat(lowest, sizes))
            at = np.flatnonzero(hit)
            if not len(at):
                break
            # Of overlapping equal pairs, as in "aaa", every second one merges, from the left.
            new_run = np.r_[True, np.diff(at) > 1]
            run_start = at[np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))]
            at = at[(at - run_start) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            counts -= np.bincount(owner[at], minlength=len(counts))
            keep = busy
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def _learn(self, words: set[str]) -> None:
        """Add the counts of new words to the cache."""
        words = list(words)
        tokens = self.pattern.findall("\n".join(words))
        distinct: dict[str, int] = {"\n": -1}
        number = np.array([distinct.setdefault(t, len(distinct) - 1) for t in tokens], dtype=np.int64)
        del distinct["\n"]
        owner = np.cumsum(number < 0)[number >= 0]
        counts = self.merge_counts(list(distinct))[number[number >= 0]]
        totals = np.bincount(owner, weights=counts, minlength=len(words)).astype(np.int64)
        self.cache.update(zip(words, totals.tolist(), strict=True))

    def _words(self, text: str) -> tuple[list[str], int]:
        """Normalised words, and how many special tokens the text spells out."""
        extra = 0
        if self.special and self.special.search(text):
            pieces = self.special.split(text)
            extra = len(pieces) - 1
            return [w for p in pieces for w in self._words(p)[0]], extra
        # Single characters are lower-cased, so a final sigma has no form of its own.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return (regex.split(r"\s+", text) if _NOT_SPACE.search(text) else text.split()), extra

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a missing text has none."""
        out = []
        for at in range(0, len(texts), 256):
            split = [self._words(t or "") for t in texts[at : at + 256]]
            if len(self.cache) > _CACHED_WORDS:
                self.cache.clear()
            new = set().union(*(ws for ws, _ in split)).difference(self.cache)
            if new:
                self._learn(new)
            known = self.cache.__getitem__
            out += [extra + sum(map(known, ws)) for ws, extra in split]
        return out


@functools.cache
def token_counter(vocabulary: str) -> TokenCounter:
    """One counter, with its cache, for all batches of a Python worker."""
    return TokenCounter(vocabulary)


def shared_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast[str]:
    """The vocabulary file, read once, here, and sent to the executors."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text as column ``name``.

    Missing and empty texts have no tokens. Special tokens spelled out inside a text count as one each.
    """
    workspace.ship_package(docs.sparkSession)
    vocabulary = shared_vocabulary(docs.sparkSession, tokenizer_file)

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(vocabulary.value)
        for texts in batches:
            yield pd.Series(counter.count(texts.tolist()), dtype="int64")

    return docs.withColumn(name, F.pandas_udf(count, "long")(F.col(text)))


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens.

    One row per input row. A missing text counts as empty.
    """
    sized = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return with_token_counts(sized, tokenizer_file).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
