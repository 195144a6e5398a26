"""Runs in documents: stretches in which a few words repeat over and over.

Every run repeats a Lyndon word, one that is smaller than all its proper suffixes, and under
one of two opposite orders of the alphabet this word is the longest Lyndon word at its place
(Bannai et al., "The runs theorem"). The first phase of Baier's suffix sorter groups suffixes
by just these words, so grouping under both orders lists all candidates. Each one is then
extended to both sides as far as words one period apart are equal.

Documents are independent of each other, so they are searched where they are read, a batch at
a time, without a shuffle. Time is nearly linear in the words and memory linear in a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast import workspace
from salescast.llm.repeated_passages import strings
from salescast.llm.words import Words, mix, slices, text_buffer

#: A run has this many words and this many periods at least.
MIN_LENGTH, MIN_PERIODS = 6, 4
#: Each window of so many words inside a run occurs once more in it, one period before or after.
_WINDOW = MIN_LENGTH - 1
_SLICE_BYTES = 4 << 20


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each position.

    Groups of positions that begin with the same word are taken from the largest to the
    smallest. The last position before each member that belongs to a smaller group has a Lyndon
    word that ends where the member begins, so it grows by the members' word, once for each
    member, and moves to a new group right above its old one. A group is named by the rank of
    its first member among all positions.
    """
    n = len(codes)
    group, members, size, length, begins = [0] * n, {}, {}, {}, [0] * (n + 1)
    start = 0
    order = np.argsort(codes, kind="stable")
    cuts = np.flatnonzero(np.diff(np.asarray(codes)[order])) + 1
    for same in np.split(order, cuts) if n else ():
        members[start], size[start], length[start] = same.tolist(), len(same), 1
        for i in members[start]:
            group[i] = start
        begins[start + len(same)] = start
        start += len(same)
    found = [0] * n
    before = list(range(-1, n - 1))
    top = n
    while top:
        own = begins[top]
        grown: list[int] = []
        times: list[int] = []
        word = length[own]
        for i in members.pop(own):
            if group[i] != own:
                continue
            found[i] = word
            j = before[i]
            while j >= 0 and group[j] >= own:
                j = before[j]
            k = i
            while k != j:  # later searches skip what this one passed
                before[k], k = j, before[k]
            if j < 0:
                continue
            if grown and grown[-1] == j:
                times[-1] += 1
            else:
                grown.append(j)
                times.append(1)
        moves: dict[tuple[int, int], list[int]] = {}
        for j, t in zip(grown, times, strict=True):
            moves.setdefault((t, group[j]), []).append(j)
        for t, old in sorted(moves, reverse=True):
            moved = moves[t, old]
            left = size[old] - len(moved)
            new = old + left
            begins[new + len(moved)] = new
            if left:
                begins[new], size[old] = old, left
                for j in moved:
                    group[j] = new
            members[new], size[new], length[new] = moved, len(moved), length[old] + t * word
        top = own
    return found


class _Names:
    """Names for all stretches of 1, 2, 4, ... elements: equal stretches have equal names."""

    def __init__(self, codes: np.ndarray, longest: int):
        self.levels = [codes]
        while 1 << len(self.levels) <= longest:
            half = 1 << (len(self.levels) - 1)
            last = self.levels[-1]
            both = last[:-half] * (int(last.max()) + 1) + last[half:]
            self.levels.append(np.unique(both, return_inverse=True)[1].astype(np.int64))

    def common(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many elements from ``a`` and ``b`` on are equal, or how many before them; ``a < b``."""
        a, b, total = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            names, step = self.levels[k], 1 << k
            fits = b < len(names) if forward else a >= step
            x, y = (a, b) if forward else (a - step, b - step)
            equal = fits & (names[np.where(fits, x, 0)] == names[np.where(fits, y, 0)])
            moved = np.where(equal, step, 0)
            total += moved
            a, b = (a + moved, b + moved) if forward else (a - moved, b - moved)
        return total


def find_runs(codes: np.ndarray) -> np.ndarray:
    """Runs in a sequence of positive codes, as rows (start, length, period) in this order.

    Zeros separate independent sequences; no run crosses them.
    """
    if not len(codes):
        return np.zeros((0, 3), np.int64)
    inner = codes > 0
    gaps = np.flatnonzero(~inner)
    apart = codes.astype(np.int64)
    apart[gaps] = codes.max() + 1 + np.arange(len(gaps))
    names = _Names(apart, int(np.diff(np.r_[-1, gaps, len(codes)]).max()) - 1)
    found = []
    for ranks in (codes, np.where(inner, codes.max() + 1 - codes, 0)):
        period = np.array(lyndon_lengths(ranks.tolist()), np.int64)
        at = np.arange(len(codes))
        at = at[inner & (at + period < len(codes))]
        at = at[apart[at] == apart[at + period[at]]]
        period = period[at]
        start = at - names.common(at, at + period, forward=False)
        length = at + period + names.common(at, at + period, forward=True) - start
        found.append(np.stack([start, length, period], axis=1)[length >= np.maximum(MIN_LENGTH, MIN_PERIODS * period)])
    return np.unique(np.concatenate(found), axis=0)


def _stretches(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of all stretches that may hold a run.

    All windows of a run occur twice in its text, so a run lies within neighbouring windows
    that do. Most texts have none, and only these stretches are sorted into groups.
    """
    n = len(words) - _WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    h, text = words.hashes(), words.text_numbers
    key = mix(sum(h[i : i + n] * np.uint64(2 * i + 1) for i in range(_WINDOW))) + mix(text[:n].astype(np.uint64))
    at = np.flatnonzero(text[:n] == text[_WINDOW - 1 :])
    order = at[np.argsort(key[at])]
    same = key[order][1:] == key[order][:-1]
    twice = np.sort(order[np.r_[False, same] | np.r_[same, False]]) if len(order) else order
    new = np.flatnonzero(np.diff(twice) > 1)
    return (twice[np.r_[0, new + 1]], twice[np.r_[new, -1]] + _WINDOW) if len(twice) else (twice, twice)


def runs_of_texts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Runs of a batch of texts: text numbers, and rows (start, length, period) by text and start."""
    first, stop = _stretches(words)
    if not len(first):
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    # The stretches one after another, with one separator behind each.
    sizes = stop - first
    begins = np.r_[0, np.cumsum(sizes + 1)[:-1]]
    places = np.arange(sizes.sum()) + np.repeat(first - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
    codes = np.zeros(int((sizes + 1).sum()), np.int64)
    codes[np.arange(len(places)) + np.repeat(np.arange(len(sizes)), sizes)] = 1 + strings(words, places, places + 1).dictionary_encode().indices.to_numpy()
    runs = find_runs(codes)
    which = np.searchsorted(begins, runs[:, 0], side="right") - 1
    runs[:, 0] += first[which] - begins[which]
    text = words.text_numbers[runs[:, 0]]
    runs[:, 0] -= words.first[text]
    return text, runs


def _kept(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words stay when each run is cut down to its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with every run cut down to its first period, and the ``runs`` found.

    One row per input row. A run is the longest stretch of consecutive words (cut at spaces and
    the controls tab to carriage return) in which words one ``period`` apart are equal, with the
    smallest such period; it has six words and four periods at least. ``runs`` lists ``start``
    (words from 0), ``length`` and ``period`` by start and period. Kept words are joined by one
    space. A missing text counts as empty and has no runs; ``n_words`` counts the words before.
    """
    workspace.ship_package(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                words = Words(*text_buffer(part.column("text")))
                number, runs = runs_of_texts(words)
                bounds = np.searchsorted(number, np.arange(part.num_rows + 1))
                texts = []
                for text, n, a, b in zip(part.column("text"), words.counts.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    parts = (text.as_py() or "").encode().split()
                    texts.append(b" ".join(parts if a == b else compress(parts, _kept(n, runs[a:b]))))
                rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(run))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                    "n_words": pa.array(words.counts, pa.int64()), "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows),
                })

    schema = "doc_id long, text string, n_words long, runs array<struct<start: long, length: long, period: long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, its longest run, and digests of all runs and of the rest.

    The longest run is the one with the smallest start, then period, among equals; its columns
    are null in documents without runs. ``exponent_milli`` is its length in thousandths of a
    period. ``runs_sha256`` covers one line ``start,length,period`` for each run, and
    ``collapsed_sha256`` the text that ``collapse_runs`` leaves.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))")
    found = collapse_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
