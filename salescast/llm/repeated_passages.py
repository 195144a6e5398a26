"""Removal of word windows that an earlier document already holds.

A window is ``width`` consecutive words of one document. Its minimiser is the word triple in
it with the smallest hash. Consecutive windows that share a minimiser travel together, as one
string, to the bucket of that minimiser, so all copies of a window meet in one bucket, where
sorting brings them together and their text is compared.

Of equal windows in any set of documents only the one with the smallest ``doc_id`` can
survive. So each batch of documents is reduced first, and buckets receive one copy of a passage
for each batch however many documents repeat it. Minimisers that hold a noticeable share of
all windows, as in licence lines, would overfill their bucket: their windows travel by the hash
of the whole window instead.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast import workspace
from salescast.llm.names import free_prefix
from salescast.llm.words import Words, mix, slices, text_buffer

MINIMISER_WORDS = 3
#: Text that one bucket receives at most, about, when minimisers are spread evenly.
BUCKET_BYTES = 24 << 20
NO_ID = np.iinfo(np.int64).max

_SLICE_BYTES = 8 << 20
_ZSTD = pa.Codec("zstd", compression_level=3)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


class Windows:
    """All windows of a batch of texts: the number of their first word, hash and minimiser."""

    def __init__(self, words: Words, width: int):
        self.words, self.width = words, width
        n = len(words) - width + 1
        self.first = self.hash = self.minimiser = np.zeros(0, np.uint64)
        if n <= 0:
            self.first = np.zeros(0, np.int64)
            self.text = self.first
            return
        h = words.hashes()
        size = min(MINIMISER_WORDS, width)
        grams = mix(sum(h[i : len(h) - size + 1 + i] * np.uint64(2 * i + 1) for i in range(size)))
        minimiser = _sliding_min(grams, width - size + 1)
        # Windows are built from grams, which hold all their words.
        steps = [*range(0, width - size, size), width - size]
        whole = mix(sum(grams[i : i + n] * np.uint64(4 * i + 3) for i in steps))
        text = words.text_numbers
        self.first = np.flatnonzero(text[:n] == text[width - 1 :])
        self.text = text[self.first]
        self.hash, self.minimiser = whole[self.first], minimiser[self.first]

    def later_copies(self, ids: np.ndarray) -> np.ndarray:
        """Which windows also start in a text with a smaller id. Equal hashes are checked on the words."""
        later = np.zeros(len(self.first), dtype=bool)
        if not len(later):
            return later
        ids = ids[self.text]
        order = np.lexsort((ids, self.hash))
        h = self.hash[order]
        same = h[1:] == h[:-1]
        group = np.cumsum(np.r_[True, ~same]) - 1
        heads = order[np.r_[True, ~same]][group]
        at = np.flatnonzero(np.r_[False, same])  # members of a group beyond its head
        members, heads = order[at], heads[at]
        equal = self._equal(members, heads)
        later[members[equal]] = ids[members[equal]] > ids[heads[equal]]
        if not equal.all():  # different windows with one hash: compare each of their group by its text
            for g in np.unique(group[at[~equal]]):
                smallest: dict[bytes, int] = {}
                for k in order[group == g]:
                    later[k] = ids[k] > smallest.setdefault(self._words_of(k), ids[k])
        return later

    def _words_of(self, window: int) -> bytes:
        w, k = self.words, self.first[window]
        return b" ".join(w.data[w.starts[i] : w.ends[i]].tobytes() for i in range(k, k + self.width))

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether windows ``a`` and ``b`` have the same words."""
        w = self.words
        used = np.zeros(len(w) + self.width, dtype=bool)
        for i in range(self.width):
            used[self.first[a] + i] = used[self.first[b] + i] = True
        used = np.flatnonzero(used)
        code = np.zeros(len(w), dtype=np.int32)
        code[used] = strings(w, used, used + 1).dictionary_encode().indices.to_numpy()
        out = np.ones(len(a), dtype=bool)
        for i in range(self.width):
            out &= code[self.first[a] + i] == code[self.first[b] + i]
        return out


def strings(words: Words, first: np.ndarray, stop: np.ndarray) -> pa.Array:
    """Words ``first`` up to ``stop`` of one text each, with the white space between them."""
    begin, end = words.starts[first], words.ends[stop - 1]
    sizes = end - begin
    offsets = np.r_[0, np.cumsum(sizes)]
    source = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], sizes)
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(words.data[source]))


def _pack(*columns: np.ndarray, text: np.ndarray) -> bytes:
    """64-bit columns of one length and text bytes, compressed, after their sizes.

    Bytes of one significance stand together, so the many leading zeros take no room.
    """
    numbers = np.stack(columns).astype(np.int64)
    numbers = (numbers << 1) ^ (numbers >> 63)  # the sign goes last, so negative numbers have leading zeros too
    raw = numbers.view(np.uint8).reshape(-1, 8).T.tobytes() + text.tobytes()
    return np.array([len(raw), len(columns[0])], np.int64).tobytes() + _ZSTD.compress(raw, asbytes=True)


def _unpack(payload: bytes, columns: int) -> tuple[np.ndarray, np.ndarray]:
    size, n = np.frombuffer(payload[:16], np.int64)
    raw = np.frombuffer(_ZSTD.decompress(payload[16:], int(size)), np.uint8)
    numbers = np.ascontiguousarray(raw[: 8 * n * columns].reshape(8, -1).T).view(np.int64)
    numbers = (numbers.view(np.uint64) >> np.uint64(1)).view(np.int64) ^ -(numbers & 1)
    return numbers.reshape(columns, n), raw[8 * n * columns :]


def _ranges(windows: Windows, which: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts and word ranges that the windows ``which`` cover, joined where they touch."""
    text, at = windows.text[which], windows.first[which]
    new = np.r_[True, (np.diff(at) > width) | (np.diff(text) > 0)][: len(at)]
    last = np.r_[new[1:], True][: len(at)]
    text = text[new]
    return text, at[new] - windows.words.first[text], at[last] + width - windows.words.first[text]


def _routed(part: pa.RecordBatch, width: int, buckets: int, frequent: np.ndarray) -> Iterator[tuple[int, bool, bytes]]:
    """Bucket, whether it is decided already, and payload of all windows of some texts."""
    words = Words(*text_buffer(part.column("text")))
    ids, hashes = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "text_hash"))
    windows = Windows(words, width)
    later = windows.later_copies(ids)
    if later.any():
        text, start, stop = _ranges(windows, later, width)
        yield int(ids[text[0]] % buckets), True, _pack(ids[text], hashes[text], start, stop, text=words.data[:0])
    keep = np.flatnonzero(~later)
    if not len(keep):
        return
    key, first, text = windows.minimiser[keep], windows.first[keep], windows.text[keep]
    if len(frequent):
        key = np.where(np.isin(key, frequent), windows.hash[keep], key)
    new = np.r_[True, (np.diff(first) > 1) | (np.diff(text) > 0) | (key[1:] != key[:-1])]
    start, stop = first[new], first[np.r_[new[1:], True]] + width
    bucket, text = mix(key[new]) % np.uint64(buckets), text[new]
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for rows in np.split(order, cuts):
        packed = strings(words, start[rows], stop[rows])
        data, offsets = text_buffer(packed)
        yield (
            int(bucket[rows[0]]),
            False,
            _pack(ids[text[rows]], hashes[text[rows]], start[rows] - words.first[text[rows]], np.diff(offsets), text=data),
        )


def _judge_bucket(payloads: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Ids, text hashes and word ranges of the windows that also start in a text of a smaller id."""
    parts = [_unpack(p, 4) for p in payloads]
    ids, hashes, starts, sizes = np.concatenate([c for c, _ in parts], axis=1)
    words = Words(np.concatenate([t for _, t in parts]), np.r_[0, np.cumsum(sizes)])
    windows = Windows(words, width)
    text, start, stop = _ranges(windows, windows.later_copies(ids), width)
    return ids[text], hashes[text], starts[text] + start, starts[text] + stop


def _frequent_minimisers(docs: DataFrame, width: int, buckets: int) -> np.ndarray:
    """Minimisers that hold more than about one bucket's share of all windows.

    Each slice of texts reports those with at least half that share of its own windows. A
    minimiser with twice the share overall is then always found, and no more than
    ``buckets`` of them can pass the final test, so the list is bounded.
    """
    share = 1 / buckets

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                windows = Windows(Words(*text_buffer(part.column("text"))), width)
                keys, n = np.unique(windows.minimiser, return_counts=True)
                often = n >= max(2, len(windows.first) * share / 2)
                yield pa.record_batch({"key": pa.array([*keys[often].view(np.int64).tolist(), None], pa.int64()), "n": pa.array(np.r_[n[often], len(windows.first)])})

    counts = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.where("key is null").first()
    if total is None:
        return np.zeros(0, np.uint64)
    rows = counts.where(F.col("key").isNotNull() & (F.col("n") > total.n * share)).collect()
    return np.array([r.key for r in rows], dtype=np.int64).view(np.uint64)


def repeated_ranges(docs: DataFrame, width: int = 13) -> DataFrame:
    """Word ranges of each document that are covered by windows of an earlier document.

    Takes ``id`` (long), ``text_hash`` (int) and ``text``; returns ``id``, ``text_hash`` and
    ``repeats``, an array of (start, stop) word numbers that may overlap. Documents without
    repeats have no row.
    """
    spark = docs.sparkSession
    workspace.ship_package(spark)
    workspace.ensure_checkpoint_dir(spark)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A passage travels about three times, as each string repeats the words around its windows.
    buckets = max(spark.sparkContext.defaultParallelism, math.ceil(3 * total / BUCKET_BYTES))
    frequent = _frequent_minimisers(docs, width, buckets)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                rows = list(_routed(part, width, buckets, frequent))
                if rows:
                    bucket, decided, payload = zip(*rows, strict=True)
                    yield pa.record_batch({"bucket": pa.array(bucket, pa.int64()), "decided": pa.array(decided), "payload": pa.array(payload, pa.binary())})

    def judge(table: pa.Table) -> pa.Table:
        decided = table.column("decided").to_numpy()
        payloads = table.column("payload").to_pylist()
        out = [_unpack(p, 4)[0] for p, d in zip(payloads, decided, strict=True) if d]
        if not decided.all():
            out.append(np.stack(_judge_bucket([p for p, d in zip(payloads, decided, strict=True) if not d], width)))
        columns = np.concatenate(out, axis=1)
        return pa.table({n: pa.array(c) for n, c in zip(("id", "text_hash", "start", "stop"), columns, strict=True)})

    routed = docs.select("id", "text_hash", "text").mapInArrow(route, "bucket long, decided boolean, payload binary")
    found = routed.groupBy("bucket").applyInArrow(judge, "id long, text_hash long, start long, stop long")
    return found.groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "stop")).alias("repeats"))


def with_repeats(docs: DataFrame, width: int = 13, name: str = "repeats") -> DataFrame:
    """Add column ``name``: word ranges that an earlier document (by ``doc_id``) already holds.

    Missing texts have no words. A missing ``doc_id`` counts as the largest. Rows that share a
    ``doc_id`` do not count as earlier than each other. All other columns stay.
    """
    own_id, own_hash, ranges = (free_prefix(docs) + n for n in ("id", "hash", "ranges"))
    keyed = docs.withColumns({own_id: F.coalesce("doc_id", F.lit(NO_ID)), own_hash: F.hash("text").cast("long")})
    source = keyed.select(F.col(own_id).alias("id"), F.col(own_hash).alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    found = repeated_ranges(source, width).select(F.col("id").alias(own_id), F.col("text_hash").alias(own_hash), F.col("repeats").alias(ranges))
    joined = keyed.join(found, [own_id, own_hash], "left")
    return joined.select(*[c for c in docs.columns if c != name], F.col(ranges).alias(name))


def _kept(n: int, repeats: list | None) -> np.ndarray:
    """Which of ``n`` words no range covers."""
    keep = np.ones(n, dtype=bool)
    for r in repeats if repeats is not None else ():
        keep[r["start"] : r["stop"]] = False
    return keep


def without_repeats(docs: DataFrame, width: int = 13) -> DataFrame:
    """Documents without the passages that an earlier document holds; columns stay as they are.

    White space goes with the word before it. A text that loses all words becomes empty.
    """

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, repeats in batches:
            out = []
            for text, ranges in zip(texts, repeats, strict=True):
                if ranges is not None:
                    data = text.encode()
                    words = Words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
                    keep = _kept(len(words), ranges)
                    edges = np.r_[words.starts, len(data)]
                    text = b"".join(data[a:b] for a, b, k in zip(edges[:-1].tolist(), edges[1:].tolist(), keep, strict=True) if k).decode()
                out.append(text)
            yield pd.Series(out, dtype=object)

    repeats = free_prefix(docs) + "repeats"
    found = with_repeats(docs, width, repeats)
    cleaned = F.when(F.col(repeats).isNull(), F.col("text")).otherwise(F.pandas_udf(cut, "string")("text", repeats))
    return found.withColumn("text", cleaned).select(*docs.columns)


def repeated_window_digest(docs: DataFrame, width: int = 13) -> DataFrame:
    """Per document: its words, how many of them repeat an earlier document, and a hash of the rest."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text"), batch.column("repeats"), strict=True):
                words = (text.as_py() or "").encode().split()
                keep = _kept(len(words), ranges.as_py())
                kept = b" ".join(words if ranges.as_py() is None else compress(words, keep))
                rows.append((len(words), int(len(words) - keep.sum()), hashlib.sha256(kept).hexdigest()))
            n, removed, sha = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(sha, pa.string())})

    found = with_repeats(docs.select("doc_id", "text"), width)
    return found.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
