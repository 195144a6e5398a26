"""Packing of documents into training sequences of several permitted lengths.

Documents are dealt evenly into groups, and each group packs its own by best fit, longest piece
first. When no open sequence has room, the length that is cheapest for what is still to come is
opened. In the end every sequence shrinks to the smallest permitted length that holds its
pieces. Groups are large, so what the last sequences of each leave unused hardly counts.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast import workspace
from salescast.llm.token_counts import TokenCounter, shared_vocabulary, token_counter

CAPACITIES = (2048, 4096, 8192, 16384)
GROUP_ROWS = 20_000
#: A character has eight bytes at most when it is normalised, and a token one byte at least.
_TOKENS_PER_CHARACTER = 8
#: Long texts are measured a few words at a time, one word for each so many tokens of room.
_ROOM_PER_WORD = 1024
OVERHEAD, ATTENTION = 64, 1 / 65536


def sequence_cost(capacity: int) -> float:
    """A fixed cost for each sequence, one that grows with its length, and attention with the square."""
    return OVERHEAD + capacity + ATTENTION * capacity * capacity


def pack(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES, cost: Callable[[int], float] = sequence_cost) -> tuple[list[int], list[int]]:
    """Sequence number of each piece, and the final length of each sequence.

    ``lengths`` are in descending order, from 1 to the largest capacity. Equal input gives
    equal output.
    """
    ascending = lengths[::-1]
    volume = [0, *np.cumsum(ascending, dtype=np.int64).tolist()]
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when some open sequence has r units left
    used: list[int] = []
    where = []
    for i, length in enumerate(lengths):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bins = by_room[room]
            k = bins.pop()
            if not bins:
                rooms ^= 1 << room
        else:
            def price(capacity: int) -> float:
                # What later pieces could add: those that fit beside this one.
                later = min(bisect_left(ascending, capacity - length + 1), len(lengths) - i - 1)
                return cost(capacity) / (length + min(capacity - length, volume[later]))

            room = min((c for c in capacities if c >= length), key=lambda c: (price(c), c))
            k = len(used)
            used.append(0)
        where.append(k)
        used[k] += length
        left = room - length
        if left:
            bins = by_room.setdefault(left, [])
            bins.append(k)
            rooms |= 1 << left
    return where, [min(c for c in capacities if c >= u) for u in used]


def packed_sequences(docs: DataFrame, length: str, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``capacity``, ``used`` and its ``pieces``.

    A piece is (``doc_id``, ``start``, ``length``) in units of column ``length``. A document longer than
    the largest capacity is cut into full sequences and a rest. Documents of length 0 or
    without a length are in no sequence; repeated rows are packed as often as they occur.
    """
    workspace.ship_package(docs.sparkSession)
    workspace.ensure_checkpoint_dir(docs.sparkSession)
    capacities = tuple(sorted(capacities))
    most = capacities[-1]
    # Numbering rows, not hashing ids, keeps groups even whatever ids repeat. The numbers are
    # written down, so a task that runs again packs the same rows.
    sized = docs.select("doc_id", F.col(length).cast("long").alias("size")).where("size > 0")
    sized = sized.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    groups = max(1, math.ceil(sized.count() / GROUP_ROWS))
    grouped = sized.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))

    def fill(table: pa.Table) -> pa.Table:
        row, doc, size = (table.column(c).to_numpy() if c != "doc_id" else table.column(c).combine_chunks() for c in ("row", "doc_id", "size"))
        pieces = -(-size // most)
        owner = np.repeat(np.arange(len(size)), pieces)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * most
        part = np.minimum(size[owner] - start, most)
        order = np.lexsort((start, row[owner], -part))
        owner, start, part = owner[order], start[order], part[order]
        where, final = pack(part.tolist(), capacities)
        where = np.array(where)
        order = np.argsort(where, kind="stable")
        counts = np.bincount(where, minlength=len(final))
        spans = pa.StructArray.from_arrays([doc.take(pa.array(owner[order])), pa.array(start[order]), pa.array(part[order])], ["doc_id", "start", "length"])
        group = table.column("part")[0].as_py()
        return pa.table(
            {
                "sequence_id": pa.array([f"{group}-{k}" for k in range(len(final))]),
                "capacity": pa.array(final, pa.int64()),
                "used": pa.array(np.bincount(where, weights=part, minlength=len(final)).astype(np.int64)),
                "pieces": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), spans),
            }
        )

    kind = f"sequence_id string, capacity long, used long, pieces array<struct<doc_id: {docs.schema['doc_id'].dataType.simpleString()}, start: long, length: long>>"
    return grouped.groupBy("part").applyInArrow(fill, kind)


def cut_text(text: str, total: int, most: int, counter: TokenCounter) -> list[tuple[int, int, int]]:
    """Consecutive pieces of a text of ``total`` tokens, each with ``most`` at most.

    A piece is (start, length, tokens), with start and length in characters.

    Pieces end behind white space, where no token continues. Only words that are too long by
    themselves are cut inside, into pieces so short that they fit whatever they hold; of these some
    may be white space without a token.
    """
    if total <= most:
        return [(0, len(text), total)] if total else []
    words = regex.compile(rf"(?:\S++\s*+){{1,{max(1, most // _ROOM_PER_WORD)}}}|^\s+")
    ends = [m.end() for m in words.finditer(text)]
    ends[-1] = len(text)
    begins = [0, *ends[:-1]]
    pieces: list[tuple[int, int, int]] = []
    start = size = 0
    for begin, end, tokens in zip(begins, ends, counter.count([text[a:b] for a, b in zip(begins, ends, strict=True)]), strict=True):
        if size and size + tokens > most:
            pieces.append((start, begin - start, size))
            start, size = begin, 0
        if tokens > most:
            step = max(1, most // _TOKENS_PER_CHARACTER)
            parts = range(start, end, step)
            counts = counter.count([text[i : min(i + step, end)] for i in parts])
            pieces += [(i, min(step, end - i), n) for i, n in zip(parts, counts, strict=True)]
            start = end
        else:
            size += tokens
    return [*pieces, *([(start, len(text) - start, size)] if size else [])]


def packed_texts(docs: DataFrame, tokenizer_file: str, capacities: tuple[int, ...] = CAPACITIES, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``packed_sequences`` of whole texts, measured in tokens of the given vocabulary.

    A piece is (``doc_id``, ``start``, ``length``, ``tokens``), with start and length in characters of
    the text; ``keys`` names other columns to know the document by. Texts longer than the largest capacity are cut between words. Texts without a
    token, missing ones among them, are in no sequence.
    """
    workspace.ship_package(docs.sparkSession)
    vocabulary, most = shared_vocabulary(docs.sparkSession, tokenizer_file), max(capacities)

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(vocabulary.value)
        for texts in batches:
            counts = counter.count(texts.tolist())
            yield pd.Series([cut_text(t or "", n, most, counter) for t, n in zip(texts, counts, strict=True)], dtype=object)

    pieces = F.pandas_udf(cut, "array<struct<start: long, length: long, tokens: long>>")("text")
    pieces, names = docs.select(*keys, F.inline(pieces)), (*keys, "start", "length")
    packed = packed_sequences(pieces.select(F.struct(*names).alias("doc_id"), "tokens"), "tokens", capacities)
    whole = lambda p: F.struct(*[p["doc_id"][c].alias(c) for c in names], p["length"].alias("tokens"))
    return packed.withColumn("pieces", F.transform("pieces", whole))


def training_sequences(docs: DataFrame, tokenizer_file: str, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """``packed_texts`` with the ``text`` of every piece.

    Rows may share a ``doc_id`` or have none, so texts are found by id and digest.
    """
    packed = packed_texts(docs.select("doc_id", F.sha2("text", 256).alias("digest"), "text"), tokenizer_file, capacities, ("doc_id", "digest"))
    pieces = packed.select("sequence_id", "capacity", "used", F.posexplode("pieces").alias("place", "piece"))
    pieces = pieces.select("*", F.col("piece.doc_id").alias("id"), F.col("piece.digest").alias("digest"))
    texts = docs.where("text != ''").select(F.col("doc_id").alias("own_id"), F.sha2("text", 256).alias("own_digest"), "text").dropDuplicates(["own_id", "own_digest"])
    found = pieces.join(texts, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own_digest")))
    start, length = F.col("piece.start"), F.col("piece.length")
    text = F.substring("text", (start + 1).cast("int"), length.cast("int"))
    piece = F.struct("place", F.col("id").alias("doc_id"), start.alias("start"), length.alias("length"), F.col("piece.tokens").alias("tokens"), text.alias("text"))
    whole = found.select("sequence_id", "capacity", "used", piece.alias("piece")).groupBy("sequence_id", "capacity", "used").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    return whole.withColumn("pieces", F.transform("pieces", lambda p: p.dropFields("place")))
