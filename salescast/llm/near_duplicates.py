"""Groups of near-duplicate documents: MinHash bands propose links, odd sketches sift them,
full shingle sets confirm them.

Documents with equal shingle sets are one node from the start, so thousands of copies cost as
much as one text. Nodes that share band buckets, also through others, form a cluster. Each
node is first compared with one other only, the smallest in any of its buckets; the confirmed
links join most of a group. What is still apart in a cluster is then compared completely, in
blocks of bounded size that bring their shingle sets along. No link that could join two
components is left out, yet pairs inside a component are neither listed nor compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast import workspace
from salescast.llm.components import connected_components
from salescast.llm.frequent_keys import join_by_frequent_key
from salescast.llm.names import free_prefix
from salescast.llm.words import Words, mix, slices, text_buffer

BAND_ROWS = 5
#: Chance that the bands miss a pair exactly at the threshold.
MISS = 1e-6
SKETCH_WORDS = 4  # of 64 bits
BLOCK = 1024
_SLICE_BYTES = 1 << 20
NO_ID = np.iinfo(np.int64).max


def bands_for(threshold: float) -> int:
    """Bands of ``BAND_ROWS`` samples so that a pair at the threshold is missed with ``MISS`` at most."""
    return math.ceil(math.log(MISS) / math.log(1 - threshold**BAND_ROWS))


def flips_allowed(threshold: float, samples: int) -> int:
    """Most bits in which the sketches of a pair at the threshold differ, six deviations included.

    Samples that differ flip two bits each, some of which cancel out.
    """
    differ = (1 - threshold) * samples + 6 * math.sqrt(threshold * (1 - threshold) * samples)
    bits = 64 * SKETCH_WORDS
    share = (1 - (1 - 2 / bits) ** (2 * differ)) / 2
    return math.ceil(bits * share + 6 * math.sqrt(bits * share * (1 - share)) / 2)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and where each text begins.

    A shingle is ``size`` consecutive words with A-Z lower-cased; a text with fewer words has
    its whole word sequence as the only one, a text without words none.
    """
    words = Words(*text_buffer(texts), lower=True)
    h, counts = words.hashes(), words.counts
    sums = np.zeros(len(h), np.uint64)
    for i in range(size):
        sums[: len(h) - i] += h[i:] * np.uint64(2 * i + 1)
    shingles = np.maximum(counts - size + 1, np.minimum(counts, 1))
    begin = np.r_[0, np.cumsum(shingles)]
    at = np.arange(begin[-1]) + np.repeat(words.first[:-1] - begin[:-1], shingles)
    values = sums[at]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = h[words.first[i] : words.first[i + 1]]
        values[begin[i]] = (own * np.arange(1, 2 * len(own), 2, dtype=np.uint64)).sum(dtype=np.uint64) + np.uint64(len(own))
    values = mix(values)
    new = np.ones(len(values), bool)
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
        values[a:b].sort()
        new[a + 1 : b] = values[a + 1 : b] != values[a : b - 1]
    return values[new], np.r_[0, np.cumsum(new)][begin]


def set_keys(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One hash for each shingle set; equal sets have equal keys."""
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)))]
    return mix(sums[begin[1:]] - sums[begin[:-1]] + np.diff(begin).astype(np.uint64))


def _signatures(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """Per document: its set's size and key, band hashes and odd sketch."""
    samples = bands * BAND_ROWS
    random = np.random.Generator(np.random.PCG64(7))
    factors = random.integers(0, 1 << 63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    masks = random.integers(0, 1 << 63, samples, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text", _SLICE_BYTES)):
            values, begin = shingle_sets(part.column("text"), size)
            n = np.diff(begin)
            full = np.flatnonzero(n)
            lowest = np.zeros((samples, len(full)), np.uint64)
            for i in range(samples if len(full) else 0):
                lowest[i] = np.minimum.reduceat((values ^ masks[i]) * factors[i], begin[:-1][full])
            lowest = mix(lowest + np.arange(samples, dtype=np.uint64)[:, None])
            odd = np.zeros((len(full), SKETCH_WORDS), np.uint64)
            for row in lowest:
                odd[np.arange(len(full)), row % np.uint64(SKETCH_WORDS)] ^= np.uint64(1) << (row >> np.uint64(58))
            band = np.zeros((bands, part.num_rows), np.uint64)
            band[:, full] = mix(lowest.reshape(bands, BAND_ROWS, -1).sum(axis=1, dtype=np.uint64))
            sketch = np.zeros((part.num_rows, SKETCH_WORDS), np.uint64)
            sketch[full] = odd
            keys = pa.array(set_keys(values, begin).view(np.int64), mask=n == 0)
            yield pa.record_batch(
                {
                    "id": part.column("id"),
                    "text_hash": part.column("text_hash"),
                    "n_shingles": pa.array(n),
                    "node": keys,
                    "bands": pa.FixedSizeListArray.from_arrays(band.T.ravel().view(np.int64), bands).cast(pa.list_(pa.int64())),
                    "sketch": pa.FixedSizeListArray.from_arrays(sketch.ravel().view(np.int64), SKETCH_WORDS).cast(pa.list_(pa.int64())),
                }
            )

    return docs.mapInArrow(sign, "id long, text_hash long, n_shingles long, node long, bands array<long>, sketch array<long>")


def _shingles_of(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The full shingle set of each node, from the text of its first document."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text", _SLICE_BYTES)):
            values, begin = shingle_sets(part.column("text"), size)
            keys = set_keys(values, begin).view(np.int64)
            own = keys == part.column("node").to_numpy()  # another text may have the same doc_id
            sets = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(values.view(np.int64)))
            yield pa.record_batch({"node": pa.array(keys), "shingles": sets}).filter(pa.array(own))

    texts = docs.join(nodes.select("id", "node"), "id").select("node", "text")
    return texts.mapInArrow(build, "node long, shingles array<long>").dropDuplicates(["node"])


def _flips(a: str, b: str) -> Column:
    """Bits in which two sketches differ."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_WORDS)), F.lit(0))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose full sets reach the threshold."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def _links_in_block(cell: pa.Table, flips: int, percent: int) -> pa.Table:
    """Confirmed links that join components of one block; ``other`` marks the members to compare with all."""
    other, core = cell.column("other").to_numpy(), cell.column("core").to_numpy()
    node, root = cell.column("node").to_numpy(), cell.column("component").to_numpy().copy()
    sketch = np.array(cell.column("sketch").to_pylist(), dtype=np.int64).reshape(-1, SKETCH_WORDS).view(np.uint64)
    sets = cell.column("shingles").combine_chunks()
    begin = sets.offsets.to_numpy()
    distinct, values = np.unique(sets.values.to_numpy(), return_inverse=True)
    own = np.zeros(len(distinct), np.int32)  # 1 for each shingle of the member in turn
    size = np.diff(begin)
    members = np.flatnonzero(~other)
    found = []
    for k in np.flatnonzero(other):
        # Of two members outside the largest component, only the larger node looks for the smaller.
        near = members[(root[members] != root[k]) & (core[members] | (node[members] < node[k]))]
        near = near[100 * np.minimum(size[near], size[k]) >= percent * np.maximum(size[near], size[k])]
        near = near[np.bitwise_count(sketch[near] ^ sketch[k]).sum(axis=1) <= flips]
        if not len(near):
            continue
        ends = np.cumsum(size[near])
        at = np.arange(ends[-1]) + np.repeat(begin[near] - ends + size[near], size[near])
        own[values[begin[k] : begin[k + 1]]] = 1
        common = np.add.reduceat(own[values[at]], ends - size[near])
        own[values[begin[k] : begin[k + 1]]] = 0
        for m in near[100 * common >= percent * (size[near] + size[k] - common)]:
            if root[m] != root[k]:
                found.append((node[k], node[m]))
                root[root == root[m]] = root[k]
    a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def _links_between(members: DataFrame, flips: int, percent: int) -> DataFrame:
    """Links between different components of one cluster.

    The members outside a cluster's largest component are compared with all members, block by
    block. ``members`` has ``cluster``, ``node``, ``component``, ``sketch`` and ``shingles``.
    """
    sizes = members.groupBy("cluster", "component").count()
    clusters = sizes.groupBy("cluster").agg(F.sum("count").alias("n"), F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("kinds"))
    clusters = clusters.where("kinds > 1").select("cluster", F.col("top.component").alias("main"), "n", (F.col("n") - F.col("top.count")).alias("others"))
    cells = lambda rows: F.ceil(F.col(rows) / BLOCK).cast("int")
    all_cells = lambda rows: F.explode(F.sequence(F.lit(0), cells(rows) - 1))
    own_cell = lambda rows: F.pmod(F.xxhash64("node"), cells(rows)).cast("int")
    rows = members.join(clusters, "cluster")
    columns = ["cluster", "node", "component", "sketch", "shingles", (F.col("component") == F.col("main")).alias("core")]
    every = rows.select(*columns, own_cell("n").alias("i"), all_cells("others").alias("j"), F.lit(False).alias("other"))
    outside = rows.where("component != main").select(*columns, all_cells("n").alias("i"), own_cell("others").alias("j"), F.lit(True).alias("other"))
    return every.union(outside).groupBy("cluster", "i", "j").applyInArrow(lambda cell: _links_in_block(cell, flips, percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of each document under links of at least ``percent`` % common shingles.

    Returns one row per input row: ``id`` (``doc_id``; a missing one counts as the largest
    number), ``text_hash``, ``n_shingles``, ``node`` (key of the shingle set, null without words) and
    ``component_id``, the smallest id reachable. Documents without words are linked to none.
    """
    spark = docs.sparkSession
    workspace.ship_package(spark)
    workspace.ensure_checkpoint_dir(spark)
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    bands = bands_for(percent / 100)
    flips = flips_allowed(percent / 100, bands * BAND_ROWS)
    signed = _signatures(docs, shingle_words, bands).checkpoint()

    nodes = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    placed = nodes.select("node", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where("lead < last").select("band", "lead")
    together = placed.join(shared, "band").where("node != lead").select(F.col("node").alias("a"), F.col("lead").alias("b")).distinct().checkpoint()
    clusters = connected_components(together).withColumnRenamed("component", "cluster")
    close = clusters.join(nodes, "node").checkpoint()
    sets = _shingles_of(docs, close, shingle_words).checkpoint()

    first = together.groupBy("a").agg(F.min("b").alias("b"))
    for side, name in (("a", "x"), ("b", "y")):
        first = first.join(close.select(F.col("node").alias(side), F.col("sketch").alias(name)), side)
    links = _confirmed(first.where(_flips("x", "y") <= flips).select("a", "b"), sets, percent).checkpoint()

    apart = close.select("cluster", "node", "sketch").join(connected_components(links), "node", "left")
    apart = apart.withColumn("component", F.coalesce("component", "node")).join(sets, "node")
    labels = connected_components(links.union(_links_between(apart, flips, percent)))
    # Groups are named among the distinct sets; the documents, of which many may share one set, come last.
    own = nodes.select("node", "id")
    linked = labels.join(own, "node").checkpoint()
    smallest = linked.groupBy("component").agg(F.min("id").alias("first_id"))
    linked = join_by_frequent_key(linked, smallest, "component", "first_id", spread_by="node").select("node", "first_id")
    named = own.join(linked, "node", "left").select("node", F.coalesce("first_id", "id").alias("component_id"))
    rows = signed.select("id", "text_hash", "n_shingles", "node")
    out = join_by_frequent_key(rows, named, "node", "component_id", spread_by="id")
    return out.withColumn("component_id", F.coalesce("component_id", "id"))


def near_duplicate_report(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: size of its shingle set, its component, and whether it is the one to keep.

    A missing ``doc_id`` stays missing; such a document is kept if nothing links to it.
    """
    missing = F.lit(NO_ID)
    groups = near_duplicate_groups(docs, shingle_words, percent)
    return groups.select(
        F.nullif("id", missing).alias("doc_id"),
        "n_shingles",
        F.nullif("component_id", missing).alias("component_id"),
        (F.col("id") == F.col("component_id")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group; columns stay as they are.

    Of rows that share both ``doc_id`` and text one stays. Documents without words stay.
    """
    keys = [free_prefix(docs) + name for name in ("id", "text")]
    keyed = docs.withColumns(dict(zip(keys, (F.coalesce("doc_id", F.lit(NO_ID)), F.xxhash64("text")), strict=True)))
    groups = near_duplicate_groups(docs, shingle_words, percent).where("node is not null")
    rows = groups.select("component_id", F.struct("id", "text_hash").alias("row")).distinct().checkpoint()
    first = rows.groupBy("component_id").agg(F.min("row").alias("first"))
    gone = join_by_frequent_key(rows, first, "component_id", "first", spread_by="row").where("row != first").select(F.col("row.id").alias(keys[0]), F.col("row.text_hash").alias(keys[1]))
    return keyed.join(gone, keys, "left_anti").dropDuplicates(keys).select(*docs.columns)
