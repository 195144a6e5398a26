"""SimHash fingerprints of documents, and a search by Hamming distance.

Every run of three words votes with the bits of its hash, as often as it occurs; a bit of the
fingerprint is set when most votes set it. The angle between two texts' term vectors shows in
the share of bits that differ.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast import workspace
from salescast.functions.columns import pin
from salescast.llm.text_statistics import word_array

BITS = 128
#: Fingerprints of near copies differ in so many bits at most.
RADIUS = 6
_HALVES = range(BITS // 64)
_SALTS = 16
_LANES = (1 << 32) + 1  # adds up bit j and bit j + 32 in one sum


def _terms(text: str) -> Column:
    """Each word with the two after it, as far as there are any."""
    words = F.col(text)
    return F.transform(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.struct(*[F.xxhash64(F.lit(s), F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias(f"h{s}") for s in _HALVES]))


def with_fingerprints(texts: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """Columns ``keys``, which identify a row, and ``f0``, ``f1``: the halves of its fingerprint.

    A text without words has a fingerprint without set bits.
    """
    words = pin(texts.select(*keys, text), _words=word_array(F.coalesce(text, F.lit(""))))
    terms = words.select(*keys, F.explode_outer(F.when(F.size("_words") > 0, _terms("_words"))).alias("_term")).select(*keys, "_term.*")
    sums = [F.sum(F.shiftrightunsigned(f"h{s}", j).bitwiseAND(F.lit(_LANES))).alias(f"s{s}_{j}") for s in _HALVES for j in range(32)]
    votes = terms.groupBy(*keys).agg(F.count("*").alias("_n"), *sums)

    def half(s: int) -> Column:
        low = [F.when(2 * F.col(f"s{s}_{j}").bitwiseAND(F.lit(0xFFFFFFFF)) > F.col("_n"), F.lit(1 << j)).otherwise(F.lit(0)) for j in range(32)]
        high = [F.when(2 * F.shiftrightunsigned(f"s{s}_{j}", 32) > F.col("_n"), F.lit(1 << j)).otherwise(F.lit(0)) for j in range(32)]
        total = lambda bits: sum(bits, F.lit(0).cast("long"))
        return F.shiftleft(total(high), 32).bitwiseOR(total(low))

    return votes.select(*keys, *[half(s).alias(f"f{s}") for s in _HALVES])


def distance(a: list[Column], b: list[Column]) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b, strict=True)), F.lit(0))


def likeness(a: list[Column], b: list[Column]) -> Column:
    """Cosine of the angle that the differing bits stand for, 0 at least."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(math.pi / BITS)))


def _near_pairs(queries: DataFrame, table: DataFrame, radius: int) -> DataFrame:
    """Pairs of fingerprints (``a0``, ``a1``) of queries and (``b0``, ``b1``) within ``radius`` bits.

    The bits are cut into ``radius + 2`` blocks. Of these at least two are equal in a matching
    pair, so one table for each two blocks, keyed by their bits, finds every pair.
    """
    blocks = radius + 2
    size = math.ceil(BITS / blocks)
    bits = F.concat(*[F.lpad(F.bin(f"f{s}"), 64, "0") for s in _HALVES])
    block = lambda i: F.substring(bits, i * size + 1, size)
    tables = F.array(*[F.xxhash64(F.lit(i), block(i), F.lit(j), block(j)) for i, j in combinations(range(blocks), 2)])
    groups = [t.select("f0", "f1").distinct().select("f0", "f1", F.explode(tables).alias("key")) for t in (queries, table)]
    a, b = (g.select("key", *[F.col(f"f{s}").alias(f"{n}{s}") for s in _HALVES]) for g, n in zip(groups, "ab", strict=True))
    own, other = ([F.col(f"{n}{s}") for s in _HALVES] for n in "ab")
    # Spark judges the size before explode(): it would broadcast what is many times larger after it.
    return a.join(b.hint("merge"), "key").where(distance(own, other) <= radius).select(*own, *other).distinct()


def near_fingerprints(queries: DataFrame, table: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs (``query``, ``match``) of ids whose fingerprints differ in at most ``radius`` bits.

    Both inputs have ``id``, ``f0`` and ``f1``. Rows with equal fingerprints are compared once.
    """
    pairs = _near_pairs(queries, table, radius)
    for side, rows, name in (("a", queries, "query"), ("b", table, "match")):
        pairs = pairs.join(rows.select(F.col("id").alias(name), *[F.col(f"f{s}").alias(f"{side}{s}") for s in _HALVES]), [f"{side}{s}" for s in _HALVES])
    return pairs.select("query", "match")


def with_near_counts(prints: DataFrame, asked: Column, name: str, radius: int = RADIUS) -> DataFrame:
    """Add ``name``: how many other fingerprints of the table lie within ``radius`` bits.

    Only rows for which ``asked`` holds are searched for; the others get null. Copies count once.
    ``prints`` has ``f0`` and ``f1`` and should be written down, as it is read three times.
    """
    pairs = _near_pairs(prints.where(asked), prints, radius)
    near = pairs.groupBy("a0", "a1").agg((F.count("*") - 1).alias(name))
    # Copies share a fingerprint, so its count is laid out several times and they choose one.
    near = near.select(F.col("a0").alias("f0"), F.col("a1").alias("f1"), name, F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    salted = prints.where(asked).withColumn("salt", (F.rand(1) * _SALTS).cast("int"))
    found = salted.join(near.hint("merge"), ["f0", "f1", "salt"]).drop("salt")
    return found.unionByName(prints.where(~asked).withColumn(name, F.lit(None).cast("long")))


def _with_neighbours(docs: DataFrame) -> DataFrame:
    """Lay documents out in blocks of descending ``doc_id``.

    Adds ``block``, ``place`` (in the block) and ``guest``. Each block ends with a copy of the
    document that begins the next one, marked as guest, so the following document is always in
    the same block; after the last block comes the first. Blocks are cut at quantiles of the
    ids, in number a few for each shuffle partition.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("id", [i / n for i in range(1, n)], 10 * n)).first()[0] or []
    cuts = sorted(set(cuts))
    block = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>"), lambda c: c >= F.col("id")))
    docs = docs.withColumn("own_block", block)
    heads = sorted((r.block, r.head) for r in docs.groupBy(F.col("own_block").alias("block")).agg(F.max("id").alias("head")).collect())
    hosts = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    host = F.create_map(*[F.lit(x) for pair in hosts.items() for x in pair])[F.col("id")] if hosts else F.lit(None).cast("int")
    places = F.array_compact(F.array(F.struct(F.col("own_block").alias("block"), F.lit(False).alias("guest")), F.when(host.isNotNull(), F.struct(host.alias("block"), F.lit(True).alias("guest")))))
    return docs.select("doc_id", "id", "text", F.inline(places))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    In the edited copy the last third of the characters gives way to as many (or all) from the
    beginning of the next document by descending ``doc_id``; after the last comes the first.
    Missing texts count as empty, a missing ``doc_id`` as the smallest. Rows that share a
    ``doc_id`` follow each other in the order of a hash of their texts. One text shuffle serves
    the neighbours and all sums.

    For every twentieth document (``doc_id`` divisible by 20) ``n_near`` counts the other
    fingerprints of the whole table within ``RADIUS`` bits; for the rest it is null.
    """
    workspace.ensure_checkpoint_dir(docs.sparkSession)
    order = Window.partitionBy("block").orderBy("guest", F.desc("id"), F.xxhash64("text"))
    rows = _with_neighbours(docs).select("*", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next"))
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.when(~F.col("guest"), F.concat(F.left("text", n - cut), F.left("next", cut)))
    rows = pin(rows, edited=edited)
    rows = rows.select("block", "place", "guest", "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), F.posexplode(F.array("text", "edited")).alias("side", "text"))
    keys = ["block", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    prints = with_fingerprints(rows, "text", [*keys, "side"])
    sides = [F.max(F.when(F.col("side") == i, F.col(f"f{s}"))).alias(f"{name}{s}") for i, name in enumerate(("own", "edited")) for s in _HALVES]
    prints = prints.groupBy(*keys).agg(*sides)
    order = Window.partitionBy("block").orderBy("place")
    prints = prints.select("*", *[F.lead(f"own{s}").over(order).alias(f"next{s}") for s in _HALVES]).where(~F.col("guest"))
    own, edited, following = ([F.col(f"{n}{s}") for s in _HALVES] for n in ("own", "edited", "next"))
    shown = lambda halves: F.lower(F.concat(*[F.lpad(F.hex(h), 16, "0") for h in halves]))
    prints = prints.select(
        "doc_id", "n_chars", "edited_sha256", shown(own).alias("fingerprint"), shown(edited).alias("edited_fingerprint"),
        likeness(own, edited).alias("near_edited"), likeness(own, following).alias("near_next"), *[h.alias(f"f{s}") for s, h in enumerate(own)],
    ).checkpoint()
    asked = F.coalesce(F.col("doc_id") % 20 == 0, F.lit(False))
    return with_near_counts(prints, asked, "n_near").drop("f0", "f1")
