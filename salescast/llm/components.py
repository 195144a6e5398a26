"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast import workspace


#: Links that one task handles; link tables are small beside the corpus they come from.
TASK_ROWS = 1_000_000


def _state(links: DataFrame) -> tuple:
    """Changes whenever the set of links changes."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of all nodes in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node passes its smallest neighbour to
    its larger neighbours, then to its smaller ones. The links of a component shrink to a
    star around its smallest node in a few rounds, also for long chains. Each round is
    checkpointed, so the plan stays short and a lost executor repeats one round at most.
    """
    workspace.ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while (now := _state(links)) != before:
        before = now
        tasks = 1 + now[0] // TASK_ROWS
        links = links.coalesce(tasks)
        both = links.union(links.select("b", "a")).coalesce(tasks)
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")).coalesce(tasks)
        links = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).coalesce(tasks).distinct().coalesce(tasks)
        smallest = links.groupBy("a").agg(F.min("b").alias("m")).coalesce(tasks)
        moved = links.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = moved.union(smallest).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
