"""Boosted trees with log loss, fitted to rows that are spread over the cluster.

Columns are cut into few bins once. A tree then needs, for every level, only sums of gradients
and curvatures for each node and bin. Each task adds up those of its own block of rows, and the
driver chooses the splits from the total. Blocks hold a byte or two for each value and stay in
memory. Few rows form a single block, and all its trees grow inside one task.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast import workspace
from salescast.operators.forest import NODES, NODES_SCHEMA

BINS = 64
#: Up to so many rows the exchange between tasks would cost more than it saves.
ROWS_OF_ONE_TASK = 100_000
MAX_ROWS_PER_BLOCK = 1_000_000
#: Scores are added up anew after so many trees, which bounds what a lost block has to repeat.
TREES_PER_LINEAGE = 50
#: As usual for boosted trees: added to the curvature of a leaf, and its least curvature.
_SHRINKAGE = 1.0
_MIN_CURVATURE = 1.0
#: So many combined bins of several groups are counted at once, at most.
_COMBINED_BINS = 1 << 11


def _together(sizes: list[int]) -> list[list[int]]:
    """Groups of columns that are counted at once; those of size 0 are left out."""
    found: list[tuple[int, list[int]]] = []
    for g in sorted((g for g, size in enumerate(sizes) if size), key=lambda g: -sizes[g]):
        for i, (bins, groups) in enumerate(found):
            if bins * sizes[g] <= _COMBINED_BINS:
                found[i] = bins * sizes[g], [*groups, g]
                break
        else:
            found.append((sizes[g], [g]))
    return [groups for _, groups in found]


@dataclass(frozen=True)
class BoostingSettings:
    trees: int
    depth: int
    rate: float
    row_sample: float = 1.0
    feature_sample: str = "all"
    seed: int = 42


@dataclass(frozen=True)
class Level:
    """Splits of all nodes of one level: codes in (``low``, ``high``] of a group go to the right.

    A node that is not split sends all rows to the left; its ``column`` is -1.
    """

    group: np.ndarray
    low: np.ndarray
    high: np.ndarray
    column: np.ndarray
    threshold: np.ndarray


@dataclass(frozen=True)
class Tree:
    """Levels from the root on, and what each place below the last one adds to the log odds."""

    levels: list[Level]
    steps: np.ndarray


class Block:
    """Some rows: ``codes`` has one line for each group of columns, ``scores`` are log odds."""

    def __init__(self, number: int, codes: np.ndarray, labels: np.ndarray, scores: np.ndarray):
        self.number, self.codes, self.labels, self.scores = number, codes, labels, scores
        self.combined: tuple[list[int], list[tuple[list[int], np.ndarray]]] = [], []

    def __reduce__(self):
        return Block, (self.number, self.codes, self.labels, self.scores)

    def begin(self, tree: int, settings: BoostingSettings) -> None:
        chance = 1 / (1 + np.exp(-self.scores))
        self.gradient, self.curvature = chance - self.labels, chance * (1 - chance)
        if settings.row_sample < 1:
            drawn = np.random.default_rng([settings.seed, tree, self.number]).random(len(chance), np.float32) < settings.row_sample
            self.gradient, self.curvature = self.gradient * drawn, self.curvature * drawn
        self.place = np.zeros(len(chance), np.int64)

    def descend(self, level: Level) -> None:
        rows = len(self.place)
        code = self.codes.ravel().take((level.group * rows).take(self.place) + np.arange(rows))
        right = (code > level.low.take(self.place)) & (code <= level.high.take(self.place))
        self.place = 2 * self.place + right

    def combine(self, sizes: list[int]) -> list[tuple[list[int], np.ndarray]]:
        """The groups that are counted at once, with their combined bins; kept for the next level."""
        if self.combined[0] != sizes:
            found = []
            for groups in _together(sizes):
                bins = self.codes[groups[0]].astype(np.int64)
                for g in groups[1:]:
                    bins = bins * sizes[g] + self.codes[g]
                found.append((groups, bins))
            self.combined = sizes, found
        return self.combined[1]

    def sums(self, asked: np.ndarray, sizes: list[int]) -> np.ndarray:
        """Gradients and curvatures of the ``asked`` places by bin; groups of size 0 are left out."""
        rank = np.full(self.place.max(initial=0) + asked.max() + 1, -1)
        rank[asked] = np.arange(len(asked))
        node = rank[self.place]
        rows = slice(None) if (node >= 0).all() else np.flatnonzero(node >= 0)
        node, weights = node[rows], [w[rows].astype(float) for w in (self.gradient, self.curvature)]
        # Rows are counted once for several groups; the sums of each follow from the combined bins.
        found: dict[int, np.ndarray] = {}
        for groups, bins in self.combine(sizes):
            at = bins[rows] if len(asked) == 1 else node * math.prod(sizes[g] for g in groups) + bins[rows]
            shape = (2, len(asked), *[sizes[g] for g in groups])
            sums = np.stack([np.bincount(at, w, math.prod(shape[1:])) for w in weights]).reshape(shape)
            for axis, g in enumerate(groups, 2):
                found[g] = sums.sum(axis=tuple(a for a in range(2, len(shape)) if a != axis))
        return np.concatenate([found[g] for g in sorted(found)], axis=2)

    def add(self, trees: list[Tree]) -> Block:
        scores = self.scores.copy()
        for tree in trees:
            self.place = np.zeros(len(scores), np.int64)
            for level in tree.levels:
                self.descend(level)
            scores += tree.steps[self.place].astype(np.float32)
        return Block(self.number, self.codes, self.labels, scores)


class OneBlock:
    """Sums over rows that are all here."""

    def __init__(self, block: Block, settings: BoostingSettings):
        self.block, self.settings = block, settings

    def sums(self, trees: list[Tree], levels: list[Level], asked: np.ndarray, sizes: list[int]) -> np.ndarray:
        if levels:
            self.block.descend(levels[-1])
        else:
            if trees:  # all but the last level were descended while it grew
                self.block.descend(trees[-1].levels[-1])
                self.block.scores = self.block.scores + trees[-1].steps[self.block.place].astype(np.float32)
            self.block.begin(len(trees), self.settings)
        return self.block.sums(asked, sizes)


class SpreadBlocks:
    """Sums over blocks on the cluster; each call is one job."""

    def __init__(self, blocks: RDD, settings: BoostingSettings):
        self.first, self.now, self.settings = blocks, blocks, settings

    def sums(self, trees: list[Tree], levels: list[Level], asked: np.ndarray, sizes: list[int]) -> np.ndarray:
        before, settings, number = self.now, self.settings, len(trees)
        if trees and not levels:
            anew = number % TREES_PER_LINEAGE == 0
            new = list(trees) if anew else trees[-1:]
            self.now = (self.first if anew else before).map(lambda block: block.add(new)).persist(StorageLevel.MEMORY_AND_DISK)

        def of(block: Block) -> np.ndarray:
            block.begin(number, settings)
            for level in levels:
                block.descend(level)
            return block.sums(asked, sizes)

        total = self.now.map(of).treeReduce(np.add, depth=1 if self.now.getNumPartitions() <= 64 else 2)
        if before is not self.now and before is not self.first:
            before.unpersist()
        return total

    def close(self) -> None:
        for blocks in (self.now, self.first):
            blocks.unpersist()


@dataclass(frozen=True)
class Columns:
    """Groups of columns: a number with its ``cuts``, or 0/1 columns of which at most one is 1."""

    groups: list[list[str]]
    cuts: list[np.ndarray | None]

    @property
    def names(self) -> list[str]:
        return [name for group in self.groups for name in group]

    @property
    def sizes(self) -> list[int]:
        return [len(group if cuts is None else cuts) + 1 for group, cuts in zip(self.groups, self.cuts, strict=True)]


def _splits(sums: np.ndarray, columns: Columns, sizes: list[int], drawn: np.ndarray) -> tuple[Level, np.ndarray]:
    """The best split of each node, and the sums of both sides (2, nodes, 2)."""
    score = lambda s: s[0] ** 2 / (s[1] + _SHRINKAGE)
    nodes = sums.shape[1]
    total = sums[:, :, : next(s for s in sizes if s)].sum(axis=2)
    sides = np.stack([total, np.zeros_like(total)], axis=2)
    level = Level(np.zeros(nodes, int), np.full(nodes, 1 << 30), np.full(nodes, 1 << 30), np.full(nodes, -1), np.zeros(nodes))
    used = [g for g, size in enumerate(sizes) if size > 1]
    if not used:
        return level, sides
    # All groups side by side, filled up with empty bins that no split may use.
    first_column = np.cumsum([0, *map(len, columns.groups)])
    start = np.cumsum([0, *sizes])
    own = np.zeros((2, nodes, len(used), max(sizes)))
    allowed = np.zeros((len(used), max(sizes) - 1), bool)
    single = np.array([columns.cuts[g] is None for g in used])
    for i, g in enumerate(used):
        own[:, :, i, : sizes[g]] = sums[:, :, start[g] : start[g + 1]]
        allowed[i, : sizes[g] - 1] = drawn[first_column[g] : first_column[g + 1]] if single[i] else True
    # To the right go the bins above a cut, or the one bin of a 0/1 column.
    every = total[:, :, None, None]
    right = every - np.cumsum(own, axis=3)[..., :-1]
    right[:, :, single] = own[:, :, single, 1:]
    left = every - right
    fits = (np.minimum(left[1], right[1]) >= _MIN_CURVATURE) & allowed
    gain = np.where(fits, score(left) + score(right) - score(every), 0)
    cut = np.argmax(gain, axis=2)
    gains = np.take_along_axis(gain, cut[:, :, None], axis=2)[:, :, 0]
    best, chosen = np.zeros(nodes), np.full(nodes, -1)
    for i in range(len(used)):
        better = gains[:, i] > best + 1e-9
        best[better], chosen[better] = gains[better, i], i
    for node in np.flatnonzero(chosen >= 0):
        i = chosen[node]
        g, at = used[i], cut[node, i]
        level.group[node], level.low[node] = g, at
        if single[i]:
            level.high[node], level.column[node], level.threshold[node] = at + 1, first_column[g] + at, 0.5
        else:
            level.column[node], level.threshold[node] = first_column[g], columns.cuts[g][at]
        sides[:, node, 0], sides[:, node, 1] = left[:, node, i, at], right[:, node, i, at]
    return level, sides


def _grow(sums: Callable[[list[Level], np.ndarray, list[int]], np.ndarray], columns: Columns, settings: BoostingSettings, drawn: np.ndarray) -> Tree:
    """One tree over the ``drawn`` columns."""
    edges = np.cumsum([0, *map(len, columns.groups)])
    sizes = [size if drawn[a:b].any() else 0 for size, a, b in zip(columns.sizes, edges, edges[1:], strict=False)]
    levels: list[Level] = []
    known = sums(levels, np.zeros(1, int), sizes)
    while True:
        level, sides = _splits(known, columns, sizes, drawn)
        levels.append(level)
        if len(levels) == settings.depth or (level.column < 0).all():
            ends = sides.reshape(2, -1)
            return Tree(levels, -settings.rate * ends[0] / (ends[1] + _SHRINKAGE))
        # Only the lighter side is summed up; the other one is what it leaves of the node.
        lighter = np.argmin(sides[1], axis=1)
        nodes = np.arange(len(lighter))
        split = level.column >= 0
        below = np.zeros((2, 2 * len(nodes), known.shape[2]))
        asked = 2 * nodes + lighter
        below[:, asked[split]] = sums(levels, asked[split], sizes)
        below[:, 2 * nodes + 1 - lighter] = known - below[:, asked]
        known = below


def boost(rows: OneBlock | SpreadBlocks, columns: Columns, settings: BoostingSettings) -> Iterator[Tree]:
    """The trees, one after the other."""
    trees: list[Tree] = []
    names = len(columns.names)
    share = 1.0 if settings.feature_sample == "all" else float(settings.feature_sample)
    for number in range(settings.trees):
        drawn = np.zeros(names, bool)
        draw = np.random.default_rng([settings.seed, number])
        drawn[draw.permutation(names)[: max(1, math.ceil(share * names))]] = True
        trees.append(_grow(lambda *asked: rows.sums(trees, *asked), columns, settings, drawn))
        yield trees[-1]


def _nodes(number: int, tree: Tree, start: float, trees: int) -> pa.RecordBatch:
    """A tree as rows; its leaves are scaled so that their mean over all trees is the log odds."""
    rows: list[list] = []

    def add(level: int, place: int) -> int:
        while level < len(tree.levels) and tree.levels[level].column[place] < 0:
            level, place = level + 1, 2 * place
        at = len(rows)
        rows.append([-1, 0.0, -1, -1, 0.0])
        if level == len(tree.levels):
            rows[at][4] = start + trees * float(tree.steps[place])
        else:
            split = tree.levels[level]
            rows[at][:4] = int(split.column[place]), float(split.threshold[place]), add(level + 1, 2 * place), add(level + 1, 2 * place + 1)
        return at

    add(0, 0)
    kinds = [pa.int32(), pa.float64(), pa.int32(), pa.int32(), pa.float64()]
    values = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.record_batch([pa.array([number] * len(rows), pa.int32()), pa.array(range(len(rows)), pa.int32()), *values], ["tree", "node", *NODES])


def _block(batches: list[pa.RecordBatch], columns: Columns, number: int, start: float) -> Block:
    table = pa.Table.from_batches(batches)
    codes = np.zeros((len(columns.groups), len(table)), np.min_scalar_type(max(columns.sizes)))
    position = 0
    for own, names, cuts in zip(codes, columns.groups, columns.cuts, strict=True):
        for i, _ in enumerate(names):
            values = table.column(position).to_numpy()
            if cuts is None:
                own[values == 1] = i + 1
            else:
                own[:] = np.searchsorted(cuts, values)
            position += 1
    return Block(number, codes, table.column(position).to_numpy().astype(np.float32), np.full(len(table), start, np.float32))


def fit_boosted_trees(rows: DataFrame, groups: list[list[str]], label: str, settings: BoostingSettings) -> DataFrame:
    """The nodes of all trees, as ``forest_probability`` reads them; it then gives the log odds.

    ``groups`` has a list for each number, and one for each set of 0/1 columns of which at most
    one is 1. ``label`` is 0 or 1; no column may be null.
    """
    spark = rows.sparkSession
    workspace.ship_package(spark)
    numbers = [group[0] for group in groups if len(group) == 1]
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.agg(F.count("*"), F.avg(label), *[F.percentile_approx(F.col(c).cast("double"), shares) for c in numbers]).first()
    cuts = iter(found[2:])
    columns = Columns(groups, [np.unique(next(cuts) or [0.0]) if len(group) == 1 else None for group in groups])
    mean = min(max(found[1] or 0.0, 1e-6), 1 - 1e-6)
    start, count = math.log(mean / (1 - mean)), found[0]
    values = rows.select(*[F.col(c).cast("double" if len(group) == 1 else "tinyint") for group in groups for c in group], F.col(label).cast("tinyint"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            one = OneBlock(_block(batches, columns, 0, start), settings)
            for number, tree in enumerate(boost(one, columns, settings)):
                yield _nodes(number, tree, start, settings.trees)

    if count <= ROWS_OF_ONE_TASK:
        return values.coalesce(1).mapInArrow(fit, NODES_SCHEMA)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            number = TaskContext.get().partitionId()
            yield pa.record_batch([pa.array([pickle.dumps(_block(batches, columns, number, start), 5)], pa.binary())], ["block"])

    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(count / MAX_ROWS_PER_BLOCK))
    blocks = values.repartition(tasks).mapInArrow(pack, "block binary").rdd.map(lambda r: pickle.loads(r.block))
    spread = SpreadBlocks(blocks.persist(StorageLevel.MEMORY_AND_DISK), settings)
    trees = [_nodes(number, tree, start, settings.trees) for number, tree in enumerate(boost(spread, columns, settings))]
    spread.close()
    return spark.createDataFrame(pa.Table.from_batches(trees), NODES_SCHEMA)
