"""Boosted deal trees: learnt alike in one task and over many. All rows are made up for the test."""

from __future__ import annotations

import numpy as np

from salescast.operators import tree_boosting

GROUPS = [["a"], ["b"], ["red", "blue"]]


def test_groups_counted_at_once_give_the_sums_of_each():
    draw = np.random.default_rng(5)
    sizes = [64, 3, 26, 0, 4, 11, 8]
    codes = np.array([draw.integers(0, max(size, 1), 4_000) for size in sizes], np.uint8)
    block = tree_boosting.Block(0, codes, draw.integers(0, 2, 4_000).astype(np.float32), np.zeros(4_000, np.float32))
    block.begin(0, tree_boosting.BoostingSettings(trees=1, depth=2, rate=0.1))
    block.place = draw.integers(0, 4, 4_000)
    asked = np.array([1, 2])
    assert len(block.combine(sizes)) <= 3
    sums = block.sums(asked, sizes)
    start = 0
    for own, size in zip(codes, sizes, strict=True):
        for i, place in enumerate(asked):
            for b in range(size):
                rows = (own == b) & (block.place == place)
                assert sums[:, i, start + b].tolist() == [block.gradient[rows].sum(dtype=float), block.curvature[rows].sum(dtype=float)]
        start += size
