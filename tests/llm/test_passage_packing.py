"""Packed columns of numbers take little more room than their changing bytes. All numbers are made up."""

from __future__ import annotations

import numpy as np

from salescast.llm.repeated_passages import _pack, _unpack


def test_leading_zeros_take_no_room():
    draw = np.random.default_rng(3)
    hashes, starts = draw.integers(-(1 << 31), 1 << 31, 50_000), draw.integers(0, 256, 50_000)
    text = np.frombuffer(b"some words", np.uint8)
    packed = _pack(hashes, starts, text=text)
    assert len(packed) < 5.3 * len(hashes)
    columns, rest = _unpack(packed, 2)
    assert (columns == [hashes, starts]).all() and rest.tobytes() == text.tobytes()


def test_nothing_to_pack():
    none = np.zeros(0, np.int64)
    columns, rest = _unpack(_pack(none, none, text=none.view(np.uint8)), 2)
    assert columns.shape == (2, 0) and not len(rest)
