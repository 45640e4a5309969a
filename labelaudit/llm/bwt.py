"""Burrows-Wheeler transforms of string collections, and their merge.

Strings are read in wide symbols (``width`` bytes) from every starting byte, so
one step along a transform covers as many bytes.  Rows of a transform are the
starts of all symbols, in the order of what follows; after its end a string
begins anew.

Two transforms are merged without comparing suffixes.  An interleaving of their
rows is refined: sorting it by the symbols in front of its rows gives the
interleaving that is right for one symbol more.  Rows that are still in one block
after h steps have a common prefix of at least h symbols.
"""

from __future__ import annotations

import numpy as np

STEPS = 5  # symbols in a string that is looked for
SMALL = 1 << 16


def numbers(keys: np.ndarray) -> np.ndarray:
    """The place (from 0) of every key among the distinct ones."""
    order = np.argsort(keys)
    out = np.empty(len(keys), np.uint16 if len(keys) < SMALL else np.uint32)
    out[order] = changes(keys[order])
    return out


def in_order(keys: np.ndarray) -> np.ndarray:
    """Stable order of 16-bit or 32-bit keys, by one or two counting sorts."""
    if keys.dtype == np.uint16:
        return np.argsort(keys, kind="stable")
    low = np.argsort(keys.astype(np.uint16), kind="stable")
    return low[np.argsort((keys[low] >> 16).astype(np.uint16), kind="stable")]


def changes(*sorted_keys: np.ndarray) -> np.ndarray:
    """Number of the run of equal keys that each place is in."""
    out = np.zeros(len(sorted_keys[0]), np.uint32)
    new = np.zeros(max(0, len(out) - 1), bool)
    for k in sorted_keys:
        new |= k[1:] != k[:-1]
    np.cumsum(new, out=out[1:])
    return out


def symbols_of(data: np.ndarray, width: int) -> np.ndarray:
    """Numbers, in byte order, of the ``width`` (8 or more) bytes from every byte of ``data``."""
    s, size = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64), 8
    for step in (1, 2, 4):
        s = s[:-step] << np.uint64(8 * step) | s[step:]
    s = numbers(s)
    while size < width:
        step = min(size, width - size)  # the second half may overlap the first
        s = numbers(s.astype(np.uint64) << np.uint64(32) | np.concatenate([s[step:], s[:step]]))
        size += step
    return s


class Strings:
    """A collection of strings of at least ``width`` bytes.  Row ``start + p``
    stands for byte ``p`` of a string; the end of a string has a row too."""

    def __init__(self, strings: list[bytes], width: int):
        sizes = np.array([len(s) for s in strings], np.int64)
        self.start = np.cumsum(sizes + 1) - sizes - 1
        data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
        at = np.arange(len(data)) - np.repeat(self.start, sizes + 1)
        self.left = np.repeat(sizes, sizes + 1) - at  # bytes from here on
        more = self.left >= width
        symbols = symbols_of(data, width)
        self.first = np.where(more, symbols + symbols.dtype.type(1), symbols.dtype.type(0))  # 0 ends a string
        self.next = np.arange(len(data)) + np.where(more, width, at % width - at)
        self.before = np.where(at >= width, np.roll(self.first, width), symbols.dtype.type(0))
        self.symbols = 1 + sizes.max() // width  # of the longest string, its end included

    def transform(self, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """``rows`` (all those of some strings) in order, and the symbols in front of them."""
        follows, rank, depth = self.next[rows] - rows.start, self.first[rows], 1
        while True:
            second = rank[follows]
            order = in_order(second)
            order = order[in_order(rank[order])]
            run = changes(rank[order], second[order])
            if run[-1] == len(run) - 1 or depth > self.symbols:
                return order + rows.start, self.before[rows][order]
            rank = np.empty(len(run), rank.dtype)
            rank[order] = run
            follows, depth = follows[follows], 2 * depth


def merged(left: np.ndarray, right: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleaving of two transforms (True: a row of ``right``) that is right for
    ``steps`` symbols, and the block of each row: rows of a block have these in common."""
    both = np.concatenate([left, right])
    side = np.arange(len(both)) >= len(left)
    block = np.zeros(len(both), np.uint32)
    front = np.empty_like(both)
    for _ in range(steps):
        front[np.argsort(side, kind="stable")] = both
        order = in_order(front)
        side = side[order]
        block = changes(front[order], block[order])
    return side, block


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each of the strings (of at least ``length`` bytes), the bytes from which
    ``length`` bytes also begin elsewhere, in any of the strings."""
    if length % STEPS or length < 8 * STEPS:
        raise ValueError(f"length must be a multiple of {STEPS} and at least {8 * STEPS}")
    rows = Strings(strings, length // STEPS)
    half = int(rows.start[(len(strings) + 1) // 2]) if len(strings) > 1 else len(rows.first)
    left, front = rows.transform(slice(0, half))
    right, other = rows.transform(slice(half, len(rows.first))) if len(strings) > 1 else (left[:0], front[:0])
    side, block = merged(front, other, STEPS)
    row = np.empty(len(side), np.int64)
    row[np.argsort(side, kind="stable")] = np.concatenate([left, right])
    found = np.sort(row[(np.bincount(block)[block] > 1) & (rows.left[row] >= length)])
    return [x - s for x, s in zip(np.split(found, np.searchsorted(found, rows.start[1:])), rows.start)]
