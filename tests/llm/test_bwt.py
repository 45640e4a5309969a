"""Merged transforms against sorted suffixes and counted substrings."""

import random
from collections import Counter

import numpy as np
import pytest

from labelaudit.llm import bwt


def made(seed, n=12, letters="ab"):
    """Strings of 40 bytes or more that share parts of a common one."""
    rng = random.Random(seed)
    common = "".join(rng.choices(letters, k=110))
    return [("".join(rng.choices(letters, k=rng.randint(0, 90))) + common[rng.randint(0, 70):]
             + "".join(rng.choices(letters, k=rng.randint(0, 20)))).encode() for _ in range(n)]


@pytest.mark.parametrize("seed", range(12))
@pytest.mark.parametrize("length", [40, 45, 60])
def test_repeated_starts_equal_a_plain_count(seed, length):
    strings = made(seed, n=1 + seed, letters="ab" if seed % 2 else "abcdefgh") + [b"a" * 170, b"a" * 171] * (seed % 3)
    strings = [s for s in strings if len(s) >= length] or [b"b" * length]
    seen = Counter(s[i:i + length] for s in strings for i in range(len(s) - length + 1))
    want = [[i for i in range(len(s) - length + 1) if seen[s[i:i + length]] > 1] for s in strings]
    assert [x.tolist() for x in bwt.repeated_starts(strings, length)] == want


@pytest.mark.parametrize("width", [8, 13, 40])
def test_merge_gives_the_transform_of_all_strings(width):
    rows = bwt.Strings(made(3, n=9), width)
    half, end = int(rows.start[4]), len(rows.first)
    (_, a), (_, b), (_, whole) = (rows.transform(slice(*ends)) for ends in ((0, half), (half, end), (0, end)))
    side, _ = bwt.merged(a, b, 60)
    front = np.empty_like(whole)
    front[~side], front[side] = a, b
    assert front.tolist() == whole.tolist()


@pytest.mark.parametrize("width", [8, 11, 16, 40])
def test_symbols_are_in_byte_order(width):
    data = bytes(random.Random(1).choices(b"ab", k=3000))
    got = bwt.symbols_of(np.frombuffer(data, np.uint8), width)[:-width]
    grams = [data[i:i + width] for i in range(len(got))]
    order = sorted(range(len(grams)), key=grams.__getitem__)
    assert (np.diff(got[order].astype(int)) >= 0).all() and len(set(got)) == len(set(grams))


def test_order_of_large_keys():
    keys = np.random.default_rng(0).integers(0, 1 << 32, 5000).astype(np.uint32)
    assert (bwt.in_order(keys) == np.argsort(keys, kind="stable")).all()
