"""64-bit hashes of the words of a text, found without splitting it into strings.

A word's hash is the sum of a number for each byte times a power for its place, so one running sum over
the text gives the hashes of all words.
"""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Texts are taken in stretches of about so many bytes, cut between words.
STRETCH = 1 << 20
STEP = 0xD1342543DE82EF95  # odd, so that its powers can be undone

_GAP = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


class _Powers:
    """Powers of ``STEP`` and of its inverse, made as far as texts need them."""

    up = down = np.zeros(0, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            self.up, self.down = _powers(STEP, 2 * n), _powers(pow(STEP, -1, 1 << 64), 2 * n)


_known = _Powers()


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each run of bytes other than ASCII white space, in text order."""
    found, start = [], 0
    while len(text) - start > STRETCH:
        end = start + STRETCH
        while end < len(text) and not _GAP[text[end]]:
            end += 1
        found.append(_hashes(text[start:end]))
        start = end
    found.append(_hashes(text[start:]))
    return np.concatenate(found) if len(found) > 1 else found[0]


def _hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    _known.reach(len(data) + 1)
    gaps = np.ones(len(data) + 2, bool)
    np.take(_GAP, data, out=gaps[1:-1])
    edges = np.flatnonzero(gaps[1:] != gaps[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _known.up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _known.down[starts])
