"""64-bit hashes of the words of a text, computed for all its bytes at once.

The hash of a byte string is a polynomial in a fixed odd base over one fixed
random number per byte value, modulo 2**64, then mixed.  With running sums of the
terms, the hash of any part of the text is the difference of two sums.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = np.ones((2, 1), np.uint64)

#: Which byte values belong to words that only blanks separate.
UNLESS_BLANK = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
#: Which byte values belong to words of letters and digits.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        grown = np.ones((2, 2 * n), np.uint64)
        grown[0, 1:], grown[1, 1:] = _BASE, _INVERSE
        _powers = np.multiply.accumulate(grown, axis=1)
    return _powers[:, :n]


def running_hash(terms: np.ndarray) -> np.ndarray:
    """Sums S such that the hash of terms i to j is ``(S[j] - S[i]) * inverse**i``."""
    sums = np.zeros(len(terms) + 1, np.uint64)
    np.cumsum(terms * powers(len(terms))[0], out=sums[1:])
    return sums


def word_bounds(data: bytes, in_word: np.ndarray = UNLESS_BLANK) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after its last."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = in_word[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, in_word: np.ndarray = UNLESS_BLANK, prefix: int | None = None) -> np.ndarray:
    """A hash of each word of the UTF-8 text, in order; with ``prefix`` a second row has those of its first bytes."""
    starts, ends = word_bounds(data, in_word)
    sums = running_hash(_BYTES[np.frombuffer(data, np.uint8)])
    shift = powers(len(data) + 1)[1][starts]
    whole = mixed((sums[ends] - sums[starts]) * shift)
    if prefix is None:
        return whole
    return np.stack([whole, mixed((sums[np.minimum(starts + prefix, ends)] - sums[starts]) * shift + np.uint64(1))])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, given the hashes of the words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    sums = running_hash(words)
    return mixed((sums[size:] - sums[:-size]) * powers(len(words) + 1)[1][:len(words) - size + 1])
