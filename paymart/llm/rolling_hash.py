"""64-bit hashes of any stretch of a sequence, from running sums over it.

A stretch hashes to the polynomial of its symbols, each first spread to 64 bits. It is the
difference of two running sums, shifted back to the stretch's start, so equal stretches have
equal hashes wherever they stand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


def running_sums(symbols: np.ndarray) -> np.ndarray:
    """Sums before each symbol and behind the last. Symbols are bytes or 32-bit code points."""
    spread = _BYTES[symbols] if symbols.dtype == np.uint8 else mix((symbols + np.uint64(1)) * np.uint64(MULTIPLIER))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(spread * _powers(MULTIPLIER, _bits(len(symbols)))[: len(symbols)], out=sums[1:])
    return sums


def _bits(n: int) -> int:
    return max(20, n.bit_length())


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch from ``starts`` to before ``ends``; 0 for an empty one."""
    return mix((sums[ends] - sums[starts]) * _powers(INVERSE, _bits(len(sums) - 1))[starts])
