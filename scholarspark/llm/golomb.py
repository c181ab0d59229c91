"""Golomb-Rice coding of sorted fingerprints, with numpy."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray, low: int, width: int) -> tuple[int, bytes, bytes]:
    """(bits, quotients, remainders) of ascending ``values`` from the range of ``width``
    numbers that starts at ``low``.

    Every gap to the value before is split by a power of two near the mean gap. The
    quotient is written in unary and the remainder in ``bits`` bits.
    """
    bits = max(int(width) // max(len(values), 1), 1).bit_length() - 1
    gaps = np.diff(values, prepend=low)
    ends = np.cumsum((gaps >> bits) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=bool)
    unary[ends - 1] = True
    remainders = (gaps[:, None] >> np.arange(bits)) & 1
    return bits, np.packbits(unary).tobytes(), np.packbits(remainders.astype(bool)).tobytes()


def decode(count: int, low: int, bits: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The ``count`` values that ``encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1) << bits
    low_bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * bits).reshape(count, bits)
    return low + np.cumsum(gaps + low_bits @ (1 << np.arange(bits, dtype=np.int64)))
