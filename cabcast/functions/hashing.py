"""Deterministic pseudorandom numbers from a seed and row values, independent of file layout and task retries."""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def fingerprint(columns: Sequence[str], salt: str, seed: int) -> Column:
    """Hash a row's values. Different salts give independent hashes, even with the same seed."""
    # xxhash64 skips nulls, so without the null flags (null, 1) and (1, null) would collide.
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.expr(f"xxhash64({hash_args})"))


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2**52


def uniform_from_hashes(hashes: np.ndarray, draw_index: int) -> np.ndarray:
    """Compute ``uniform(column, lit(draw_index))`` in NumPy from the ``hashes`` returned by ``xxhash64(column)``.

    Applies XXH64 to the four-byte index with each hash as the seed, so one column supports any number of draws.
    """
    prime1, prime2, prime3, _, prime5 = _XXH64_PRIMES
    acc = (hashes.view(np.uint64) + (prime5 + 4)) ^ (draw_index * prime1 % 2**64)
    acc = (acc << 23 | acc >> 41) * prime2 + prime3
    acc = (acc ^ acc >> 33) * prime2
    acc = (acc ^ acc >> 29) * prime3
    return (((acc ^ acc >> 32) >> 12).view(np.int64) + 0.5) / 2**52
