"""Deterministic pseudo-random expressions.

Each value is a hash of the row's ``id``, so it is stable across row order, partitioning and task retries. Values
generated with different salts or seeds are independent.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def _seeded_hash_sql(salt: str, seed: int) -> str:
    return f"xxhash64({f'{seed}:{salt}'!r}, bigint(id))"


def seeded_hash(salt: str, seed: int) -> Column:
    """Return a pseudo-random 64-bit integer. The hash is one-to-one on 64-bit ids, so distinct ids never collide."""
    return F.expr(_seeded_hash_sql(salt, seed))


def uniform(salt: str, seed: int) -> Column:
    """Return a uniformly distributed value in the open interval (0, 1)."""
    return F.expr(
        f"(shiftrightunsigned({_seeded_hash_sql(salt, seed)}, 12) + 0.5d) / {2**52}d"
    )


def as_fraction(share: float) -> Fraction:
    """Convert a float to its intended fraction, e.g. 0.7 to 7/10, which a double cannot represent exactly."""
    return Fraction(share).limit_denominator(100_000)


def fraction_to_count(count: Column, share: float) -> Column:
    """Compute ``count * share``, rounded half up, using integer arithmetic."""
    fraction = as_fraction(share)
    dividend = count * (2 * fraction.numerator) + fraction.denominator
    return F.call_function("div", dividend, F.lit(2 * fraction.denominator))
