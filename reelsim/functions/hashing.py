"""MinHash hash families as column expressions.

Each family maps a user column to ``num_hashes`` integer columns, evaluated JVM-side
inside whole-stage code generation. All arithmetic stays below 2^63, so ANSI mode never
raises on overflow.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

# Affine family constants: the Mersenne prime 2^31 - 1 as modulus, and the
# multiplier, increment and offset step of the coefficient rule.
AFFINE_PRIME = 2147483647
AFFINE_MULTIPLIER = 1103515245
AFFINE_INCREMENT = 12345
AFFINE_OFFSET_STEP = 1013904223

# Cyclic-shift family constants: h_s(x) = (7x + 3s) mod 671 over a user's rank x.
SHIFT_ROW_FACTOR = 7
SHIFT_STEP = 3
SHIFT_MODULUS = 671


def affine_coefficients(num_hashes: int) -> list[tuple[int, int]]:
    """(a_s, b_s) for s = 1..num_hashes: a_s = (s^3 * 1103515245 + 12345) mod P, b_s = s * 1013904223."""
    return [((s ** 3 * AFFINE_MULTIPLIER + AFFINE_INCREMENT) % AFFINE_PRIME, s * AFFINE_OFFSET_STEP)
            for s in range(1, num_hashes + 1)]


def random_coefficients(num_hashes: int, seed: int = 7) -> list[tuple[int, int]]:
    """Independent random (a, b) pairs with 1 <= a < P and 0 <= b < P, for a universal family."""
    rng = random.Random(seed)
    return [(rng.randrange(1, AFFINE_PRIME), rng.randrange(0, AFFINE_PRIME)) for _ in range(num_hashes)]


def affine_hashes(user: Column, coefficients: list[tuple[int, int]]) -> list[Column]:
    """h_s(u) = (a_s * (u mod P) + b_s) mod P for each coefficient pair."""
    reduced = F.pmod(user, F.lit(AFFINE_PRIME))
    return [F.pmod(reduced * F.lit(a) + F.lit(b), F.lit(AFFINE_PRIME)) for a, b in coefficients]


def shift_hashes(rank: Column, num_hashes: int) -> list[Column]:
    """h_s(x) = (7x + 3s) mod 671 for s = 1..num_hashes, over a user's zero-based rank x."""
    return [F.pmod(rank * F.lit(SHIFT_ROW_FACTOR) + F.lit(SHIFT_STEP * s), F.lit(SHIFT_MODULUS))
            for s in range(1, num_hashes + 1)]
