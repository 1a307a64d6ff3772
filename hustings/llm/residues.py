"""Exact integer matrix multiplication in float32, using a residue number system.

BLAS only multiplies floats, and float32 represents integers exactly only up to 2**24. The matrices
are therefore multiplied modulo several small primes, which keeps every sum below that limit. Each
exact product is then reconstructed from its residues by the Chinese remainder theorem, using
Garner's mixed-radix algorithm.
"""

from __future__ import annotations

from math import prod

import numpy as np

# The largest primes below 256.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
# The largest product magnitude that can be reconstructed, slightly under 2**62.
MAX_PRODUCT = prod(PRIMES) // 2

# Residues are at most 125 in absolute value, and 1,024 * 125 * 125 is still below 2**24.
_MAX_EXACT_TERMS = 1024


class ResidueSystem:
    """A residue number system with the fewest primes needed to represent ``[-bound, bound]``."""

    def __init__(self, bound: int):
        if bound > MAX_PRODUCT:
            raise OverflowError(
                f"inner products may reach {bound:.3g}; use a smaller scale"
            )
        n_primes = next(
            n for n in range(1, len(PRIMES) + 1) if prod(PRIMES[:n]) // 2 >= bound
        )
        self.primes = PRIMES[:n_primes]

    def encode(self, matrix: np.ndarray) -> np.ndarray:
        """Encode an integer matrix as one float32 residue matrix per prime."""
        return np.stack(
            [_balanced_residues(matrix, prime) for prime in self.primes],
            dtype=np.float32,
        )

    def products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the inner product of each row of ``left`` with each row of encoded ``right``."""
        digits, radices = [], []
        for prime, residues in zip(self.primes, right):
            # The next digit is (product - previous digits times their radices) / radix, modulo the
            # prime. Pre-scaling the factors by the inverse leaves one reduction per product.
            radix = prod(self.primes[: len(digits)])
            inverse = pow(radix, -1, prime)
            scaled_left = _balanced_residues(left % prime * inverse, prime).astype(
                np.float32
            )
            value = _modular_matmul(scaled_left, residues, prime)
            for digit, previous_radix in zip(digits, radices):
                value -= digit * (previous_radix * inverse % prime)
            digits.append(_balanced_residues(value, prime))
            radices.append(radix)
        # The digits are signed, so their weighted sum needs no sign correction.
        return sum(digit * np.int64(radix) for digit, radix in zip(digits, radices))


def _modular_matmul(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    """Return values below 2**24 that are congruent to ``left @ right.T`` modulo ``prime``."""
    total = (left[:, :_MAX_EXACT_TERMS] @ right[:, :_MAX_EXACT_TERMS].T).astype(
        np.int32
    )
    for start in range(_MAX_EXACT_TERMS, left.shape[1], _MAX_EXACT_TERMS):
        chunk = slice(start, start + _MAX_EXACT_TERMS)
        total = _balanced_residues(total, prime) + (
            left[:, chunk] @ right[:, chunk].T
        ).astype(np.int32)
    return total


def _balanced_residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Return the residues modulo ``prime`` with the smallest absolute value."""
    return values - (values + prime // 2) // prime * prime
