"""Exact integer inner products from float32 matrix products, using a residue number system.

Components are reduced modulo several small primes. The residues are small enough for float32 to
sum their products without rounding, so the fastest matrix multiplication routine can be used. Each
signed result is then reconstructed from its residues by the Chinese remainder theorem.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plugtrace.llm.batches import expand_counts

# Sentinel for an inner product that overflows int64.
NO_SCORE = np.iinfo(np.int64).min

# The primes from 251 down to 101. Their product exceeds any inner product of 64-bit components.
PRIMES = tuple(n for n in range(251, 100, -1) if all(n % d for d in range(2, 16)))

# Residues have magnitude at most 125, so a sum of this many products stays below 2 ** 24, the
# limit for exact integers in float32.
_COLUMN_BLOCK_SIZE = 1024


def select_primes(bound: float) -> tuple[int, ...]:
    """Return the fewest primes that uniquely represent every integer in ``[-bound, bound]``."""
    count = next(
        n for n in range(1, len(PRIMES) + 1) if math.prod(PRIMES[:n]) > 2 * bound
    )
    return PRIMES[:count]


def _reduce_mod_prime(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce an integer-valued float32 array in place to its signed residues nearest to zero."""
    multiples = np.rint(values / np.float32(prime))
    multiples *= prime
    values -= multiples
    return values


def _to_residues(matrix: np.ndarray, prime: int) -> np.ndarray:
    return _reduce_mod_prime((matrix % prime).astype(np.float32), prime)


def reconstruct_from_residues(
    residues: list[np.ndarray], primes: tuple[int, ...]
) -> np.ndarray:
    """Return the integers nearest to zero with the given reduced residues.

    Garner's algorithm computes the mixed-radix digits, overwriting ``residues``. The digits are
    signed, so negative results need no final correction.
    """
    digits = []
    for digit, prime in zip(residues, primes):
        for lower_digit, base in zip(digits, primes):
            digit -= lower_digit
            digit *= pow(base, -1, prime)
            _reduce_mod_prime(digit, prime)
        digits.append(digit)

    def combine_digits(dtype: type) -> np.ndarray:
        number = digits[-1].astype(dtype)
        for digit, base in zip(digits[-2::-1], primes[-2::-1]):
            number *= base
            number += digit.astype(dtype)
        return number

    exact = combine_digits(np.int64)
    if math.prod(primes) >= 2**64:
        exact[np.abs(combine_digits(np.float64) - exact) > 2.0**63] = NO_SCORE
    return exact


def _slice_columns(vectors: pa.Array, start: int, stop: int) -> np.ndarray:
    """Return components ``[start, stop)`` of each vector as a matrix, zero-padding short ones."""
    slices = pc.list_slice(vectors, start, stop)
    values = pc.list_flatten(slices).to_numpy()
    if len(values) == len(slices) * (stop - start):
        return values.reshape(len(slices), -1)
    matrix = np.zeros((len(slices), stop - start), np.int64)
    matrix[expand_counts(pc.list_value_length(slices).to_numpy())] = values
    return matrix


def _max_norm(vectors: pa.Array) -> float:
    squares = pc.list_flatten(vectors).to_numpy().astype(float) ** 2
    vector_indices = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors).to_numpy()
    )
    return math.sqrt(np.bincount(vector_indices, squares, 1).max())


def inner_products(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the matrix of exact inner products of two non-empty arrays of 64-bit vectors.

    Uses only as many primes as the largest vector norms require: three for unit vectors scaled
    by 256.
    """
    primes = select_primes(_max_norm(left) * _max_norm(right) * (1 + 1e-6))
    num_dims = min(
        pc.max(pc.list_value_length(vectors)).as_py() for vectors in (left, right)
    )
    sums = [np.zeros((len(left), len(right)), np.float32) for _ in primes]
    for start in range(0, num_dims, _COLUMN_BLOCK_SIZE):
        stop = min(start + _COLUMN_BLOCK_SIZE, num_dims)
        left_block = _slice_columns(left, start, stop)
        right_block = _slice_columns(right, start, stop)
        for total, prime in zip(sums, primes):
            total += (
                _to_residues(left_block, prime) @ _to_residues(right_block, prime).T
            )
            _reduce_mod_prime(total, prime)
    return reconstruct_from_residues(sums, primes)
