"""Locality-sensitive hashing of unit vectors with the E8 lattice.

E8 is the densest sphere packing in eight dimensions. Its Voronoi cells are more spherical than
cubes, so it gives fewer false negatives than a cubic grid at the same false positive rate.
"""

import math
from dataclasses import dataclass, replace
from functools import cache
from itertools import product

import numpy as np

# Monte Carlo sample size. The estimated rates are accurate to about 0.01.
_TRIAL_PAIRS = 4096


@cache
def e8_roots() -> np.ndarray:
    """Return the 240 root vectors, the offsets from a lattice point to its nearest neighbours."""
    integer_roots = [
        root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6
    ]
    half_integer_roots = [
        root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0
    ]
    return np.array(integer_roots + half_integer_roots)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each point to integer coordinates with an even sum.

    If the sum is odd, the coordinate with the largest rounding error is rounded the other way.
    """
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + (is_max_error & is_odd) * np.copysign(1, errors)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each point. The last axis must have length 8."""
    integer = _round_to_even_sum(points)
    half_integer = _round_to_even_sum(points - 0.5) + 0.5
    error_diff = ((points - integer) ** 2 - (points - half_integer) ** 2).sum(
        axis=-1, keepdims=True
    )
    return np.where(error_diff > 0, half_integer, integer)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH tables whose cells combine ``lattices`` E8 cells of random projections.

    In each table a vector probes ``probes`` cells: its own and the nearest neighbouring ones.
    Wider cells, more tables and more probes increase recall. Each additional lattice makes
    collisions between unrelated vectors 1,000 times less likely. The defaults are tuned for a
    cosine similarity of 0.98.
    """

    tables: int = 8
    lattices: int = 2
    probes: int = 4
    width: float = 1.6
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell keys that each vector probes in each table, its own cell first."""
        dimensions = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed, dimensions])
        shape = (self.tables, self.lattices, 8)
        projections = rng.standard_normal((dimensions, *shape)) / self.width
        shifts = rng.uniform(0, 2, shape)
        multipliers = rng.integers(-(2**63), 2**63, shape)
        return self._probe(
            np.tensordot(unit_vectors, projections, 1) + shifts, multipliers
        )

    def deepened(self, lattices: int, cosine: float) -> "LatticeHash":
        """Return a copy with the given ``lattices`` and enough tables to keep recall at ``cosine``."""
        resized = replace(self, lattices=lattices)
        table_ratio = math.log(self._miss_rate(cosine)) / math.log(
            resized._miss_rate(cosine)
        )
        return replace(resized, tables=math.ceil(self.tables * max(1, table_ratio)))

    def chance_of_meeting(self, cosines: np.ndarray) -> np.ndarray:
        """Estimate the collision probability per probe, modelling a cell as a Gaussian kernel."""
        return (1 + 2 * math.pi * self._variance(cosines)) ** (-4 * self.lattices)

    def _variance(self, cosines: np.ndarray | float) -> np.ndarray:
        """Return the per-coordinate variance of the difference between two projected vectors."""
        return np.maximum(0, 2 - 2 * cosines) / self.width**2

    def _miss_rate(self, cosine: float) -> float:
        """Simulate one table's false negative rate, which depends on the cosine but not the data."""
        table = replace(self, tables=1)
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(-(2**63), 2**63, (1, self.lattices, 8))
        points = rng.uniform(0, 2, (_TRIAL_PAIRS, *multipliers.shape))
        deltas = rng.normal(0, np.sqrt(self._variance(cosine)), points.shape)
        left = table._probe(points, multipliers)
        right = table._probe(points + deltas, multipliers)
        collisions = (
            ((left == right[..., :1]) | (right == left[..., :1])).any(axis=(1, 2)).sum()
        )
        return 1 - (collisions + 1) / (_TRIAL_PAIRS + 2)

    def _probe(self, points: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        count, centres = len(points), nearest_e8(points)
        base_keys = ((2 * centres).astype(np.int64) * multipliers).sum(axis=(2, 3))[
            :, :, None
        ]

        # Keys are linear in the cell centre, so each neighbour's key is at a constant offset.
        key_offsets = (multipliers @ (2 * e8_roots()).astype(np.int64).T).reshape(
            1, self.tables, -1
        )
        scores = ((points - centres).reshape(-1, 8) @ e8_roots().T).reshape(
            count, self.tables, -1
        )
        keys = [base_keys]
        for _ in range(1, self.probes):
            nearest = scores.argmax(axis=2, keepdims=True)
            np.put_along_axis(scores, nearest, -np.inf, 2)
            keys.append(base_keys + np.take_along_axis(key_offsets, nearest, 2))
        return np.concatenate(keys, axis=2)
