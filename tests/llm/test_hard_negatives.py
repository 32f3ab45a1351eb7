"""Test hard negative mining against a brute-force reference using arbitrary-precision integers."""

import math
import random
from operator import mul

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from plugtrace.llm.hard_negatives import MiningConfig, mine_hard_negatives
from plugtrace.llm.residues import NO_SCORE, PRIMES, inner_products, select_primes
from tests.llm.corpus import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, topic string"


def reference_triplets(rows, config):
    valid_rows = {
        (vec_id, tuple(math.floor(config.scale * x) for x in vector), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x * config.scale) < 2**63 for x in vector)
    }
    triplets = []
    for anchor, anchor_vector, label in (row for row in valid_rows if row[0] % 10 == 0):
        scored = sorted(
            (-sum(map(mul, anchor_vector, v)), n, other_label == label)
            for n, v, other_label in valid_rows
        )
        scored = [
            (-s, n, same_label)
            for s, n, same_label in scored
            if n != anchor and abs(s) < 2**63
        ]
        for positive_score, positive, _ in [entry for entry in scored if entry[2]][
            : config.positives
        ]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            hard_negatives = [
                (n, s)
                for s, n, same_label in scored
                if not same_label and low <= 100 * s <= high
            ]
            triplets += [
                (anchor, positive, rank, negative, positive_score, score)
                for rank, (negative, score) in enumerate(
                    hard_negatives[: config.negatives], start=1
                )
            ]
    return sorted(triplets)


def collect_mined_triplets(spark, rows, config=MiningConfig()):
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )
    triplets_df = mine_hard_negatives(
        embeddings_df, col("vec_id") % 10 == 0, config, label_column="topic"
    )
    return sorted(map(tuple, triplets_df.collect()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    discrete_vectors = [
        [rng.randrange(-2, 3) / 4 for _ in range(4)] for _ in range(1300)
    ]
    gaussian_vectors = [[rng.gauss(0, 0.4) for _ in range(4)] for _ in range(1200)]
    rows = [
        (n, vector, rng.choice("aaabcd"))
        for n, vector in enumerate(discrete_vectors + gaussian_vectors, start=-20)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [0.5],
        [0.1] * 3000,
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    edge_cases += [
        [3e6, -2e6],
        [3e6, -1.9e6],
        [2.9e6, -1.9e6],
        [0.0, 0.0, 0.0, 0.0, 1e15],
    ]
    rows += [
        (5000 + 10 * n, v, label)
        for n, (v, label) in enumerate(zip(edge_cases * 2, "xxy" * 9))
    ]
    return [
        *rows,
        *rows[:30],
        (40, [1.0], "b"),
        (None, [1.0], "a"),
        (9000, [1.0], None),
    ]


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(2, 7, 50, 95, scale=10, block_bytes=15_000)]
)
def test_triplets_match_brute_force_reference(spark, rows, mining):
    expected = reference_triplets(rows, mining)
    assert (
        len(expected) > 1000 and collect_mined_triplets(spark, rows, mining) == expected
    )


def test_score_range_is_inclusive_and_empty_for_scores_below_zero(spark):
    scores = {
        1: (10, "a"),
        2: (-10, "a"),
        3: (11, "b"),
        4: (10, "b"),
        5: (8, "b"),
        6: (7, "b"),
    }
    scores |= {7: (-9, "b"), 8: (0, "a"), 9: (0, "b")}
    rows = [
        (0, [1.0], "a"),
        *((n, [float(score)], label) for n, (score, label) in scores.items()),
    ]
    expected = [(0, 1, 1, 4, 10, 10), (0, 1, 2, 5, 10, 8), (0, 8, 1, 9, 0, 0)]
    assert collect_mined_triplets(spark, rows, MiningConfig(scale=1)) == expected


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], "a")], [(0, [1.0], "a"), (1, [1.0], "a")]]
)
def test_no_triplets_when_anchor_positive_or_negative_is_missing(spark, rows):
    assert collect_mined_triplets(spark, rows) == []


@pytest.mark.parametrize(
    "size, length", [(3, 1), (256, 64), (10**4, 2500), (2**30, 40), (2**62, 3)]
)
def test_inner_products_are_exact_beyond_float32_precision(size, length):
    rng = random.Random(size)
    vectors = [[rng.randint(-size, size) for _ in range(length)] for _ in range(20)]
    vectors += [[size] * length, [-size] * length, [125] * length, [1], []]
    exact_products = [
        [sum(map(mul, left, right)) for right in vectors] for left in vectors
    ]
    expected = [
        [score if abs(score) < 2**63 else NO_SCORE for score in row]
        for row in exact_products
    ]
    assert inner_products(pa.array(vectors), pa.array(vectors)).tolist() == expected


def test_inner_products_are_exact_at_range_limit_for_each_prime_count():
    for num_primes in range(1, 9):
        limit = math.prod(PRIMES[:num_primes]) // 2
        for value in (limit * 999 // 1000, limit, limit + 1):
            actual = inner_products(pa.array([[1], [-1]]), pa.array([[value]]))
            assert actual.tolist() == [[value], [-value]]
    assert len(select_primes(256**2)) == 3


def test_rejects_low_percent_above_high_percent():
    with pytest.raises(ValueError, match="percentages"):
        MiningConfig(low_percent=90, high_percent=80)
