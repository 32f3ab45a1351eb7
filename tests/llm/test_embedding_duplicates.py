"""Test that lattice decoding is exact and that links and components match an all-pairs comparison."""

import math

import numpy as np
import pytest

from plugtrace.llm.batches import list_array_to_matrix, matrix_to_list_array
from plugtrace.llm.embedding_duplicates import (
    NeighbourSearch,
    cluster_duplicate_embeddings,
)
from plugtrace.llm.lattice import LatticeHash, e8_roots, nearest_e8
from plugtrace.llm.queries import embedding_duplicates
from tests.llm.corpus import reference_connected_components

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def is_candidate_pair(left, right):
    """Return whether either vector probes the other's primary cell in any hash table."""
    return ((left == right[..., :1]) | (right == left[..., :1])).any(axis=(-2, -1))


def collect_components(spark, rows, search=NeighbourSearch()):
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    conflicting_df = embeddings_df.selectExpr(
        "*", "1 AS node", "2 AS vector", "3 AS kept", "4 AS content"
    )
    return cluster_duplicate_embeddings(
        conflicting_df, search, group_column="label"
    ).collect()


def fit_search(vectors, population):
    search = NeighbourSearch()
    sample = vectors[: search.sample_vectors]
    return search.fitted(
        matrix_to_list_array(sample), np.zeros(len(sample)), population
    )


def comparisons_per_vector(search, vectors):
    """Return the average number of other vectors in the cells that a vector probes."""
    cells = list_array_to_matrix(search.cells_of(matrix_to_list_array(vectors)))
    primary_cells = np.sort(cells[:, :: search.hashing.probes], axis=None)
    probes = np.sort(cells, axis=None)
    collisions = np.searchsorted(primary_cells, probes, "right") - np.searchsorted(
        primary_cells, probes
    )
    return collisions.sum() / len(vectors) - search.hashing.tables


def make_clustered_vectors(count):
    """Generate unit vectors with pairwise cosine similarity around 0.5."""
    return normalize_vectors(np.random.default_rng(3).normal(1, 1, (count, 64)))


def rotate_vectors(vectors, cosine):
    orthogonal = np.random.default_rng(4).normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8(points)
    assert e8_roots().shape == (240, 8)
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ e8_roots().T).max() <= 1 + 1e-9


@pytest.mark.parametrize("dimensions", [16, 64, 384])
def test_high_recall_at_threshold_and_low_false_positive_rate(dimensions):
    vectors, orthogonal = np.random.default_rng(1).normal(size=(2, 2000, dimensions))
    vectors = normalize_vectors(vectors)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    cells = LatticeHash().cells
    assert (
        is_candidate_pair(
            cells(vectors), cells(0.98 * vectors + np.sqrt(1 - 0.98**2) * orthogonal)
        ).mean()
        >= 0.99
    )
    assert is_candidate_pair(cells(vectors), cells(orthogonal)).mean() <= 0.02


@pytest.mark.parametrize(
    "search",
    [
        NeighbourSearch(),
        NeighbourSearch(hashing=LatticeHash(tables=2), tile_vectors=16),
    ],
)
def test_each_matched_pair_is_counted_once(spark, search):
    rng = np.random.default_rng(2)
    centroids = normalize_vectors(rng.normal(size=(40, 32)))[
        np.r_[np.zeros(100, int), np.arange(160) % 40]
    ]
    vectors = (centroids + rng.normal(0, 0.024, centroids.shape)) * rng.uniform(
        1, 9, (260, 1)
    )
    vectors = np.concatenate([vectors, vectors[[0] * 20], vectors[110:130]])
    labels = (np.arange(300) % 7 == 0).astype(int)
    ids = range(300)

    is_similar = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(is_similar, False)
    cells = search.hashing.cells(normalize_vectors(vectors))
    is_linked = is_similar & is_candidate_pair(cells[:, None], cells)
    if search == NeighbourSearch():
        assert is_linked.sum() >= 0.99 * is_similar.sum()

    roots = reference_connected_components(ids, np.argwhere(is_linked).tolist())
    actual = collect_components(
        spark, list(zip(ids, vectors.tolist(), labels.tolist())), search
    )
    assert sorted(actual) == [
        (n, is_linked[n].sum(), roots[n], roots[n] == n) for n in ids
    ]


def test_links_only_vectors_of_the_same_dimension(spark):
    vectors = [
        [1.0] * length + [perturbation]
        for length in (2, 3, 9)
        for perturbation in (0.0, 0.01, 0.02)
    ]
    actual = collect_components(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors)]
    )
    assert sorted(actual) == [(n, 2, n - n % 3, n % 3 == 0) for n in range(9)]


def test_comparisons_per_vector_stay_bounded_as_row_count_grows():
    small_dataset = make_clustered_vectors(1500)
    large_dataset = make_clustered_vectors(24_000)
    default_counts = [
        comparisons_per_vector(NeighbourSearch(), rows)
        for rows in (small_dataset, large_dataset)
    ]
    fitted_counts = [
        comparisons_per_vector(fit_search(rows, len(rows)), rows)
        for rows in (small_dataset, large_dataset)
    ]
    assert default_counts[1] > 12 * default_counts[0]
    assert max(fitted_counts) < 2 * default_counts[0]


@pytest.mark.parametrize("population", [10**5, 10**7, 10**9])
def test_finer_index_preserves_recall(population):
    vectors = make_clustered_vectors(1000)
    hashing = fit_search(vectors, population).hashing
    assert hashing.lattices > LatticeHash().lattices
    assert (
        is_candidate_pair(
            hashing.cells(vectors), hashing.cells(rotate_vectors(vectors, 0.98))
        ).mean()
        >= 0.99
    )


def test_near_duplicates_do_not_trigger_a_finer_index():
    near_duplicates = rotate_vectors(
        make_clustered_vectors(1).repeat(500, axis=0), 0.995
    )
    assert fit_search(near_duplicates, 10**9).hashing == LatticeHash()


def test_dense_group_uses_a_finer_index(spark, monkeypatch):
    fitted_searches = []
    original_fit = NeighbourSearch.fitted

    def record_fit(*args):
        fitted_searches.append(original_fit(*args))
        return fitted_searches[-1]

    monkeypatch.setattr(NeighbourSearch, "fitted", record_fit)
    vectors = make_clustered_vectors(4000)
    vectors = np.concatenate([vectors, rotate_vectors(vectors[:300], 0.981)])
    actual = collect_components(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    )
    link_counts = np.array([row.n_links for row in sorted(actual)])
    expected = (vectors @ vectors.T >= 0.98).sum(axis=1) - 1
    assert fitted_searches[0].hashing.lattices > LatticeHash().lattices
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.98 * expected.sum()


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None)]
    rows += [(22, [1.0, 2.0], 1), (23, [1.0, 2.0], 2), (24, [1.0, 2.0, 0.0], 1)]
    assert sorted(collect_components(spark, rows)) == [
        (row[0], 0, row[0], True) for row in rows
    ]


def test_extreme_magnitudes_and_null_or_duplicate_ids(spark):
    rows = [(5, [3e200, 4e200], 1), (7, [3e-200, 4e-200], 1), (7, [3e-200, 4e-200], 1)]
    actual = collect_components(
        spark, [*rows, (None, [3.0, 4.0], 1), (None, [-3.0, -4.0], 1)]
    )
    expected = [(vec_id, 3, 5, vec_id == 5) for vec_id in (5, 7, 7, None)]
    expected.append((None, 0, None, False))
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert collect_components(spark, []) == []


def test_cosine_similarity_threshold_is_inclusive(spark):
    # The norm of the second vector is exactly 1.25.
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.75], 1)]
    cosine = 1 / 1.25
    for threshold, expected_links in ((cosine, 1), (np.nextafter(cosine, 1), 0)):
        actual = collect_components(
            spark, rows, NeighbourSearch(threshold, LatticeHash(width=50))
        )
        assert [row.n_links for row in actual] == [expected_links] * 2


def test_job_links_similar_vectors_with_the_same_label(spark, tmp_path):
    angles = {0: (0, 1), 1: (0.15, 1), 2: (0.3, 1), 3: (0.52, 1), 4: (0, 2)}
    rows = [
        (n, [math.cos(angle), math.sin(angle)], label)
        for n, (angle, label) in angles.items()
    ]
    spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = sorted(embedding_duplicates(spark, str(tmp_path)).collect())
    assert [row[1:3] for row in actual] == [(1, 0), (2, 0), (1, 0), (0, 3), (0, 4)]
