"""Tests for text feature extraction, gradient-boosted trees, and document quality scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from plugtrace.llm.boosting import BoostingConfig, sigmoid
from plugtrace.llm.quality import (
    FEATURE_NAMES,
    drop_low_quality,
    fit_quality_model,
    extract_text_features,
    with_quality_score,
)
from plugtrace.llm.tables import bounded_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    junk,
    prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def forest(spark):
    texts = [prose(n, words=20 + n) if n % 4 else junk(n) for n in range(240)] + [None]
    labels = [(n, int(n % 4 > 0)) for n in range(241)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    labels_df = with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    return fit_quality_model(
        with_conflicting_columns(table(spark, texts)), labels_df, sample_rows=200
    )


def test_extracts_expected_features_from_short_text():
    features = extract_text_features(
        pa.array(["", "Go go go go, 12345.\n\n# x\n# x", "other"])
    )
    assert not features[0].any()
    assert dict(zip(FEATURE_NAMES, features[1], strict=True)) == pytest.approx(
        {
            "symbol_share": 2 / 28,
            "small_letter_share": 9 / 28,
            "capital_share": 1 / 28,
            "digit_share": 5 / 28,
            "space_share": 9 / 28,
            "pause_share": 1 / 28,
            "sentence_end_share": 1 / 28,
            "log_characters": math.log(29),
            "mean_word_length": 15 / 7,
            "short_word_share": 6 / 7,
            "distinct_word_share": 3 / 7,
            "top_word_share": 4 / 7,
            "distinct_trigram_share": 4 / 5,
            "log_line_length": math.log1p(28 / 3),
            "distinct_line_share": 2 / 3,
            "finished_line_share": 1 / 3,
        }
    )


def test_trees_learn_interaction_and_predictions_match_recursive_traversal():
    features = np.random.default_rng(0).uniform(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    forest = BoostingConfig().fit(features[:2500], labels[:2500])
    probabilities = forest.predict(features[2500:])
    assert ((probabilities > 0.5) == labels[2500:]).mean() > 0.97

    def traverse(row, tree, node=0):
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse(row, tree, 2 * node + 1 + goes_right)

    leaf_sums = [
        sum(traverse(row, tree) for tree in range(len(forest.leaves)))
        for row in features[-20:]
    ]
    assert probabilities[-20:] == pytest.approx(
        sigmoid(forest.prior + np.array(leaf_sums))
    )


def test_classifies_unseen_documents(spark, forest):
    texts = [prose(n) if n % 2 else junk(n) for n in range(1000, 1060)]
    predictions = sorted(with_quality_score(table(spark, texts), forest).collect())
    assert [row.score >= 0.7 for row in predictions] == [False, True] * 30


def test_scores_edge_case_and_long_texts(spark, forest):
    text_with_junk_suffix = (
        f"{prose(1, words=300)} {' '.join(map(junk, range(0, 900, 3)))}"
    )
    predictions = sorted(
        with_quality_score(
            table(spark, [*EDGE_CASE_TEXTS, text_with_junk_suffix]), forest
        ).collect()
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert predictions[0].score == predictions[1].score
    assert predictions[-1].score < 0.7


def test_filter_preserves_columns_and_duplicate_rows(spark, forest):
    df = with_conflicting_columns(table(spark, [prose(1), junk(2)]))
    assert drop_low_quality(df.union(df), forest, 0.7).collect() == [df.first()] * 2


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = bounded_sample(df, 100).collect()
    assert len(sample) == 100
    assert bounded_sample(df.repartition(7), 100).collect() == sample


def test_duplicate_rows_do_not_reduce_sample_size(spark):
    df = spark.range(100_000).selectExpr("id % 30 AS value")
    assert bounded_sample(df, 100).count() == 30


def test_empty_tables(spark, forest):
    untrained_model = fit_quality_model(
        table(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        with_quality_score(table(spark, ["text"]), untrained_model).first().score == 0.5
    )
    assert with_quality_score(table(spark, []), forest).collect() == []


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(3)
    config = BoostingConfig(trees=4, depth=2)
    features = rng.integers(0, 12, (400, 3)).astype(float)
    labels = (
        features[:, 0] + 6 * (features[:, 2] > 7) + rng.normal(0, 2, 400) > 7
    ).astype(float)

    def grow_tree(node_mask, depth, residuals, hessians):
        def leaf_weight(mask):
            return residuals[mask].sum() / (hessians[mask].sum() + config.penalty)

        def score_nodes(*masks):
            return sum(leaf_weight(mask) * residuals[mask].sum() for mask in masks)

        left_masks = [
            column <= threshold for column in features.T for threshold in range(11)
        ]
        best_split = max(
            ([node_mask & left, node_mask & ~left] for left in left_masks),
            key=lambda split: score_nodes(*split),
        )
        if (
            depth
            and score_nodes(*best_split) - score_nodes(node_mask) >= config.min_gain
        ):
            return sum(
                grow_tree(mask, depth - 1, residuals, hessians) for mask in best_split
            )
        return node_mask * config.learning_rate * leaf_weight(node_mask)

    forest = config.fit(features, labels)
    margins = np.full(400, forest.prior)
    for _ in range(config.trees):
        probabilities = sigmoid(margins)
        margins += grow_tree(
            np.ones(400, bool),
            2,
            labels - probabilities,
            probabilities * (1 - probabilities),
        )
    assert forest.predict(features) == pytest.approx(sigmoid(margins))
