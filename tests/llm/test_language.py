"""Tests for language identification on unseen texts and rejection of unknown languages."""

import math
from collections import Counter

import numpy as np
import pytest

from plugtrace.llm import language
from plugtrace.llm.language import drop_unknown_languages, fit_languages, with_language
from tests.llm.corpus import prose, table, with_conflicting_columns

# The second language is written in two scripts.
LABELS = {"aa": "first", "oo": "second", "ru": "second"}
LABELLED_SCHEMA = "text string, lang string"


def make_training_rows():
    rows = [
        (prose(n, 60, style), label)
        for style, label in LABELS.items()
        for n in range(40)
    ]
    return [
        *rows,
        rows[0],
        (prose(1, 60, "el"), None),
        (None, "first"),
        ("123", "digits"),
    ]


@pytest.fixture(scope="module")
def model(spark):
    train_df = with_conflicting_columns(
        spark.createDataFrame(make_training_rows(), LABELLED_SCHEMA)
    )
    return fit_languages(train_df, sample_per_language=30)


def predict_languages(spark, model, texts):
    return sorted(with_language(table(spark, texts), model).collect())


def test_classifies_unseen_texts_of_any_length(spark, model):
    cases = [
        (style, num_words) for style in LABELS for num_words in (3, 10, 100, 30_000)
    ]
    predictions = predict_languages(
        spark,
        model,
        [prose(900 + num_words, num_words, style) for style, num_words in cases],
    )
    assert [row.lang_pred for row in predictions] == [
        LABELS[style] for style, _ in cases
    ]
    assert not any(row.rejected for row in predictions)
    assert all(0 < row.score <= 1 for row in predictions)


def test_each_script_of_a_language_has_its_own_centroid(spark, model):
    predictions = predict_languages(
        spark, model, [prose(77, 500, "oo"), prose(77, 500, "ru")]
    )
    assert all(row.score > 0.9 for row in predictions)


def test_prediction_uses_full_text(spark, model):
    (row,) = predict_languages(
        spark, model, [f"{prose(1, 2000, 'aa')} {prose(2, 60_000, 'oo')}"]
    )
    assert row.lang_pred == "second"


def test_unknown_languages_get_nearest_label_but_are_rejected(spark, model):
    predictions = predict_languages(
        spark, model, [prose(5, 80, "el"), "qxw zyq wxz qqy " * 20]
    )
    assert all(row.rejected and row.lang_pred in LABELS.values() for row in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(
        spark, model, [None, "", " \n", "12 + 3 = ½ 😀", "\u0301"]
    )
    assert {row[2:] for row in predictions} == {("und", 0.0, True)}


def test_model_is_independent_of_partitioning(spark, model):
    train_df = spark.createDataFrame(
        make_training_rows()[::-1], LABELLED_SCHEMA
    ).repartition(5)
    assert np.array_equal(
        fit_languages(train_df, sample_per_language=30).centroids, model.centroids
    )
    assert set(model.languages) == {"first", "second"}


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    df = with_conflicting_columns(
        table(spark, [prose(1), None, prose(2, language="el")])
    )
    assert drop_unknown_languages(df.union(df), model).collect() == [df.first()] * 2
    assert with_language(df, model).first().score > 0.5


def reference_features(text):
    """Count hashed n-grams one letter at a time. Assumes the text has no combining marks."""
    code_points = [0, *(ord(c.lower()) if c.isalpha() else 0 for c in text or ""), 0]
    features = Counter()
    for before, letter, after in zip(code_points, code_points[1:], code_points[2:]):
        hash_value = 0
        for code_point, multiplier in zip(
            (letter, before, after), language._MULTIPLIERS.tolist()
        ):
            hash_value = (hash_value + code_point) * multiplier % 2**32
            features[hash_value >> 17] += letter > 0
    return +features


def test_scores_match_reference_tf_idf_cosine_similarity(spark):
    rows = [row for row in make_training_rows() if row[1]]
    doc_freq = Counter(
        feature for text, _ in rows for feature in reference_features(text)
    )

    def l2_normalize(weights):
        return Counter(
            {f: w / math.hypot(*weights.values()) for f, w in weights.items()}
        )

    def vectorize(text):
        features = reference_features(text)
        idf = {f: 1 + math.log((1 + len(rows)) / (1 + doc_freq[f])) for f in features}
        return l2_normalize(
            {f: (1 + math.log(count)) * idf[f] for f, count in features.items()}
        )

    centroids = {
        label: l2_normalize(
            sum(
                (
                    vectorize(text)
                    for text, row_label in set(rows)
                    if row_label == label
                ),
                Counter(),
            )
        )
        for label in set(LABELS.values())
    }
    texts = [prose(500 + n, 5 + n, style) for n in range(5) for style in LABELS]
    model = fit_languages(spark.createDataFrame(rows, LABELLED_SCHEMA), clusters=1)
    for row in predict_languages(spark, model, texts):
        vector = vectorize(row.text)
        score, label = max(
            (sum(vector[f] * centroid[f] for f in vector), lang)
            for lang, centroid in centroids.items()
        )
        assert (row.lang_pred, row.score) == (label, pytest.approx(score, abs=1e-5))


@pytest.mark.parametrize("block", [1, 256])
def test_ties_break_alphabetically_within_and_across_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(language, "CENTROIDS_PER_BLOCK", block)
    model = fit_languages(
        spark.createDataFrame([("same", label) for label in "cab"], LABELLED_SCHEMA)
    )
    predictions = predict_languages(spark, model, ["same", "same", None])
    assert [row.lang_pred for row in predictions] == ["a", "a", "und"]


def test_learns_hundreds_of_languages(spark):
    # Each synthetic language has its own three-letter alphabet.
    alphabets = {
        f"l{n}": [chr(0x4E00 + 3 * n + offset) for offset in range(3)]
        for n in range(300)
    }
    rows = [("".join(letters * 9), label) for label, letters in alphabets.items()]
    model = fit_languages(spark.createDataFrame(rows, LABELLED_SCHEMA))
    predictions = predict_languages(
        spark,
        model,
        ["".join(letters[1:] + letters * 4) for letters in alphabets.values()],
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (label, False) for label in alphabets
    ]


def test_empty_tables(spark, model):
    untrained_model = fit_languages(spark.createDataFrame([], LABELLED_SCHEMA))
    assert predict_languages(spark, untrained_model, ["words"]) == [
        (0, "words", "und", 0.0, True)
    ]
    assert predict_languages(spark, model, []) == []
