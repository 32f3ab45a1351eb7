"""Quality classifier using gradient-boosted trees over document-level text features.

The features do not depend on word lists, so a single model works for all languages.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from plugtrace.llm.batches import matrix_to_list_array, make_text_udf
from plugtrace.llm.boosting import BoostingConfig, Forest
from plugtrace.llm.tables import bounded_sample
from plugtrace.llm.words import (
    RaggedArray,
    all_characters,
    decode_code_points,
    hash_segments,
    hash_ngrams,
    split_words,
    count_hashes,
    word_characters,
)
from plugtrace.runtime import settle

_CHARACTER_CLASSES = (
    "symbol",
    "small_letter",
    "capital",
    "digit",
    "space",
    "pause",
    "sentence_end",
)

FEATURE_NAMES = (
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "log_characters",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "log_line_length",
    "distinct_line_share",
    "finished_line_share",
)

_SHORT_WORD_LETTERS = 3


@cache
def _build_character_class_lookup() -> np.ndarray:
    characters = all_characters()
    class_members = {
        "small_letter": word_characters() > 0,
        "capital": np.strings.isupper(characters),
        "digit": np.strings.isdigit(characters),
        "space": np.strings.isspace(characters),
        "pause": [ord(char) for char in ",;:、，"],
        "sentence_end": [ord(char) for char in ".!?。！？"],
    }
    lookup = np.zeros(len(characters), np.uint8)
    for char_class, selector in class_members.items():
        lookup[selector] = _CHARACTER_CLASSES.index(char_class)
    return lookup


def _share(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the fraction of true values in each segment, or 0 for an empty segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds)) / np.maximum(
        1, np.diff(bounds)
    )


def _repetition_ratios(items: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-item ratio and the relative frequency of its most common item."""
    distinct, counts = count_hashes(items.values, items.owners, len(items.sizes))
    max_counts = np.zeros(len(items.sizes), np.int64)
    np.maximum.at(max_counts, distinct.owners, counts)
    return distinct.sizes / np.maximum(1, items.sizes), max_counts / np.maximum(
        1, items.sizes
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in ``FEATURE_NAMES`` order. Line counts skip empty lines."""
    characters = decode_code_points(texts)
    code_points = characters.values
    sizes = characters.sizes - 1
    char_classes = _build_character_class_lookup().take(code_points)
    text_spans = map(slice, characters.bounds[:-1], characters.bounds[1:] - 1)
    class_counts = np.array(
        [
            np.bincount(char_classes[span], minlength=len(_CHARACTER_CLASSES))
            for span in text_spans
        ]
    )

    words, word_lengths = split_words(characters)
    letter_counts = np.bincount(words.owners, word_lengths, len(texts))

    is_content = code_points != ord("\n")
    line_boundaries = np.flatnonzero(np.diff(is_content, prepend=False))
    starts = line_boundaries[0::2]
    ends = line_boundaries[1::2]
    lines = RaggedArray(
        hash_segments(code_points * is_content, starts),
        np.searchsorted(starts, characters.bounds),
    )
    return np.column_stack(
        [
            class_counts / np.maximum(1, sizes)[:, None],
            np.log1p(sizes),
            letter_counts / np.maximum(1, words.sizes),
            _share(word_lengths <= _SHORT_WORD_LETTERS, words.bounds),
            *_repetition_ratios(words),
            _repetition_ratios(hash_ngrams(words, 3))[0],
            np.log1p(sizes / np.maximum(1, lines.sizes)),
            _repetition_ratios(lines)[0],
            _share(
                char_classes[ends - 1] == _CHARACTER_CLASSES.index("sentence_end"),
                lines.bounds,
            ),
        ]
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: BoostingConfig = BoostingConfig(),
    sample_rows: int = 30_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Forest:
    """Train a binary quality classifier on documents labelled 0 or 1.

    The model is fitted on a hash-based sample of at most ``sample_rows`` labelled documents. Their
    features are collected to the driver, but their text is not. Other labels, null ids and labels
    without a matching document are ignored. Duplicate rows count once, and a document with both
    labels counts in both classes. With no labels, every score is 0.5.
    """
    texts = documents.select(
        col(id_column).alias("doc_id"), col(text_column).alias("text")
    )
    doc_labels = labels.select(
        col(id_column).alias("doc_id"), col(label_column).cast("double").alias("label")
    )
    valid_labels = doc_labels.filter(col("label").isin(0, 1)).join(
        texts, "doc_id", "left_semi"
    )
    sampled_texts = texts.join(
        broadcast(bounded_sample(valid_labels, sample_rows)), "doc_id"
    )

    features_udf = make_text_udf(
        lambda batch: matrix_to_list_array(extract_text_features(batch)),
        "array<double>",
    )
    features = settle(
        sampled_texts.select(
            "doc_id", "label", features_udf("text").alias("statistics")
        )
    )
    # The join can match any number of texts per id, so reapply the sample limit.
    sample = bounded_sample(features, sample_rows).toArrow()
    feature_matrix = (
        pc.list_flatten(sample["statistics"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    return config.fit(feature_matrix, sample["label"].to_numpy())


def _predict_quality(model: Forest, text_column: str) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(extract_text_features(texts)))

    return make_text_udf(score, "double")(text_column)


def with_quality_score(
    documents: DataFrame, model: Forest, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, without a shuffle.

    Each row, including duplicates, is scored independently on its full, untruncated text. Null text
    is scored as empty text, whose features are all 0. Empty input produces empty output. An existing
    ``score`` column is replaced, and all other columns are preserved.
    """
    return documents.withColumn("score", _predict_quality(model, text_column))


def drop_low_quality(
    documents: DataFrame, model: Forest, min_score: float, text_column: str = "text"
) -> DataFrame:
    """Keep rows that score at least ``min_score``, leaving the schema unchanged."""
    return documents.filter(_predict_quality(model, text_column) >= min_score)
