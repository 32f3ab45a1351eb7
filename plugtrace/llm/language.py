"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalized TF-IDF vector over hashed character n-grams of length 1 to 3.
Spherical k-means fits several centroids per language, so that a language with multiple scripts or
styles is not averaged into a single centroid that represents none of them.

Short texts have low similarity to every centroid, even in a known language. The model therefore
also learns each language's expected cosine similarity as a function of text length, and rejects
texts that score far below it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    expr,
    min_by,
    row_number,
    struct,
)

from plugtrace.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_batches,
    list_array_to_matrix,
    matrix_to_list_array,
    make_text_udf,
    text_of,
)
from plugtrace.llm.tables import fingerprint, materialize_parquet, uniform
from plugtrace.llm.words import (
    BLOCK_CHARACTERS,
    RaggedArray,
    all_characters,
    decode_code_points,
    word_characters,
)
from plugtrace.operators.ordered import with_row_number
from plugtrace.runtime import broadcast_if_small, settle

UNDETERMINED = "und"

# Together with the feature count, this caps each collect and broadcast at 32 MB.
CENTROIDS_PER_BLOCK = 256

_FEATURE_BITS = 15
_FEATURES = 1 << _FEATURE_BITS
_CLUSTERING_PASSES = 10
_VERDICT_FIELDS = ("lang_pred", "score", "rejected")

# Odd multipliers that hash the first, second and third letter of an n-gram.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@cache
def _build_letter_lookup() -> np.ndarray:
    return np.where(np.strings.isalpha(all_characters()), word_characters(), 0)


def _count_ngrams(texts: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return each text's feature indices, feature counts and letter count.

    Each letter yields a unigram, a bigram ending at it, and a trigram centred on it.
    """
    code_points = decode_code_points(texts)
    normalized = _build_letter_lookup().take(code_points.values)
    key_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS

    def count_block(start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positions = start + np.flatnonzero(
            normalized[start : start + BLOCK_CHARACTERS] > 0
        )
        letter_counts = np.diff(np.searchsorted(positions, code_points.bounds))
        keys = np.empty((3, len(positions)), np.uint32)
        keys[0] = normalized.take(positions) * _MULTIPLIERS[0]
        keys[1] = (keys[0] + normalized.take(positions - 1)) * _MULTIPLIERS[1]
        keys[2] = (keys[1] + normalized[1:].take(positions)) * _MULTIPLIERS[2]
        keys >>= 32 - _FEATURE_BITS
        keys |= np.repeat(key_prefixes[:-1], letter_counts)
        return *np.unique(keys, return_counts=True), letter_counts

    keys, counts, letter_counts = count_block(0)
    for start in range(BLOCK_CHARACTERS, len(normalized), BLOCK_CHARACTERS):
        block_keys, block_counts, block_letter_counts = count_block(start)
        keys, inverse = np.unique(np.append(keys, block_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, block_counts)).astype(np.int64)
        letter_counts += block_letter_counts
    features = (keys & (_FEATURES - 1)).view(np.int32)
    return (
        RaggedArray(features, np.searchsorted(keys, key_prefixes)),
        counts,
        letter_counts,
    )


def _normalized_tfidf(
    features: RaggedArray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features.values)
    squared_norms = np.bincount(features.owners, weights * weights, len(features.sizes))
    return weights / np.repeat(
        np.sqrt(squared_norms).astype(np.float32), features.sizes
    )


def _cosine_similarities(
    features: RaggedArray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Multiply sparse unit vectors by a matrix with one column per centroid."""
    row_slices = map(slice, features.bounds[:-1], features.bounds[1:])
    return np.array(
        [weights[row] @ centroids.take(features.values[row], 0) for row in row_slices]
    )


def _spherical_kmeans(
    features: RaggedArray, weights: np.ndarray, clusters: int
) -> np.ndarray:
    """Run spherical k-means with round-robin initialization, dropping empty clusters."""
    row_indices = features.owners
    labels = np.arange(len(features.sizes)) % clusters
    for _ in range(_CLUSTERING_PASSES):
        sums = np.bincount(
            features.values * clusters + labels[row_indices],
            weights,
            _FEATURES * clusters,
        ).reshape(_FEATURES, clusters)[:, np.unique(labels)]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0), np.float32
        )
        labels = _cosine_similarities(features, weights, centroids).argmax(axis=1)
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """In-memory model with one matrix column, language and ``noise`` value per centroid.

    The expected cosine similarity for a text of ``n`` letters is ``1 / sqrt(1 + noise / n)``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    noise: np.ndarray

    def judge(self, texts: pa.Array, tolerance: float) -> pa.Array:
        """Return each text's predicted language, cosine similarity and rejection flag."""
        features, counts, letter_counts = _count_ngrams(texts)
        cosines = _cosine_similarities(
            features, _normalized_tfidf(features, counts, self.idf), self.centroids
        )
        nearest = cosines.argmax(axis=1)
        scores = cosines.max(axis=1).astype(float).clip(0, 1)
        languages = np.where(letter_counts > 0, self.languages[nearest], UNDETERMINED)
        expected_scores = (
            1 + self.noise[nearest] / np.maximum(1, letter_counts)
        ) ** -0.5
        is_rejected = scores <= (1 - tolerance) * expected_scores
        columns = [
            pa.array(languages, pa.string()),
            pa.array(scores),
            pa.array(is_rejected),
        ]
        return pa.StructArray.from_arrays(columns, _VERDICT_FIELDS)


@dataclass(frozen=True)
class StoredLanguageModel:
    """Model too large for one block, with its centroids in a DataFrame keyed by ``block``."""

    idf: np.ndarray
    centroids: DataFrame
    blocks: int


Model = LanguageModel | StoredLanguageModel


def _collect_model(idf: np.ndarray, centroids: DataFrame) -> LanguageModel:
    table = centroids.toArrow().sort_by(
        [("lang", "ascending"), ("cluster", "ascending")]
    )
    if not len(table):
        zero_centroid = np.zeros((_FEATURES, 1), np.float32)
        return LanguageModel(
            idf, zero_centroid, np.array([UNDETERMINED], object), np.zeros(1)
        )
    matrix = np.ascontiguousarray(list_array_to_matrix(table["at"]).T)
    return LanguageModel(
        idf, matrix, table["lang"].to_numpy(), table["noise"].to_numpy()
    )


def _compute_idf(texts: DataFrame, total: int) -> np.ndarray:
    """Compute the smoothed IDF of each feature. Each task emits at most one row per feature."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freqs = np.zeros(_FEATURES, np.int64)
        for batch in batches:
            freqs += np.bincount(
                _count_ngrams(batch["text"])[0].values, minlength=_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(freqs), "uses": freqs[freqs > 0]}
        )

    partial_counts = map_batches(
        texts.select("text"), count_doc_freqs, "feature long, uses long"
    )
    counts = (
        partial_counts.groupBy("feature").agg(F.sum("uses").alias("uses")).toArrow()
    )
    doc_freqs = np.bincount(
        counts["feature"].to_numpy(), counts["uses"].to_numpy(), _FEATURES
    )
    return (1 + np.log((1 + total) / (1 + doc_freqs))).astype(np.float32)


def _fit_centroids(sample: DataFrame, idf: np.ndarray, clusters: int) -> DataFrame:
    """Convert the sample to bounded-size vectors and cluster each language in its own task."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, counts, letter_counts = _count_ngrams(batch["text"])
            weights = to_list_array(
                _normalized_tfidf(features, counts, idf), features.bounds
            )
            vectors = {
                "letters": letter_counts,
                "features": to_list_array(*features),
                "weights": weights,
            }
            yield pa.record_batch(
                {"lang": batch["lang"], "draw": batch["draw"], **vectors}
            )

    def fit(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        offsets = sizes_to_offsets(pc.list_value_length(group["features"]).to_numpy())
        features = RaggedArray(pc.list_flatten(group["features"]).to_numpy(), offsets)
        weights = pc.list_flatten(group["weights"]).to_numpy()
        centroids = _spherical_kmeans(features, weights, clusters)
        cosines = _cosine_similarities(features, weights, centroids).max(axis=1)
        noise = max(
            0.0, float(np.median(group["letters"].to_numpy() * (cosines**-2.0 - 1)))
        )
        count = centroids.shape[1]
        keys = {"lang": group["lang"][:count], "cluster": np.arange(count)}
        return pa.table(
            {**keys, "noise": [noise] * count, "at": matrix_to_list_array(centroids.T)}
        )

    schema = "lang string, draw double, letters long, features array<int>, weights array<float>"
    vectors = map_batches(sample, vectorize, schema).filter("letters > 0")
    schema = "lang string, cluster long, noise double, at array<float>"
    return settle(vectors.groupBy("lang").applyInArrow(fit, schema))


def fit_languages(
    documents: DataFrame,
    clusters: int = 4,
    sample_per_language: int = 1000,
    text_column: str = "text",
    language_column: str = "lang",
) -> Model:
    """Fit up to ``clusters`` centroids per language label, for any number of languages.

    Document frequencies are computed over all labelled rows. Centroids are fitted on a hash-based
    sample of at most ``sample_per_language`` distinct, untruncated texts per language. Rows with
    a null language or no letters are not used to fit centroids. If no other rows exist, the model
    rejects every text as undetermined.
    """
    texts = documents.select(
        col(language_column).cast("string").alias("lang"),
        text_of(text_column).alias("text"),
    ).filter(col("lang").isNotNull())
    sample_rate = (2 * sample_per_language / approx_count_distinct("text")).alias(
        "rate"
    )
    lang_stats = settle(
        texts.groupBy("lang").agg(F.count("*").alias("rows"), sample_rate)
    )
    idf = _compute_idf(texts, lang_stats.agg(F.sum("rows")).first()[0] or 0)

    joined = texts.join(broadcast_if_small(lang_stats), "lang").withColumn(
        "draw", uniform("text")
    )
    candidates = joined.filter("draw < rate").select("lang", "text", "draw")
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = (
        candidates.distinct()
        .withColumn("place", rank)
        .filter(f"place <= {sample_per_language}")
    )

    centroids = _fit_centroids(sample, idf, clusters)
    num_blocks = -(-centroids.count() // CENTROIDS_PER_BLOCK)
    if num_blocks <= 1:
        return _collect_model(idf, centroids)
    ranks = with_row_number(
        centroids.select("lang", "cluster"), [], ["lang", "cluster"], "place"
    )
    block = expr(f"(place - 1) DIV {CENTROIDS_PER_BLOCK}")
    centroid_blocks = centroids.join(ranks, ["lang", "cluster"]).withColumn(
        "block", block
    )
    return StoredLanguageModel(idf, settle(centroid_blocks), num_blocks)


def _predict_language(model_bc: Broadcast, tolerance: float, text: str) -> Column:
    return_type = "struct<lang_pred: string, score: double, rejected: boolean>"
    return make_text_udf(
        lambda texts: model_bc.value.judge(texts, tolerance), return_type
    )(text)


def _with_predictions(
    documents: DataFrame, model: Model, tolerance: float, text: str
) -> DataFrame:
    """Return each document as a ``row`` struct, with its prediction in ``verdict``.

    A stored model requires one pass over the documents per centroid block.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast
    row = struct("*").alias("row")
    if isinstance(model, LanguageModel):
        return documents.select(
            row, _predict_language(broadcast(model), tolerance, text).alias("verdict")
        )

    content_hash = fingerprint(text_of(text)).alias("content")
    block_results = []
    for block in range(model.blocks):
        model_bc = broadcast(
            _collect_model(model.idf, model.centroids.filter(col("block") == block))
        )
        prediction = _predict_language(model_bc, tolerance, text).alias("verdict")
        block_results.append(
            materialize_parquet(
                documents.select(content_hash, prediction), "language-verdicts"
            )
        )
        model_bc.unpersist()
    best = min_by("verdict", struct(-col("verdict.score"), "verdict.lang_pred"))
    predictions = (
        reduce(DataFrame.union, block_results)
        .groupBy("content")
        .agg(best.alias("verdict"))
    )
    return documents.select(row, content_hash).join(settle(predictions), "content")


def with_language(
    documents: DataFrame,
    model: Model,
    tolerance: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its cosine similarity ``score``, and ``rejected``.

    A text is rejected if its score is at most ``1 - tolerance`` times the expected score for its
    length. Null texts and texts without letters are labelled ``und``, score 0 and are rejected.
    Ties are broken by ascending language name. Each prediction depends only on the row's full text,
    regardless of duplicates, and empty input gives empty output. Existing columns with the three
    output names are overwritten; all others are preserved. A single-block model needs no shuffle.
    """
    row = col("row")
    for name in _VERDICT_FIELDS:
        row = row.withField(name, col("verdict")[name])
    predictions = _with_predictions(documents, model, tolerance, text_column)
    return predictions.select(row.alias("row")).select("row.*")


def drop_unknown_languages(
    documents: DataFrame,
    model: Model,
    tolerance: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``with_language`` rejects, preserving the input columns."""
    predictions = _with_predictions(documents, model, tolerance, text_column)
    return predictions.filter(~col("verdict.rejected")).select("row.*")
