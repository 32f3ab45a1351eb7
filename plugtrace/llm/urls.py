"""Allow or block URLs using explicit rules, falling back to a trained model.

The model is a logistic regression on character n-grams, hashed separately for the host and the
path.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, translate, when

from plugtrace.llm.batches import slice_by_bytes, make_text_udf, text_of
from plugtrace.llm.boosting import sigmoid
from plugtrace.llm.tables import bounded_sample
from plugtrace.llm.words import RaggedArray, decode_code_points, mix64, hash_ngrams

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS


def extract_host(url_column: str) -> Column:
    """Extract the text from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    host = regexp_extract(text_of(url_column), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url_column: str) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(text_of(url_column), _HOST_AND_PATH, 2)


def with_url_rules(
    pages: DataFrame, rules: Mapping[str, str], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the best matching ``rule`` and its ``verdict`` (null if none).

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``.
    A rule matches its host and all subdomains if the URL's path starts with its prefix. The
    longest rule takes precedence, with ties broken by the longer host. A null URL or one without
    ``://`` has an empty host and path.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    host = col("host")
    path = col("path")
    null_string = lit(None).cast("string")

    def match_rule(rule: str) -> Column:
        domain, slash, path_prefix = rule.partition("/")
        matches_domain = (host == domain) | host.endswith(f".{domain}")
        return when(matches_domain & path.startswith(slash + path_prefix), rule)

    ranked_rules = sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    )
    verdicts = [when(col("rule") == rule, verdict) for rule, verdict in rules.items()]
    return (
        pages.withColumns(
            {"host": extract_host(url_column), "path": extract_path(url_column)}
        )
        .withColumn("rule", coalesce(*map(match_rule, ranked_rules), null_string))
        .withColumn("verdict", coalesce(*verdicts, null_string))
    )


class _SparseVectors(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one L2-normalized row per URL."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def _vectorize(hosts: pa.Array, paths: pa.Array, row_offset: int = 0) -> _SparseVectors:
    keys = []
    for namespace, texts in enumerate((hosts, paths), 1):
        code_points, offsets = decode_code_points(texts)
        char_hashes = RaggedArray(
            mix64(code_points.astype(np.uint64) | np.uint64(namespace << 32)), offsets
        )
        for size in _NGRAM_SIZES:
            ngrams = hash_ngrams(char_hashes, size)
            features = (ngrams.values >> 64 - _FEATURE_BITS).view(np.int64)
            keys.append(ngrams.owners << _FEATURE_BITS | features)
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> _FEATURE_BITS
    values = 1 + np.log(counts)
    values /= np.sqrt(np.bincount(rows, values**2))[rows]
    return _SparseVectors(rows + row_offset, keys & (_NUM_FEATURES - 1), values)


def _predict_block_probabilities(
    vectors: _SparseVectors, weights: np.ndarray, num_rows: int
) -> np.ndarray:
    terms = weights[vectors.features] * vectors.values
    return sigmoid(np.bincount(vectors.rows, terms, num_rows) + weights[-1])


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights, one per hashed n-gram followed by the intercept (0.5 MB)."""

    weights: np.ndarray

    def block_chances(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return the probability that each URL would be labelled ``block``."""
        return pa.array(
            _predict_block_probabilities(
                _vectorize(hosts, paths), self.weights, len(hosts)
            )
        )


def fit_url_model(
    labelled_urls: DataFrame,
    sample_rows: int = 10_000,
    l2_penalty: float = 1e-5,
    num_steps: int = 150,
    url_column: str = "url",
    label_column: str = "verdict",
) -> UrlModel:
    """Train on URLs labelled ``allow`` or ``block`` using accelerated gradient descent.

    At most ``sample_rows`` distinct rows are used, sampled by hash. Rows with any other label are
    ignored. ``l2_penalty`` is the regularization strength relative to the mean logistic loss. With
    no training rows, the model predicts 0.5 for every URL, so all are allowed.
    """
    label = col(label_column)
    examples = labelled_urls.filter(label.isin(ALLOW, BLOCK)).select(
        extract_host(url_column).alias("host"),
        extract_path(url_column).alias("path"),
        (label == BLOCK).cast("double").alias("label"),
    )
    sample = bounded_sample(examples, sample_rows).toArrow()
    weights = lookahead = np.zeros(_NUM_FEATURES + 1)
    if not len(sample):
        return UrlModel(weights)

    hosts = sample["host"].combine_chunks()
    paths = sample["path"].combine_chunks()
    batch_vectors = [
        _vectorize(hosts[batch], paths[batch], batch.start)
        for batch in slice_by_bytes(hosts, paths)
    ]
    vectors = _SparseVectors(*map(np.concatenate, zip(*batch_vectors)))
    labels = sample["label"].to_numpy()
    # With L2-normalized rows and an intercept, the curvature of the loss is at most 0.5.
    step_size = 1 / (0.5 + l2_penalty)
    for step in range(num_steps):
        errors = (
            _predict_block_probabilities(vectors, lookahead, len(labels)) - labels
        ) / len(labels)
        gradient = np.bincount(
            vectors.features, errors[vectors.rows] * vectors.values, _NUM_FEATURES
        )
        updated = lookahead - step_size * np.append(
            gradient + l2_penalty * lookahead[:-1], errors.sum()
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return UrlModel(weights)


def with_url_verdicts(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, url_column: str = "url"
) -> DataFrame:
    """Add the ``with_url_rules`` columns and the model's ``block_chance``, without a shuffle.

    If no rule matches, ``verdict`` is ``block`` for a probability above 0.5 and ``allow``
    otherwise. Null, empty and malformed URLs are scored by the intercept alone, and long URLs are
    not truncated. Rows are classified independently, including duplicates, and empty input gives
    empty output. Existing columns with the same names are replaced, and all others are preserved.
    """
    block_probability = make_text_udf(model.block_chances, "double")("host", "path")
    model_verdict = when(col("block_chance") > 0.5, BLOCK).otherwise(ALLOW)
    scored = with_url_rules(pages, rules, url_column).withColumn(
        "block_chance", block_probability
    )
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))
