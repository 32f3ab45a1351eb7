"""Exact top-k BM25 search that uses Bloom signatures to prune documents before scoring.

1. Build the index in one pass: bit-sliced Bloom signatures, lengths and document frequencies.
2. Compute an upper bound on every query-document score from weighted sums of the bit slices.
3. Score each query's highest-bound documents exactly and use the k-th best score as a threshold.
4. Score all documents whose upper bound reaches the threshold from their texts, and rank them.

Pruned documents provably fall outside the top k, so the result matches exhaustive scoring. Scores
are integers, and terms are compared as bytes rather than hashes.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    floor,
    length,
    ln,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from plugtrace.llm import signatures
from plugtrace.llm.batches import (
    sizes_to_offsets,
    slice_by_bytes,
    expand_counts,
    map_batches,
    iter_batch_ranges,
)
from plugtrace.llm.byte_runs import (
    ByteAlphabet,
    WordSpans,
    hash_binary_values,
    to_utf8_bytes,
)
from plugtrace.llm.query_blocks import (
    BLOCK_BYTES,
    spark_to_arrow_schema,
    scan_with_queries,
)
from plugtrace.llm.tables import DOCUMENT_KEY_TYPE, document_key, materialize_parquet
from plugtrace.runtime import broadcast_if_small

# ASCII letters and digits, plus all non-ASCII characters.
_TERM_ALPHABET = ByteAlphabet(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)

_TEXT_BATCH_BYTES = 1 << 20
_MAX_BUFFERED_TERMS = 1 << 20
_QUERY_BATCH_SIZE = 256
_TERM_BATCH_SIZE = 512
_LOOKUP_BATCH_SIZE = 1 << 20
_SEEDS_PER_RESULT = 2
_TOP_K_BUCKETS = 32

_INDEX_SCHEMA = f"keys array<{DOCUMENT_KEY_TYPE}>, lengths array<long>, slices binary, term binary, holders long"
_SCORE_SCHEMA = f"query long, key {DOCUMENT_KEY_TYPE}, score long"


@dataclass(frozen=True)
class Bm25:
    """Parameters for integer BM25, with ``k1 = k1_tenths / 10`` and ``b = b_percent / 100``.

    Given ``N`` documents with at least one token and ``L`` tokens in total, a term with document
    frequency ``df`` has weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of ``n``
    tokens has length norm ``m = 100 - b_percent + b_percent * n * N div L``. Each distinct query
    term with term frequency ``tf`` contributes its weight times
    ``10**9 * tf div (1000 * tf + k1_tenths * m)``.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie from 0 to 100 percent"
            )


@dataclass(frozen=True)
class LexicalIndex:
    """A corpus index that can be reused across searches.

    ``frequencies`` holds partial document frequencies, one row per term and corpus chunk; a search
    aggregates only its query terms. ``documents`` and ``terms`` are ``N`` and ``L`` in ``Bm25``.
    """

    texts: DataFrame
    blocks: DataFrame
    frequencies: DataFrame
    documents: int
    terms: int


def _tokenize(texts: pa.Array) -> WordSpans:
    return _TERM_ALPHABET.split(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )


def _count_terms(
    row_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (row, term) pairs, packed as ``row_index << 32 | term_id``, and their counts."""
    return np.unique(row_indices << 32 | term_ids, return_counts=True)


def _compute_term_frequencies(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, and the row index, term id and count of each (text, term) pair."""
    tokens = _tokenize(texts)
    encoded = pc.dictionary_encode(tokens.values)
    pairs, counts = _count_terms(tokens.owners, encoded.indices.to_numpy())
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, counts


def _build_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield signature blocks and partial document frequencies."""

    def sum_doc_freqs(doc_freqs: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(doc_freqs).group_by("term", use_threads=False)
        summed = grouped.aggregate([("holders", "sum")])
        return summed.rename_columns({"holders_sum": "holders"}).to_batches()

    builder, doc_freqs = signatures.BlockBuilder(), []
    for batch in batches:
        vocabulary, doc_indices, term_ids, counts = _compute_term_frequencies(
            batch["text"]
        )
        hashes = hash_binary_values(vocabulary)[term_ids]
        columns = {
            "keys": batch["key"],
            "lengths": np.bincount(doc_indices, counts, len(batch)).astype(np.int64),
            "signature": signatures.build_signatures(
                len(batch), doc_indices, hashes, counts
            ),
        }
        yield from builder.add(pa.record_batch(columns))
        doc_freqs.append(
            pa.table({"term": vocabulary, "holders": np.bincount(term_ids)})
        )
        if sum(map(len, doc_freqs)) >= _MAX_BUFFERED_TERMS:
            yield from sum_doc_freqs(doc_freqs)
            doc_freqs = []
    yield from builder.finish()
    if doc_freqs:
        yield from sum_doc_freqs(doc_freqs)


def build_index(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> LexicalIndex:
    """Build a full-text index in one pass without a shuffle and write it to the shared directory.

    A term is a run of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased.
    Every search rereads ``documents``, so they must not change while the index is in use.
    """
    key = document_key(id_column, text_column)
    text = to_utf8_bytes(text_column)
    texts = documents.select(key.alias("key"), text.alias("text"))
    schema = spark_to_arrow_schema(_INDEX_SCHEMA)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _build_index_batches(batches):
            nulls = {field.name: pa.nulls(len(batch), field.type) for field in schema}
            yield pa.record_batch(
                nulls | dict(zip(batch.column_names, batch.columns)), schema
            )

    index_df = materialize_parquet(
        map_batches(texts, index_partition, _INDEX_SCHEMA, limit=_TEXT_BATCH_BYTES),
        "lexical-index",
    )
    size = (length("slices") + 32 * F.size("keys")).alias("size")
    blocks = index_df.filter("slices IS NOT NULL").select(
        "keys", "lengths", "slices", size
    )
    lengths = index_df.select(explode("lengths").alias("length"))
    num_docs, num_tokens = lengths.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()
    doc_freqs = index_df.filter("term IS NOT NULL").select("term", "holders")
    return LexicalIndex(texts, blocks, doc_freqs, num_docs, num_tokens or 0)


class _QueryBatch:
    """A batch of queries with their weighted terms flattened into one array."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.terms = rows["terms"].flatten()
        self.sizes = pc.list_value_length(rows["terms"]).to_numpy()
        self.weights = self.terms.field("weight").to_numpy()

    @cached_property
    def _parts(self) -> list[tuple[slice, np.ndarray, list[np.ndarray]]]:
        """The query slice, query-term weight matrix and probe positions for each chunk of terms."""
        query_indices = expand_counts(self.sizes)[0]
        hashes = hash_binary_values(self.terms.field("term"))
        chunks, levels = [], range(len(signatures.LEVELS))
        for start in range(0, len(query_indices), _TERM_BATCH_SIZE):
            chunk = slice(start, start + _TERM_BATCH_SIZE)
            query_slice = slice(query_indices[chunk][0], query_indices[chunk][-1] + 1)
            mask = (
                np.arange(query_slice.start, query_slice.stop)[:, None]
                == query_indices[chunk]
            )
            positions = [signatures.probes(hashes[chunk], level) for level in levels]
            chunks.append(
                (query_slice, mask * self.weights[chunk].astype(float), positions)
            )
        return chunks

    def upper_bounds(self, bit_slices: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Compute an upper bound on each query's score for each document in a block.

        ``gains`` holds the maximum score increment of a unit-weight term, by level and document.
        """
        num_docs = gains.shape[1]
        bounds = np.zeros((len(self.rows), num_docs), np.int64)
        for query_slice, weights, positions in self._parts:
            level_matches = signatures.find_candidate_documents(bit_slices, positions)
            for gain, (terms, doc_bitmaps) in zip(gains, level_matches):
                bits = np.unpackbits(doc_bitmaps, axis=1, count=num_docs).astype(float)
                bounds[query_slice] += (weights[:, terms] @ bits).astype(
                    np.int64
                ) * gain
        return bounds


@dataclass(frozen=True)
class _Scorer:
    """Executor-side BM25 scoring and the corpus statistics it requires."""

    ranking: Bm25
    documents: int
    terms: int
    seeds: int

    def _dampings(self, lengths: np.ndarray) -> np.ndarray:
        b_percent = self.ranking.b_percent
        # Use Python integers because this product can overflow 64 bits on a very large corpus.
        relative_lengths = (
            lengths.astype(object) * (b_percent * self.documents) // self.terms
        )
        return self.ranking.k1_tenths * (
            100 - b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def _saturate(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        return 10**9 * term_freqs // np.maximum(1, 1000 * term_freqs + length_norms)

    def _gains(self, lengths: np.ndarray) -> np.ndarray:
        """Return each level's maximum score increment.

        The bound holds because a term that stops at one level has a frequency below the next.
        """
        max_freqs = np.array(signatures.LEVELS)[:, None] - 1
        return np.diff(
            self._saturate(max_freqs, self._dampings(lengths)), axis=0, append=10**6
        )

    def _bounded(
        self, query_block: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        """Yield (query slice, document keys, upper bounds) per query batch and signature block."""
        query_slices = [
            slice(n, n + _QUERY_BATCH_SIZE)
            for n in range(0, len(query_block), _QUERY_BATCH_SIZE)
        ]
        for batch in batches:
            for query_slice in query_slices:
                queries = _QueryBatch(query_block[query_slice])
                for keys, lengths, packed in zip(
                    batch["keys"], batch["lengths"], batch["slices"]
                ):
                    gains = self._gains(lengths.values.to_numpy())
                    bit_slices = signatures.get_bit_slices(packed, len(keys))
                    yield query_slice, keys.values, queries.upper_bounds(
                        bit_slices, gains
                    )

    def most_promising(
        self, query_block: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the documents that enter a query's running top ``seeds`` by upper bound."""
        top_bounds = np.zeros((len(query_block), self.seeds), np.int64)
        for query_slice, keys, bounds in self._bounded(query_block, batches):
            merged_bounds = np.hstack([bounds, top_bounds[query_slice]])
            top_indices = np.argpartition(merged_bounds, -self.seeds)[:, -self.seeds :]
            top_bounds[query_slice] = np.take_along_axis(
                merged_bounds, top_indices, axis=1
            )
            query_indices, slots = np.nonzero(
                (top_indices < len(keys)) & (top_bounds[query_slice] > 0)
            )
            doc_indices = top_indices[query_indices, slots]
            yield _build_score_batch(
                query_block[query_slice],
                query_indices,
                keys.take(doc_indices),
                bounds[query_indices, doc_indices],
            )

    def not_excluded(
        self, query_block: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield every document whose upper bound reaches a query's score threshold, ``floor``."""
        thresholds = query_block["floor"].to_numpy()
        for query_slice, keys, bounds in self._bounded(query_block, batches):
            query_indices, doc_indices = np.nonzero(
                bounds >= thresholds[query_slice, None]
            )
            yield _build_score_batch(
                query_block[query_slice],
                query_indices,
                keys.take(doc_indices),
                bounds[query_indices, doc_indices],
            )

    def rescore(
        self, query_block: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute each text's exact score for those of its ``queries`` in ``query_block``."""
        queries = _QueryBatch(query_block)
        vocabulary = pc.dictionary_encode(queries.terms.field("term"))
        query_term_ids = vocabulary.indices.to_numpy()
        query_offsets = sizes_to_offsets(queries.sizes)
        for rows in (
            b[chunk]
            for b in batches
            for chunk in slice_by_bytes(b["text"], limit=_TEXT_BATCH_BYTES)
        ):
            tokens = _tokenize(rows["text"])
            term_ids = (
                pc.index_in(tokens.values, vocabulary.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            doc_term_keys, counts = _count_terms(
                tokens.owners[term_ids >= 0], term_ids[term_ids >= 0]
            )
            doc_term_keys = np.append(doc_term_keys, -1)
            counts = np.append(counts, 0)
            length_norms = self._dampings(tokens.sizes)

            query_indices = (
                pc.index_in(rows["queries"].flatten(), query_block["query"])
                .fill_null(-1)
                .to_numpy()
            )
            doc_indices = expand_counts(
                pc.list_value_length(rows["queries"]).to_numpy()
            )[0][query_indices >= 0]
            query_indices = query_indices[query_indices >= 0]
            for span in iter_batch_ranges(
                sizes_to_offsets(queries.sizes[query_indices]), _LOOKUP_BATCH_SIZE
            ):
                pair_queries = query_indices[slice(*span)]
                pair_docs = doc_indices[slice(*span)]
                pairs, term_offsets = expand_counts(queries.sizes[pair_queries])
                term_indices = query_offsets[pair_queries[pairs]] + term_offsets
                term_docs = pair_docs[pairs]
                lookup_keys = term_docs << 32 | query_term_ids[term_indices]
                positions = np.searchsorted(doc_term_keys[:-1], lookup_keys)
                term_scores = self._saturate(
                    counts[positions] * (doc_term_keys[positions] == lookup_keys),
                    length_norms[term_docs],
                )
                term_scores *= queries.weights[term_indices]
                scores = np.add.reduceat(term_scores, np.flatnonzero(term_offsets == 0))
                yield _build_score_batch(
                    query_block, pair_queries, rows["key"].take(pair_docs), scores
                ).filter(scores > 0)


def _build_score_batch(
    queries: pa.RecordBatch,
    query_indices: np.ndarray,
    keys: pa.Array,
    scores: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {"query": queries["query"].take(query_indices), "key": keys, "score": scores}
    )


def _weight_query_terms(index: LexicalIndex, queries: DataFrame) -> DataFrame:
    """Collect each query's ``terms`` with a positive IDF weight, dropping queries that have none."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vocabulary, query_indices, term_ids, _ = _compute_term_frequencies(
                batch["text"]
            )
            query_keys = batch["query"].take(query_indices)
            yield pa.record_batch(
                {"query": query_keys, "term": vocabulary.take(term_ids)}
            )

    query_terms = map_batches(
        queries.select("query", "text"), extract_terms, "query long, term binary"
    )
    query_terms = materialize_parquet(query_terms, "query-terms")
    hashes = broadcast_if_small(query_terms.select(xxhash64("term").alias("hash")))
    doc_freqs = index.frequencies.join(
        hashes, xxhash64("term") == col("hash"), "left_semi"
    )
    idf = floor(1000 * ln(float(2 * index.documents + 2) / (2 * F.sum("holders") + 1)))
    weights = doc_freqs.groupBy("term").agg(idf.alias("weight")).filter("weight > 0")
    weighted_queries = (
        query_terms.join(weights, "term")
        .groupBy("query")
        .agg(
            collect_list(struct("term", "weight")).alias("terms"),
            F.sum(length("term") + 16).alias("size"),
        )
    )
    return materialize_parquet(weighted_queries, "weighted-queries")


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring rows for each query, with their ranks.

    Spark first applies the limit within each partition. An intermediate stage then merges the
    results in salted buckets, so that no single task receives the top rows of every partition.
    """
    scores = scores.withColumn("heat", spark_partition_id() % _TOP_K_BUCKETS)
    for keys in (["query", "heat"], ["query"]):
        window = Window.partitionBy(*keys).orderBy(
            desc("score"), asc_nulls_last("key.doc_id")
        )
        scores = scores.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= k
        )
    return scores


def search(
    index: LexicalIndex,
    queries: DataFrame,
    top_k: int = 10,
    ranking: Bm25 = Bm25(),
    id_column: str = "item_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``top_k`` documents per query as ``query_id``, ``rank``, ``doc_id``, ``score``.

    Ranks start at 1 and only positive scores are returned. Ties are broken by ascending document
    id, nulls last. Documents and queries are never truncated; null or empty texts have no terms
    and match nothing. Each row of either input is handled independently, including duplicate rows
    and rows with duplicate or null ids. Other columns are not read. The result is empty if either
    input is empty. ``block_bytes`` limits the query data held per task and does not affect results.
    """
    if top_k < 1:
        raise ValueError("at least one result must be asked for")
    scorer = _Scorer(ranking, index.documents, index.terms, _SEEDS_PER_RESULT * top_k)
    keyed_queries = queries.select(
        monotonically_increasing_id().alias("query"),
        col(id_column).alias("query_id"),
        to_utf8_bytes(text_column).alias("text"),
    )
    keyed_queries = materialize_parquet(keyed_queries, "queries")
    weighted_queries = _weight_query_terms(index, keyed_queries)

    def rerank(candidates: DataFrame) -> DataFrame:
        queries_by_doc = candidates.groupBy("key").agg(
            collect_set("query").alias("queries")
        )
        texts = index.texts.join(
            materialize_parquet(queries_by_doc, "candidates"), "key"
        )
        texts = texts.withColumn(
            "size", length("text") + 8 * F.size("queries").cast("long")
        )
        return _top_k_per_query(
            scan_with_queries(
                texts, weighted_queries, scorer.rescore, _SCORE_SCHEMA, block_bytes
            ),
            top_k,
        )

    bounds = scan_with_queries(
        index.blocks,
        weighted_queries,
        scorer.most_promising,
        _SCORE_SCHEMA,
        block_bytes,
    )
    kth_best = rerank(_top_k_per_query(bounds, scorer.seeds)).filter(
        col("rank") == top_k
    )
    with_thresholds = weighted_queries.join(
        kth_best.select("query", col("score").alias("floor")), "query", "left"
    )
    with_thresholds = materialize_parquet(
        with_thresholds.fillna(1, ["floor"]), "floored-queries"
    )

    bounds = scan_with_queries(
        index.blocks, with_thresholds, scorer.not_excluded, _SCORE_SCHEMA, block_bytes
    )
    ranked = rerank(bounds).join(keyed_queries.select("query", "query_id"), "query")
    return ranked.select("query_id", "rank", "key.doc_id", "score")
