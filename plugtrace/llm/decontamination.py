"""Detect benchmark items in training text, including partially edited or paraphrased copies.

1. Use each item's rare n-grams as seeds, and extract the passages around them in one corpus scan.
2. Join each distinct passage to items on the seeds, and run a word-level alignment on each pair.
3. Join the leaks back to all documents that contain the passage.

N-gram frequency is measured in the benchmark, never in the corpus, so duplicating a leak cannot
hide it. Text shared by many items, such as an instruction, is aligned against one representative
item and reported separately.

Only the passages are shuffled. The benchmark can be any size: scan tasks use only a bounded-size
Bloom filter, whose false positives are dropped by the joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftrightunsigned,
    struct,
    when,
)

from plugtrace.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    expand_counts,
    to_list_array,
    map_batches,
    configure_workers,
    text_of,
)
from plugtrace.llm.tables import (
    DOCUMENT_KEY_TYPE,
    FINGERPRINT_TYPE,
    fingerprint,
    to_keyed_rows,
    to_keyed_texts,
    materialize_parquet,
)
from plugtrace.llm.words import hash_ngrams, words_of
from plugtrace.runtime import broadcast_if_small, settle

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

_FILTER_SLOTS_PER_SEED = 128
_MAX_FILTER_BYTES = 1 << 27
_FILTER_PAGE_BYTES = 1 << 16

# A seed's reach (maximum leak span) is rounded up to a power of this base, so that its exponent
# fits in one byte.
_REACH_BASE = 1.1

_ALIGNED = (
    f"digest {FINGERPRINT_TYPE}, item long, item_id long, is_leak boolean, shared_words long, "
    "score double, start long, end long"
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Seed selection settings and alignment score thresholds for leak detection.

    A seed is an n-gram of ``seed_words`` words, and is rare if it occurs in at most ``rare_items``
    items. An item with no rare seed falls back to its least frequent n-gram. ``rare_items=None``
    treats all seeds as rare: an exhaustive search that pairs a passage with every item it shares
    an n-gram with.

    A leak must reach the fraction ``min_score`` of a verbatim copy's score. The score of
    ``enough_words`` verbatim words is always sufficient. A score below that of ``min_words`` words
    qualifies only if the whole item matches.

    A run of at least ``min_words`` words without a rare seed is shared text. The item-specific
    words must add the score they would need as a standalone item. Shared text alone contaminates a
    document only if it reaches the score of ``enough_shared_words`` words, as a reading
    comprehension passage would.
    """

    seed_words: int = 3
    min_score: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    rare_items: int | None = 16
    enough_shared_words: int = 50

    def points_needed(self, item_words: int) -> float:
        """Return the minimum raw alignment score for a leak of an item of this length."""
        required_words = max(
            self.min_words, min(self.enough_words, self.min_score * item_words)
        )
        return MATCH * min(required_words, item_words)

    def longest_leak(self, item_words: int) -> int:
        """Return the maximum leak span in words: the item length plus the allowed insertions."""
        return item_words + int(
            (MATCH * item_words - self.points_needed(item_words)) // -GAP
        )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's raw score and its end offsets in the item and passage."""
    gap_costs = -GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_pos, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(0, np.maximum(diagonal, row[1:] + GAP))
        # The gap penalty is linear, so horizontal gaps reduce to a cumulative maximum.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        end = int(row.argmax())
        if row[end] > best[0]:
            best = int(row[end]), item_pos, end
    return best


def alignment_score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return a cheap upper bound on the raw alignment score by ignoring the item's word order."""
    sorted_words = np.sort(item)
    is_match = (
        sorted_words.take(sorted_words.searchsorted(passage), mode="clip") == passage
    )
    prefix_sums = sizes_to_offsets(np.where(is_match, MATCH, max(MISMATCH, GAP)))
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _broadcast_seed_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of at most 128 MB that hashes each ``seed`` to two slots.

    Each slot stores the maximum ``reach`` of its seeds as an exponent of ``_REACH_BASE``.
    """
    log2_size = (_FILTER_SLOTS_PER_SEED * seeds.count()).bit_length()
    size = min(_MAX_FILTER_BYTES, max(_FILTER_PAGE_BYTES, 1 << log2_size))
    slots = seeds.select(
        explode(array("seed", shiftrightunsigned("seed", 32))).alias("hash"),
        (floor(log(_REACH_BASE, "reach")) + 1).alias("entry"),
    ).withColumn("slot", col("hash").bitwiseAND(size - 1))

    def build_page(rows: pa.Table) -> pa.Table:
        page_numbers, offsets = np.divmod(rows["slot"].to_numpy(), _FILTER_PAGE_BYTES)
        page = np.zeros(_FILTER_PAGE_BYTES, np.uint8)
        page[offsets] = rows["entry"].to_numpy()
        return pa.table({"number": page_numbers[:1], "page": [page.tobytes()]})

    max_entries = slots.groupBy("slot").agg(F.max("entry").alias("entry"))
    paged = max_entries.withColumn("number", floor(col("slot") / _FILTER_PAGE_BYTES))
    pages = paged.groupBy("number").applyInArrow(build_page, "number long, page binary")
    bloom_filter = np.zeros((size // _FILTER_PAGE_BYTES, _FILTER_PAGE_BYTES), np.uint8)
    for page_number, page in pages.collect():
        bloom_filter[page_number] = np.frombuffer(page, np.uint8)
    return seeds.sparkSession.sparkContext.broadcast(bloom_filter.ravel())


def _probe(
    bloom_filter: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of hashes that may be seeds, and the maximum leak span for each."""
    mask = len(bloom_filter) - 1
    first = bloom_filter.take(hashes.view(np.int64) & mask)
    hits = np.flatnonzero(first)
    second = bloom_filter[hashes[hits] >> 32 & mask]
    hits = hits[second > 0]
    second = second[second > 0].astype(np.int64)
    return hits, np.ceil(_REACH_BASE ** np.minimum(first[hits], second)).astype(
        np.int64
    )


def _prepare_benchmark_items(
    items: DataFrame, search: DecontaminationConfig
) -> DataFrame:
    """Deduplicate benchmark texts, hash their words and n-grams, and assign surrogate keys."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch["text"])
            ngrams = hash_ngrams(words, search.seed_words)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "words": to_list_array(words.values.view(np.int64), words.bounds),
                    "seeds": to_list_array(ngrams.values.view(np.int64), ngrams.bounds),
                    "reach": [
                        search.longest_leak(size) for size in words.sizes.tolist()
                    ],
                }
            )

    deduplicated = items.groupBy("text").agg(F.min("item_id").alias("item_id"))
    schema = "item_id long, words array<long>, seeds array<long>, reach long"
    hashed = map_batches(deduplicated, tokenize, schema)
    return materialize_parquet(
        hashed.withColumn("item", monotonically_increasing_id()), "benchmark"
    )


def _choose_seeds(
    items: DataFrame, search: DecontaminationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the items with the positions of their ``shared`` n-grams, and each item's seeds."""
    all_seeds = items.select(
        "item", "reach", explode(array_distinct("seeds")).alias("seed")
    )
    is_common = col("count") > lit(search.rare_items)
    common_seeds = settle(all_seeds.groupBy("seed").count().filter(is_common))
    if common_seeds.isEmpty():
        return items.withColumn("shared", lit(None).cast("array<int>")), all_seeds

    ngrams = items.select(
        "item", "item_id", "reach", posexplode("seeds").alias("place", "seed")
    )
    ngrams = ngrams.join(broadcast_if_small(common_seeds), "seed", "left")
    item_window = Window.partitionBy("item")
    is_rare = col("count").isNull()
    ngrams = ngrams.withColumns(
        {
            "is_seed": is_rare
            | (row_number().over(item_window.orderBy("count", "place")) == 1),
            "run": count_if(is_rare).over(item_window.orderBy("place")),
        }
    )
    run_words = (
        count("count").over(Window.partitionBy("item", "run")) + search.seed_words - 1
    )
    ngrams = settle(
        ngrams.withColumn("is_shared", ~is_rare & (run_words >= search.min_words))
    )

    shared = ngrams.filter("is_shared")
    shared_positions = shared.groupBy("item").agg(collect_list("place").alias("shared"))
    exemplars = shared.groupBy("seed").agg(
        F.min(struct("item_id", "item", "reach")).alias("first")
    )
    seeds = ngrams.filter("is_seed").select(*all_seeds.columns)
    seeds = seeds.union(
        exemplars.select("first.item", "first.reach", "seed")
    ).distinct()
    return settle(items.join(shared_positions, "item", "left")), settle(seeds)


def _extract_candidate_passages(
    texts: DataFrame, seeds: DataFrame, search: DecontaminationConfig
) -> DataFrame:
    """Extract the word span around each seed hit, merging overlapping spans into one passage.

    Passages with the same words have the same ``digest``.
    """
    seed_filter = _broadcast_seed_filter(seeds)

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch["text"])
            ngrams = hash_ngrams(words, search.seed_words)
            hits, max_spans = _probe(seed_filter.value, ngrams.values)
            if not len(hits):
                continue
            rows = np.searchsorted(ngrams.bounds, hits, "right") - 1
            positions = hits - ngrams.bounds[rows] + words.bounds[rows]
            starts = np.maximum(positions - max_spans, words.bounds[rows])
            starts = np.minimum.accumulate(starts[::-1])[::-1]
            ends = np.maximum.accumulate(
                np.minimum(positions + max_spans, words.bounds[rows + 1])
            )
            hit_offsets = np.flatnonzero(np.r_[True, starts[1:] >= ends[:-1], True])
            rows = rows[hit_offsets[:-1]]
            starts = starts[hit_offsets[:-1]]
            sizes = ends[hit_offsets[1:] - 1] - starts
            passage_indices, word_offsets = expand_counts(sizes)
            content = words.values[starts[passage_indices] + word_offsets].view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "first_word": starts - words.bounds[rows],
                    "content": to_binary_array(content, sizes_to_offsets(sizes)),
                    "seeds": to_list_array(
                        ngrams.values[hits].view(np.int64), hit_offsets
                    ),
                }
            )

    schema = (
        f"key {DOCUMENT_KEY_TYPE}, first_word long, content binary, seeds array<long>"
    )
    passages = map_batches(texts, extract_spans, schema).withColumn(
        "digest", fingerprint("content")
    )
    return materialize_parquet(
        passages.withColumn("passage", monotonically_increasing_id()), "passages"
    )


def _evaluate_alignment(
    item: np.ndarray,
    shared_positions: list[int] | None,
    passage: np.ndarray,
    search: DecontaminationConfig,
) -> tuple[bool, int, float, int, int] | None:
    """Return ``(is_leak, shared_words, score, start, end)``, or ``None`` if below the threshold."""
    threshold = search.points_needed(len(item))
    if alignment_score_upper_bound(item, passage) < threshold:
        return None
    raw_score, item_end, end = smith_waterman(item, passage)
    if raw_score < threshold:
        return None
    start = end - smith_waterman(item[:item_end][::-1], passage[:end][::-1])[2]
    is_leak, shared_score = True, 0
    if shared_positions:
        is_specific = np.ones(len(item), bool)
        is_specific[np.add.outer(shared_positions, np.arange(search.seed_words))] = (
            False
        )
        shared_score = smith_waterman(
            np.where(is_specific, ~item, item), passage[start:end]
        )[0]
        specific_threshold = max(1, search.points_needed(int(is_specific.sum())))
        is_leak = (
            raw_score == MATCH * len(item)
            or raw_score - shared_score >= specific_threshold
        )
    return is_leak, shared_score // MATCH, raw_score / (MATCH * len(item)), start, end


def _align(pairs: DataFrame, search: DecontaminationConfig) -> DataFrame:
    """Align passage-item pairs and return those that meet the threshold, with passage offsets."""
    key_columns = "digest", "item", "item_id"
    result_columns = "is_leak", "shared_words", "score", "start", "end"

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = (words.values.to_numpy() for words in batch["words"])
            passages = (
                np.frombuffer(content.as_py(), np.int64) for content in batch["content"]
            )
            shared = batch["shared"].to_pylist()
            results = [
                _evaluate_alignment(*pair, search)
                for pair in zip(items, shared, passages)
            ]
            if rows := [row for row, result in enumerate(results) if result]:
                keys = {name: batch[name].take(rows) for name in key_columns}
                yield pa.record_batch(
                    keys | dict(zip(result_columns, zip(*filter(None, results))))
                )

    configure_workers()
    return pairs.select(*key_columns, "words", "shared", "content").mapInArrow(
        align_batches, _ALIGNED
    )


def _find_leaks(
    texts: DataFrame, benchmark: DataFrame, search: DecontaminationConfig
) -> DataFrame:
    """Return a match summary for each ``key`` whose text contains an item or shared text."""
    raw_items = benchmark.select(
        col("item_id").cast("long"), text_of("text").alias("text")
    )
    items, seeds = _choose_seeds(_prepare_benchmark_items(raw_items, search), search)
    passages = _extract_candidate_passages(texts, seeds, search)

    seed = explode(array_distinct("seeds")).alias("seed")
    hits = passages.select("digest", "passage", seed).join(
        broadcast_if_small(seeds), "seed"
    )
    pairs = hits.groupBy("digest", "item").agg(F.min("passage").alias("passage"))
    pairs = pairs.join(items, "item").join(
        passages.select("passage", "content"), "passage"
    )
    aligned = broadcast_if_small(settle(_align(pairs, search)))
    span = {
        f"{bound}_word": col("first_word") + col(bound) for bound in ("start", "end")
    }
    matches = (
        passages.select("key", "first_word", "digest")
        .join(aligned, "digest")
        .withColumns(span)
    )

    fields = ["item_id", "score", "start_word", "end_word"]
    is_leak = col("is_leak")
    is_contaminated = is_leak | (col("shared_words") >= search.enough_shared_words)
    best = F.min(when(is_contaminated, struct(~is_leak, -col("score"), *fields))).alias(
        "best"
    )
    max_shared = F.max("shared_words").alias("shared_words")
    by_item = matches.groupBy("key", "item").agg(
        best, max_shared, F.max(is_leak).alias("is_leak")
    )
    leaks = by_item.groupBy("key").agg(
        count_if(is_leak).alias("n_items"), F.min("best").alias("best"), max_shared
    )
    return settle(leaks.select("*", *(f"best.{name}" for name in fields)).drop("best"))


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag whether each row is ``contaminated`` by ``benchmark`` (``item_id``, ``text``).

    ``n_items`` counts the leaked items. The best match provides ``item_id``, ``score`` (1 for a
    verbatim copy) and the span from ``start_word`` to ``end_word`` (exclusive); ties are broken by
    smallest item id, then earliest position. Clean rows have score 0 and nulls in the other match
    columns. ``shared_words`` measures how much text common to many items the row contains, and is
    also reported for clean rows.

    Texts are searched in full, regardless of length. Null and empty texts are clean, and items
    shorter than a seed never match. Items are deduplicated by text. Each row is evaluated on its
    own text, even if its id is null or duplicated. With an empty benchmark all rows are clean, and
    an empty corpus returns no rows. Other columns are not read.
    """
    texts = to_keyed_texts(documents, id_column, text_column)
    leaks = _find_leaks(texts, benchmark, search)
    return texts.join(broadcast_if_small(leaks), "key", "left").select(
        "key.doc_id",
        col("score").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        coalesce("score", lit(0.0)).alias("score"),
        "start_word",
        "end_word",
        coalesce("shared_words", lit(0)).alias("shared_words"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags, preserving all input columns."""
    leaks = _find_leaks(
        to_keyed_texts(documents, id_column, text_column), benchmark, search
    )
    rows = to_keyed_rows(documents, id_column, text_column)
    contaminated_keys = broadcast_if_small(leaks.dropna(subset="score").select("key"))
    return rows.join(contaminated_keys, "key", "left_anti").select("row.*")
