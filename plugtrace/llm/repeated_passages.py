"""Corpus-wide deduplication of repeated passages, keeping the first occurrence of each.

1. Split texts into super-k-mers. Each task deduplicates its own locally and packs the rest.
2. Shuffle the packed payloads by bucket once, then sort to find the exact duplicate windows.
3. Join the duplicate window ranges back to their documents and remove the words they cover.

Hot passages do not skew the buckets. Their duplicates are collapsed before the shuffle, and a
bucket that a common phrase would fill with distinct windows is redistributed across all buckets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from plugtrace.llm import super_kmers
from plugtrace.llm.batches import (
    sizes_to_offsets,
    slice_by_bytes,
    get_bytes_and_offsets,
    expand_counts,
    map_batches,
)
from plugtrace.llm.byte_runs import extract_byte_ranges, to_utf8_bytes
from plugtrace.llm.super_kmers import (
    RANGE_COLUMNS,
    WORD_ALPHABET,
    join_ranges,
    split_copies,
    filter_repeat_candidates,
)
from plugtrace.llm.tables import materialize_parquet

_ROUND_BYTES = 24 << 20
_UNPACKED_BYTES = 1 << 20

# Sample one in this many documents up front, only to detect skewed buckets.
_PROBED_ONE_IN = 64
_CROWDING_SLACK_BYTES = 1 << 20

_PARCELS = "bucket int, headers binary, texts binary"
_RANGES = "doc long, twin long, first int, windows int"
_TRIMMED = (
    "struct<text: binary, n_words: long, n_removed: long, "
    "removed: array<struct<start_word: long, end_word: long>>>"
)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``limit`` bytes."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= limit:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffer_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Passage deduplication settings, where ``window`` is the window length in words.

    The other two settings affect only performance. A shorter minimiser reduces the overlap between
    super-k-mers, while a longer one is more often unique, which avoids expanding its windows.
    """

    window: int = 20
    minimiser: int = 4
    bucket_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.minimiser <= self.window <= super_kmers.MAX_WINDOW_WORDS:
            raise ValueError(
                "a minimiser needs at least one word, and must fit in the window"
            )

    @property
    def overlap(self) -> float:
        """Average number of super-k-mers that contain a given word."""
        return 1 + 2 * (self.window - 1) / (self.window - self.minimiser + 2)

    def rounds(
        self, texts: Iterator[pa.RecordBatch], is_skewed: np.ndarray
    ) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
        """Yield distinct super-k-mers and the ranges of their duplicates in bounded batches."""
        kmer_batches = (
            kmers
            for batch in texts
            for kmers in super_kmers.split_super_kmers(
                batch, self.window, self.minimiser, is_skewed
            )
        )
        return map(split_copies, _coalesce_batches(kmer_batches, _ROUND_BYTES))

    def parcels(
        self, texts: Iterator[pa.RecordBatch], is_skewed: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Pack texts into shuffle payloads. Known duplicate ranges are sent without their text."""
        for distinct, duplicates in self.rounds(texts, is_skewed):
            yield super_kmers.pack(distinct)
            duplicates = join_ranges(duplicates)
            resolved = {
                "bucket": (duplicates["twin"].to_numpy() % len(is_skewed)).astype(
                    np.int32
                ),
                "tag": np.zeros(len(duplicates), np.int32),
                "text": pa.repeat(b"", len(duplicates)),
                **{name: duplicates[name] for name in RANGE_COLUMNS},
            }
            yield super_kmers.pack(pa.record_batch(resolved).sort_by("bucket"))

    def repeats_in(
        self, payloads: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ranges of duplicate windows across all shuffle payloads of a bucket."""
        buffer = []
        buffer_bytes = 0
        limit = 2 * self.bucket_bytes
        for kmers in map(super_kmers.unpack, payloads):
            is_resolved = pc.binary_length(kmers["text"]).to_numpy() == 0
            yield kmers.select(RANGE_COLUMNS).filter(is_resolved)
            buffer.append(kmers.filter(~is_resolved))
            buffer_bytes += buffer[-1].nbytes
            if buffer_bytes > limit:
                distinct, duplicates = split_copies(pa.concat_batches(buffer))
                yield duplicates
                buffer = [distinct]
                buffer_bytes = distinct.nbytes
                limit = max(limit, 2 * distinct.nbytes)
        if buffer:
            distinct, duplicates = split_copies(
                filter_repeat_candidates(pa.concat_batches(buffer))
            )
            buffer.clear()
            yield duplicates
            yield from super_kmers.repeated_windows(
                filter_repeat_candidates(distinct), self.window
            )

    def trim(self, texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        """Remove the words covered by the windows in each ``[start, stop)`` range.

        The returned ``text`` is null for texts with nothing to remove.
        """
        (data, text_offsets), words = get_bytes_and_offsets(texts), WORD_ALPHABET.split(
            texts
        )
        rows = expand_counts(pc.list_value_length(starts).fill_null(0).to_numpy())[0]
        span_starts = pc.list_flatten(starts).to_numpy().astype(np.int64)
        span_ends = pc.list_flatten(stops).to_numpy().astype(np.int64) + self.window - 1
        is_new = (np.diff(rows, prepend=-1) != 0) | (
            span_starts > np.roll(span_ends, 1)
        )
        rows = rows[is_new]
        span_starts = span_starts[is_new]
        span_ends = span_ends[np.roll(is_new, -1)]
        span_counts = np.bincount(rows, minlength=len(texts))

        # A removed span includes its trailing whitespace. Removing n spans leaves n + 1 segments.
        word_offsets = np.append(words.starts, len(data))
        first_word = words.bounds[rows]
        end_offsets = np.minimum(
            word_offsets[first_word + span_ends], text_offsets[rows + 1]
        )
        segments = extract_byte_ranges(
            data,
            np.sort(np.concatenate([text_offsets[:-1][span_counts > 0], end_offsets])),
            np.sort(
                np.concatenate(
                    [
                        word_offsets[first_word + span_starts],
                        text_offsets[1:][span_counts > 0],
                    ]
                )
            ),
        )
        list_offsets = pa.array(
            sizes_to_offsets(span_counts + (span_counts > 0)), pa.int32()
        )
        retained = pa.ListArray.from_arrays(
            list_offsets, segments, mask=pa.array(span_counts == 0)
        )
        removed = pa.StructArray.from_arrays(
            [span_starts, span_ends], ["start_word", "end_word"]
        )
        trimmed = {
            "text": pc.binary_join(retained, b""),
            "n_words": words.sizes,
            "n_removed": np.bincount(rows, span_ends - span_starts, len(texts)).astype(
                np.int64
            ),
            "removed": pa.ListArray.from_arrays(
                pa.array(sizes_to_offsets(span_counts), pa.int32()), removed
            ),
        }
        return pa.record_batch(trimmed).to_struct_array()


def _crowded_buckets(texts: DataFrame, config: PassageDedupConfig) -> np.ndarray:
    """Choose the bucket count and flag buckets estimated to exceed twice the average size."""
    total_bytes = (texts.agg(F.sum(length("text"))).first()[0] or 0) * config.overlap
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(num_partitions, math.ceil(total_bytes / config.bucket_bytes))

    def compute_bucket_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for distinct, _ in config.rounds(batches, np.zeros(num_buckets, bool)):
            bucket_ids, bucket_starts = np.unique(
                distinct["bucket"].to_numpy(), return_index=True
            )
            offsets = get_bytes_and_offsets(distinct["text"])[1]
            sizes = np.diff(offsets[bucket_starts], append=offsets[-1])
            yield pa.record_batch({"bucket": bucket_ids, "size": sizes})

    sample_df = texts.filter(pmod("twin", lit(_PROBED_ONE_IN)) == 0)
    bucket_sizes = map_batches(
        sample_df, compute_bucket_sizes, "bucket int, size long"
    ).groupBy("bucket")
    bucket_sizes = bucket_sizes.agg((F.sum("size") * _PROBED_ONE_IN).alias("size"))
    skewed_df = bucket_sizes.filter(
        col("size") > 2 * total_bytes / num_buckets + _CROWDING_SLACK_BYTES
    )
    is_skewed = np.zeros(num_buckets, bool)
    is_skewed[skewed_df.select("bucket").toArrow()["bucket"].to_numpy()] = True
    return is_skewed


def _find_repeated_spans(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return the sorted starts and stops of duplicate window spans for each affected document."""
    is_skewed = _crowded_buckets(texts, config)
    # The mask is one byte per shuffle partition, far less than Spark's own per-partition overhead.
    skew_broadcast = texts.sparkSession.sparkContext.broadcast(is_skewed)
    payloads_df = map_batches(
        texts, lambda batches: config.parcels(batches, skew_broadcast.value), _PARCELS
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            join_ranges, _coalesce_batches(config.repeats_in(batches), _ROUND_BYTES)
        )

    bucketed_df = payloads_df.repartitionById(len(is_skewed), "bucket")
    ranges_df = map_batches(
        bucketed_df, find_duplicates, _RANGES, column="texts", limit=_UNPACKED_BYTES
    )
    # The ranges partition each span, so a boundary that is both a start and a stop is interior.
    starts = collect_list("first")
    stops = collect_list(col("first") + col("windows"))
    spans_df = (
        ranges_df.repartition("doc", "twin")
        .groupBy("doc", "twin")
        .agg(
            sort_array(array_except(starts, stops)).alias("firsts"),
            sort_array(array_except(stops, starts)).alias("stops"),
        )
    )
    return materialize_parquet(spans_df, "repeated-windows")


def remove_repeated_passages(
    documents: DataFrame,
    config: PassageDedupConfig = PassageDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a window that also occurs at an earlier position.

    Words are split on ASCII whitespace and compared byte for byte. Positions are ordered by
    document id, then by offset within the document. Duplicates are detected on the original input.
    All rows and columns are preserved, and the remaining text keeps its spacing. Adds ``n_words``,
    ``n_removed`` and ``removed``, which lists the removed ``[start_word, end_word)`` spans.
    Existing columns with those names are overwritten.

    Texts are searched in full, regardless of length. Null and empty texts have no words and are
    left unchanged, as are texts shorter than a window. Null ids sort last, and different texts with
    the same id are ordered by hash. Rows with the same id and text count as one document and get
    the same result. Empty input produces empty output.
    """
    keyed_df = documents.select(
        coalesce(col(id_column).cast("long"), lit(2**63 - 1)).alias("doc"),
        xxhash64(id_column, text_column).alias("twin"),
        struct("*").alias("row"),
    )
    original = col("row")[text_column]
    spans_df = _find_repeated_spans(
        keyed_df.select("doc", "twin", to_utf8_bytes(original).alias("text")), config
    )

    @arrow_udf(_TRIMMED)
    def trim(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        slices = slice_by_bytes(texts)
        return pa.concat_arrays(
            [config.trim(texts[s], starts[s], stops[s]) for s in slices]
        )

    trimmed = trim(to_utf8_bytes(original), "firsts", "stops")
    text = coalesce(trimmed["text"].cast("string"), original)
    row = col("row").withField(f"`{text_column}`", text)
    for name in ("n_words", "n_removed", "removed"):
        row = row.withField(name, trimmed[name])
    return (
        keyed_df.join(spans_df, ["doc", "twin"], "left")
        .select(row.alias("row"))
        .select("row.*")
    )
