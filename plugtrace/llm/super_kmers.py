"""Super-k-mers for finding duplicate word windows without shuffling each window separately.

A window's minimiser is its word n-gram with the smallest hash, so equal windows have equal
minimisers. Adjacent windows usually share a minimiser and form one span of text, a super-k-mer.
The minimiser determines the bucket, so all occurrences of a window are co-located.

Each super-k-mer (or stretch) is a row of an Arrow batch. It covers ``windows`` windows starting at
word ``first``, in the document identified and ordered by ``doc`` and ``twin``. Equal windows belong
to super-k-mers with the same ``tag``. Hashes are used only for partitioning and candidate
filtering; equality is determined by sorting the bytes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from plugtrace.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    slice_by_bytes,
    get_bytes_and_offsets,
    expand_counts,
    iter_batch_ranges,
)
from plugtrace.llm.byte_runs import ByteAlphabet, extract_byte_ranges
from plugtrace.llm.words import RaggedArray, mix64, hash_ngrams

WHITESPACE = b" \t\n\v\f\r"
WORD_ALPHABET = ByteAlphabet(bytes(range(256)).translate(None, WHITESPACE))

POSITION_COLUMNS = ("doc", "twin", "first")
RANGE_COLUMNS = (*POSITION_COLUMNS, "windows")

# Metadata stored alongside each super-k-mer's text in a shuffle payload.
_HEADER_DTYPE = np.dtype(
    [(name, "<i8") for name in ("doc", "twin")]
    + [(name, "<i4") for name in ("first", "windows", "tag", "size")]
)

# Process long texts in blocks of this many windows, so positions fit in the low bits of a hash.
_BLOCK_WINDOWS = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)
MAX_WINDOW_WORDS = 1 << 19

_COMPARISON_BATCH_BYTES = 8 << 20


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    return hash_ngrams(
        RaggedArray(word_hashes, np.array([0, len(word_hashes)])), length
    ).values


def split_super_kmers(
    texts: pa.RecordBatch, window: int, minimiser: int, is_skewed: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split texts into super-k-mers with single-spaced words, and assign each a ``bucket``.

    ``is_skewed`` has one flag per bucket. Windows in a skewed bucket are emitted individually and
    redistributed by their own hash.
    """

    def assign_buckets(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) % len(is_skewed)).astype(np.int32)

    words = WORD_ALPHABET.split(texts["text"])
    hashes = words.hashed().values
    doc_indices = words.owners
    word_bytes, offsets = get_bytes_and_offsets(words.values)
    normalised = np.insert(word_bytes, offsets[1:], ord(" "))
    offsets = offsets + np.arange(len(offsets))

    for base in range(0, len(hashes) - window + 1, _BLOCK_WINDOWS):
        block = slice(base, base + _BLOCK_WINDOWS + window - 1)
        ngram_hashes = _hash_ngrams(hashes[block], minimiser)
        indexed_hashes = ngram_hashes & ~_POSITION_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        minima = _sliding_minimum(indexed_hashes, window - minimiser + 1)
        starts = np.flatnonzero(
            doc_indices[block][: len(minima)] == doc_indices[block][window - 1 :]
        )
        if not len(starts):
            continue
        minima = minima[starts]
        bucket_keys = mix64(minima & ~_POSITION_MASK)
        is_new = np.r_[True, minima[1:] != minima[:-1]]
        if (needs_rehash := is_skewed[assign_buckets(bucket_keys)]).any():
            bucket_keys = np.where(
                needs_rehash, _hash_ngrams(hashes[block], window)[starts], bucket_keys
            )
        kmer_starts = np.flatnonzero(is_new | needs_rehash)
        first_words = base + starts[kmer_starts]
        counts = np.diff(kmer_starts, append=len(starts))
        rows = doc_indices[first_words]
        stops = first_words + counts + window - 1
        yield pa.record_batch(
            {
                "bucket": assign_buckets(bucket_keys[kmer_starts]),
                "tag": bucket_keys[kmer_starts].astype(np.int32),
                "text": extract_byte_ranges(
                    normalised, offsets[first_words], offsets[stops] - 1
                ),
                "doc": texts["doc"].take(rows),
                "twin": texts["twin"].take(rows),
                "first": (first_words - words.bounds[rows]).astype(np.int32),
                "windows": counts.astype(np.int32),
            }
        )


def _equals_previous_row(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    is_equal = np.arange(len(batch)) > 0
    for name in columns:
        is_equal[1:] &= pc.equal(batch[name][1:], batch[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_equal


def _sort_by_all_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.sort_by([(name, "ascending") for name in batch.column_names])


def split_copies(stretches: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Sort super-k-mers and return each text's first occurrence and the ranges of its duplicates.

    Every window of a later occurrence is a duplicate regardless of the rest of the corpus, so any
    task can deduplicate locally. Seeing the same position again does not count as a duplicate.
    """
    sorted_kmers = _sort_by_all_columns(stretches)
    has_same_text = _equals_previous_row(sorted_kmers, "text")
    is_duplicate = has_same_text & ~_equals_previous_row(
        sorted_kmers, *POSITION_COLUMNS
    )
    return sorted_kmers.filter(~has_same_text), sorted_kmers.select(
        RANGE_COLUMNS
    ).filter(is_duplicate)


def join_ranges(ranges: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent window ranges within each document."""
    ranges = _sort_by_all_columns(ranges)
    starts = ranges["first"].to_numpy()
    counts = ranges["windows"].to_numpy()
    is_adjacent = _equals_previous_row(ranges, "doc", "twin") & (
        starts == np.roll(starts + counts, 1)
    )
    group_starts = np.flatnonzero(~is_adjacent)
    totals = np.add.reduceat(counts, group_starts, dtype=np.int32)
    return (
        ranges.select(POSITION_COLUMNS)
        .take(group_starts)
        .append_column("windows", pa.array(totals))
    )


def _find_duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of keys that occur more than once, sorted by key."""
    order = np.argsort(keys)
    is_equal = np.diff(keys[order]) == 0
    return order[(np.r_[False, is_equal] | np.r_[is_equal, False])[: len(order)]]


def filter_repeat_candidates(stretches: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the super-k-mers that share a ``tag`` and so may contain a duplicate window.

    The windows within one super-k-mer have their minimiser at different offsets, so all differ.
    """
    return stretches.take(_find_duplicate_indices(stretches["tag"].to_numpy()))


def repeated_windows(
    stretches: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Expand a bucket's super-k-mers into windows and yield those that also occur earlier."""
    data, offsets = get_bytes_and_offsets(stretches["text"])
    expanded = [np.empty((5, 0), np.int64)]
    for chunk in slice_by_bytes(stretches["text"]):
        words = WORD_ALPHABET.split(stretches["text"][chunk])
        hashes = hash_ngrams(words.hashed(), window)
        rows, window_indices = expand_counts(hashes.sizes)
        first_words = words.bounds[rows] + window_indices
        base = offsets[chunk.start]
        byte_ranges = (
            base + words.starts[first_words],
            base + words.ends[first_words + window - 1],
        )
        expanded.append(
            np.stack(
                [
                    hashes.values.view(np.int64),
                    rows + chunk.start,
                    window_indices,
                    *byte_ranges,
                ]
            )
        )
    expanded = np.hstack(expanded)
    hashes, rows, window_indices, starts, ends = expanded[
        :, _find_duplicate_indices(expanded[0])
    ]
    if not len(hashes):
        return

    group_offsets = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1], True])
    for low, high in iter_batch_ranges(
        sizes_to_offsets(ends - starts)[group_offsets], _COMPARISON_BATCH_BYTES
    ):
        chunk = slice(group_offsets[low], group_offsets[high])
        positions = stretches.select(POSITION_COLUMNS).take(rows[chunk])
        windows = {
            "tag": hashes[chunk],
            "text": extract_byte_ranges(data, starts[chunk], ends[chunk]),
            "doc": positions["doc"],
            "twin": positions["twin"],
            "first": positions["first"].to_numpy()
            + window_indices[chunk].astype(np.int32),
            "windows": np.ones(len(positions), np.int32),
        }
        yield split_copies(pa.record_batch(windows))[1]


def pack(stretches: pa.RecordBatch) -> pa.RecordBatch:
    """Compress super-k-mers into one payload per bucket. Input must be sorted by ``bucket``."""
    data, offsets = get_bytes_and_offsets(stretches["text"])
    headers = np.empty(len(stretches), _HEADER_DTYPE)
    for name in _HEADER_DTYPE.names:
        headers[name] = (
            np.diff(offsets) if name == "size" else stretches[name].to_numpy()
        )
    buckets, bucket_starts = np.unique(
        stretches["bucket"].to_numpy(), return_index=True
    )
    ranges = list(pairwise([*bucket_starts, len(headers)]))
    compress = zstandard.ZstdCompressor().compress
    return pa.record_batch(
        {
            "bucket": buckets,
            "headers": pa.array(
                [compress(headers[a:b].tobytes()) for a, b in ranges], pa.binary()
            ),
            "texts": pa.array(
                [compress(data[offsets[a] : offsets[b]]) for a, b in ranges],
                pa.binary(),
            ),
        }
    )


def unpack(parcels: pa.RecordBatch) -> pa.RecordBatch:
    """Decompress shuffle payloads back into super-k-mers."""
    decompress = zstandard.ZstdDecompressor().decompress
    headers, texts = (
        b"".join(map(decompress, parcels[name].to_pylist()))
        for name in ("headers", "texts")
    )
    headers = np.frombuffer(headers, _HEADER_DTYPE)
    texts = to_binary_array(
        np.frombuffer(texts, np.uint8), sizes_to_offsets(headers["size"])
    )
    return pa.record_batch(
        {"tag": headers["tag"], "text": texts, **{n: headers[n] for n in RANGE_COLUMNS}}
    )
