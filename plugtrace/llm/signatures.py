"""Bit-sliced Bloom signatures that give cheap upper bounds on a document's term frequencies.

A document's signature is a Bloom filter of its terms. A term is inserted once for each frequency
threshold it reaches, so the filter also bounds how often it occurs. Signatures of equal width are
stored transposed: a slice holds one bit position for many documents, so a few bitwise ANDs test a
term against all of them. False positives are possible, but false negatives are not.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from plugtrace.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
)
from plugtrace.llm.words import GOLDEN, mix64

# Minimum term frequency for insertion at each level.
LEVELS = (1, 2, 3, 5, 9)

# These settings give a false positive rate of at most 0.7%.
_BITS_PER_ENTRY = 12
_NUM_PROBES = 4

_MIN_SIGNATURE_WIDTH = 256
_BLOCK_DOCUMENTS = 2048
_BLOCK_BYTES = 1 << 20


def probes(hashes: np.ndarray, level: int) -> np.ndarray:
    """Return the terms' bit positions at a level, one row per probe, before masking to a width."""
    salts = (
        np.arange(level * _NUM_PROBES, (level + 1) * _NUM_PROBES, dtype=np.uint64)
        * GOLDEN
    )
    return mix64(hashes + salts[:, None]).view(np.int64)


def build_signatures(
    num_docs: int, doc_indices: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> pa.Array:
    """Build one signature per document from each distinct term's document index, hash and count.

    The width is a power of two that scales with the entry count, so long documents do not
    saturate the filter.
    """
    terms_by_level = [np.flatnonzero(counts >= min_count) for min_count in LEVELS]
    num_entries = sum(
        np.bincount(doc_indices[terms], minlength=num_docs) for terms in terms_by_level
    )
    widths = 1 << np.ceil(
        np.log2(np.maximum(num_entries * _BITS_PER_ENTRY, _MIN_SIGNATURE_WIDTH))
    ).astype(int)
    offsets = sizes_to_offsets(widths)
    bits = np.zeros(offsets[-1], bool)
    for level, terms in enumerate(terms_by_level):
        term_docs = doc_indices[terms]
        bits[
            offsets[term_docs]
            + (probes(hashes[terms], level) & (widths[term_docs] - 1))
        ] = True
    return to_binary_array(np.packbits(bits), offsets // 8)


def find_candidate_documents(
    slices: np.ndarray, positions: list[np.ndarray]
) -> Iterator[tuple]:
    """Test terms against a block's bit slices, given their ``probes`` at every level.

    For each level, yields the terms that may reach its frequency threshold in some document, and
    a packed bitmap of candidate documents for each of those terms.
    """
    terms = np.arange(positions[0].shape[1])
    candidates = np.full((len(terms), slices.shape[1]), 0xFF, np.uint8)
    for level_probes in positions:
        for probe in level_probes:
            candidates &= slices[probe[terms] & (len(slices) - 1)]
        has_candidates = candidates.any(axis=1)
        terms = terms[has_candidates]
        candidates = candidates[has_candidates]
        yield terms, candidates


class BlockBuilder:
    """Groups rows into size-bounded blocks of equal ``signature`` width.

    A block is a single row with the transposed ``slices`` and a list for each other column.
    """

    def __init__(self) -> None:
        self._waiting: dict[int, list[pa.RecordBatch]] = defaultdict(list)

    def add(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Buffer a batch and yield any completed blocks."""
        sizes = np.diff(get_bytes_and_offsets(batch["signature"])[1])
        for size in np.unique(sizes).tolist():
            buffer = self._waiting[size]
            buffer.append(batch.filter(sizes == size))
            capacity = min(_BLOCK_DOCUMENTS, max(8, _BLOCK_BYTES // size))
            while sum(map(len, buffer)) >= capacity:
                combined = pa.concat_batches(buffer)
                yield _block(combined[:capacity])
                buffer[:] = [combined[capacity:]]

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Yield the remaining partial blocks."""
        for buffer in self._waiting.values():
            if len(remaining := pa.concat_batches(buffer)):
                yield _block(remaining)


def _block(batch: pa.RecordBatch) -> pa.RecordBatch:
    bits = np.unpackbits(
        get_bytes_and_offsets(batch["signature"])[0].reshape(len(batch), -1), axis=1
    )
    other_columns = batch.drop_columns("signature").column_names
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(batch)], batch[name])
        for name in other_columns
    }
    return pa.record_batch(
        {**list_columns, "slices": [np.packbits(bits, axis=0).T.tobytes()]}
    )


def get_bit_slices(block: pa.Scalar, num_docs: int) -> np.ndarray:
    """View a block's ``slices`` as a matrix, with a packed bitmap of its documents in each row."""
    return np.frombuffer(block.as_buffer(), np.uint8).reshape(-1, -(-num_docs // 8))
