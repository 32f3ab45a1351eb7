"""Pack documents into training windows that each hold the same mixture of sources.

Each source is a token queue scheduled by deficit round-robin. In each round, a queue's deficit
grows by its quantum (its share of one window). The queue emits as many whole tokens as the deficit
covers and carries the remainder into the next round. The concatenated output fills the windows.

After ``r`` rounds, a queue has emitted ``floor(r * quantum)`` tokens, capped at its size. Each task
can therefore compute every queue's deficit for any round and place its documents exactly where a
sequential pass would, without depending on other partitions. Sources without an explicit share,
of which there may be millions, are scheduled the same way within a single shared queue.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    lit,
    make_valid_utf8,
    rpad,
    struct,
    to_json,
    when,
    xxhash64,
)

from plugtrace.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    expand_counts,
    map_batches,
    text_of,
)
from plugtrace.llm.shared_turns import TREE_PATH_TYPE, Paths, build_tree_paths
from plugtrace.llm.tables import with_shuffled_prefix_sum, materialize_parquet
from plugtrace.llm.tokens import ENCODING_BATCH_BYTES, Vocabulary
from plugtrace.runtime import broadcast_if_small, settle

PIECE_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)

# Fixed-point scale: quanta and deficits are stored as integer credits.
CREDITS_PER_TOKEN = 1 << 16


@dataclass(frozen=True)
class Mixture:
    """Token count and quantum (credits per round) for each queue."""

    tokens: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(
        cls, token_counts: list[int], shares: list[float | None], window_size: int
    ) -> "Mixture":
        """Allocate a window by ``shares``; queues without one split the rest by token count."""
        unallocated_tokens = sum(
            size for size, share in zip(token_counts, shares) if share is None
        )
        remaining_share = 1 - sum(share for share in shares if share is not None)
        if unallocated_tokens and remaining_share < 1e-9:
            raise ValueError(
                "the shares leave nothing for the sources that they do not name"
            )
        weights = np.array(
            [
                share or remaining_share * n / max(unallocated_tokens, 1)
                for n, share in zip(token_counts, shares)
            ]
        )
        boundaries = np.rint(
            np.cumsum(weights) / (weights.sum() or 1) * window_size * CREDITS_PER_TOKEN
        )
        return cls(
            np.array(token_counts),
            np.maximum(1, np.diff(boundaries.astype(np.int64), prepend=0)),
        )

    def round_of(self, queue: np.ndarray | int, position: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which a queue emits its token at ``position``."""
        return ((position + 1) * CREDITS_PER_TOKEN - 1) // self.quanta[queue]

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after the given number of rounds."""
        rounds = np.minimum(rounds, self.round_of(queue, self.tokens[queue]) + 1)
        return np.minimum(
            self.tokens[queue], rounds * self.quanta[queue] // CREDITS_PER_TOKEN
        )

    def place(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map token positions within their queues to positions in the interleaved stream."""
        rounds = self.round_of(queues, positions)
        stream_positions = positions.copy()
        for other in range(len(self.tokens)):
            stream_positions += np.where(
                queues == other, 0, self.sent(other, rounds + (other < queues))
            )
        return stream_positions


def _split_into_pieces(
    batch: pa.RecordBatch, mixture: Mixture, window_size: int, id_type: np.dtype
) -> pa.RecordBatch:
    """Split documents at window boundaries and wherever another queue's tokens are interleaved."""
    queues, doc_starts, sizes = (
        batch[name].to_numpy() for name in ("queue", "before", "doc_tokens")
    )
    ids = get_bytes_and_offsets(batch["ids"])[0].view(id_type).astype("<u4")

    paths = Paths.of(batch["path"])
    all_rows = np.arange(len(batch))
    first_rounds = mixture.round_of(queues, paths.lift(all_rows, doc_starts))
    last_rounds = mixture.round_of(queues, paths.lift(all_rows, doc_starts + sizes - 1))
    # Small sources skip most rounds, so expand their documents by token instead of by round.
    rows, steps = expand_counts(np.minimum(sizes, last_rounds - first_rounds + 1))
    rounds = first_rounds[rows] + steps
    by_token = (sizes <= last_rounds - first_rounds)[rows]
    token_queue_positions = paths.lift(
        rows[by_token], (doc_starts[rows] + steps)[by_token]
    )
    rounds[by_token] = mixture.round_of(queues[rows][by_token], token_queue_positions)

    round_starts, round_ends = (
        mixture.sent(queues[rows], rounds + delta) for delta in (0, 1)
    )
    (others_before, source_before), (others_after, _) = paths.divide(
        rows, round_starts
    ), paths.divide(rows, round_ends)
    source_positions = np.maximum(doc_starts[rows], source_before)
    queue_positions = (
        round_starts + others_after - others_before + source_positions - source_before
    )
    # When several rounds start at the same token, only the last one emits it.
    emits_tokens = (
        np.diff(
            sizes_to_offsets(sizes)[rows] + source_positions - doc_starts[rows],
            append=len(ids),
        )
        > 0
    )
    rows, starts = (
        rows[emits_tokens],
        (source_positions - doc_starts[rows])[emits_tokens],
    )
    stream_starts = mixture.place(queues[rows], queue_positions[emits_tokens])
    is_run_start = (np.diff(rows, prepend=-1) != 0) | (
        np.diff(stream_starts - starts, prepend=0) != 0
    )
    rows, stream_starts, starts = (
        rows[is_run_start],
        stream_starts[is_run_start],
        starts[is_run_start],
    )
    stream_ends = stream_starts + np.diff(
        sizes_to_offsets(sizes)[rows] + starts, append=len(ids)
    )

    runs, steps = expand_counts(
        (stream_ends - 1) // window_size - stream_starts // window_size + 1
    )
    sequence_ids = stream_starts[runs] // window_size + steps
    piece_starts = np.maximum(stream_starts[runs], sequence_ids * window_size)
    lengths = (
        np.minimum(stream_ends[runs], (sequence_ids + 1) * window_size) - piece_starts
    )
    return pa.record_batch(
        {
            **{
                name: batch[name].take(rows[runs])
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": starts[runs] + piece_starts - stream_starts[runs],
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": piece_starts % window_size,
            "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
        }
    )


def _encode_texts(texts: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = vocabulary.encode(batch["text"], end_id)
            with_counts = batch.drop_columns("text").append_column(
                "doc_tokens", pa.array(ids.sizes)
            )
            yield with_counts.append_column("ids", to_binary_array(*ids))

    schema = "doc_id long, source string, ticket long, doc_tokens long, ids binary"
    return materialize_parquet(
        map_batches(texts, encode_batches, schema, limit=ENCODING_BATCH_BYTES),
        "token-ids",
    )


def pack_mixture(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window_size: int = 4096,
    shares: Mapping[str, float] | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill windows.

    Each token belongs to exactly one piece, and every window except the last is full. A piece holds
    ``length`` tokens as little-endian uint32 ``ids``. It begins at ``start`` in its document and at
    ``offset`` in window ``sequence_id``. ``seed`` randomizes document order within each queue.

    ``shares`` maps sources to their fraction of each window; unlisted sources split the remainder
    by token count. When a queue is exhausted, its share is redistributed proportionally. Without
    shares, all sources are exhausted together. Any number of sources is supported, and null counts
    as a source.

    Null or empty text is encoded as just ``end_id``, and long text spans as many windows as needed.
    Duplicate rows and null ids are preserved, and empty input produces no pieces. Other columns
    are not read.
    """
    shares = dict(shares or {})
    if (
        window_size < 1
        or min(shares.values(), default=1) <= 0
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "window and shares must be positive, and shares add up to at most 1"
        )
    texts = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        make_valid_utf8(col(source_column).cast("string")).alias("source"),
        xxhash64(lit(seed), id_column, text_column).alias("ticket"),
        text_of(text_column).alias("text"),
    )
    encoded = _encode_texts(texts, vocabulary, end_id)

    source = col("source")
    source_key = to_json(array("source")).alias("lane")
    source_totals = settle(
        encoded.groupBy(source).agg(F.sum("doc_tokens").alias("tokens"))
    )
    queue_sizes = dict(
        sorted(source_totals.filter(source.isin(list(shares))).collect())
    )
    source_index = array_position(lit(list(queue_sizes)).cast("array<string>"), source)
    queue = when(source_index > 0, source_index - 1).otherwise(len(queue_sizes))
    pooled_sources = source_totals.filter(queue == len(queue_sizes)).select(
        source_key, "tokens"
    )
    num_pooled_sources, pooled_tokens = pooled_sources.agg(
        count("*"), F.sum("tokens")
    ).first()
    mixture = Mixture.of(
        [*queue_sizes.values(), pooled_tokens or 0],
        [*map(shares.get, queue_sizes), None],
        window_size,
    )

    with_queues = encoded.select("*", source_key, queue.alias("queue"))
    with_offsets = with_shuffled_prefix_sum(
        with_queues, "lane", ["ticket", "source"], col("doc_tokens")
    )
    if num_pooled_sources > 1:
        paths = broadcast_if_small(
            settle(build_tree_paths(pooled_sources, num_pooled_sources))
        )
        with_offsets = with_offsets.join(paths, "lane", "left")
    else:
        with_offsets = with_offsets.withColumn("path", lit(None).cast(TREE_PATH_TYPE))
    id_type = vocabulary.id_type(end_id)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(batch, mixture, window_size, id_type)
            for batch in batches
        )

    return map_batches(
        with_offsets,
        split_batches,
        PIECE_SCHEMA,
        column="ids",
        limit=ENCODING_BATCH_BYTES,
    )


def assemble_windows(
    pieces: DataFrame, pad_id: int, window_size: int = 4096
) -> DataFrame:
    """Concatenate pieces into one row per window, with padded ``ids`` and piece ``lengths``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    windows = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(ids, 4 * window_size, lit(pad_id.to_bytes(4, "little")))
    return windows.withColumns({"ids": padded, "lengths": col("pieces.length")}).drop(
        "pieces"
    )
