"""Resolve connectors for a batch's Stops without rereading historical frames.

The only history needed is the latest Start per message id and the latest link per transaction id,
both kept as keyed state. A batch looks up only the keys that its own frames cannot resolve, and
writes only the keys that it changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from plugtrace.operators.ordered import BLOCK_COLUMN, split_skewed_groups
from plugtrace.operators.payloads import filter_by_action
from plugtrace.operators.tracing import (
    assign_stop_connectors,
    link_replies_to_connectors,
)
from plugtrace.protocol import START, STOP
from plugtrace.runtime import BackgroundSubmitter, settle
from plugtrace.schemas import ARRIVAL, MESSAGE, TRANSACTION, column_names, column_types
from plugtrace.streaming.batches import Job
from plugtrace.streaming.state import KeyedState

# Starts are keyed by message id only; links (replies) are keyed by transaction id only.
_KEYS = ("charger_id", "unique_id", "transaction_id")
_LINKS_SCHEMA = (
    "charger_id string, unique_id string, transaction_id bigint, action string, "
    "connector_id bigint, ingest_ts timestamp, event_id bigint"
)


def _nullify_unused_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    (unused_key,) = set(_KEYS).difference(keys)
    return df.withColumn(
        unused_key, lit(None).cast(column_types(_LINKS_SCHEMA)[unused_key])
    )


def resolve_new_stops(
    job: Job,
    batch_id: int,
    new_frames: DataFrame,
    reprocessed_chargers: DataFrame | None,
    submit_background: BackgroundSubmitter,
) -> DataFrame:
    """Assign connectors to the Stops in a batch's session frames, and update the state.

    ``new_frames`` must follow all earlier frames of their charger. For ``reprocessed_chargers``
    they hold the full history instead, so those chargers' state is overwritten without a lookup.
    """
    state = KeyedState(job, _LINKS_SCHEMA, _KEYS, batch_id)
    is_reply = col("action").isNull()

    def union_with_state(
        frames: DataFrame, keys: Sequence[str], needs_lookup: Column
    ) -> DataFrame:
        """Add the state row for each key whose first frame matches ``needs_lookup``."""
        lookup_flags = frames.groupBy(*keys).agg(
            min_by(needs_lookup, struct(*ARRIVAL)).alias("asks")
        )
        if reprocessed_chargers is not None:
            lookup_flags = lookup_flags.join(
                reprocessed_chargers, "charger_id", "left_anti"
            )
        state_df = settle(
            state.look_up(
                _nullify_unused_key(lookup_flags.filter("asks"), keys)
            ).filter(~needs_lookup)
        )
        combined_df = frames.unionByName(state_df, allowMissingColumns=True)
        return split_skewed_groups(combined_df, keys, ARRIVAL)

    starts_and_replies = new_frames.filter(is_reply | (col("action") == START)).select(
        *column_names(_LINKS_SCHEMA)
    )
    links = settle(
        link_replies_to_connectors(
            union_with_state(starts_and_replies, MESSAGE, is_reply)
        ).drop(BLOCK_COLUMN)
    )
    frames = filter_by_action(new_frames, STOP).unionByName(
        links, allowMissingColumns=True
    )
    stops = assign_stop_connectors(
        union_with_state(frames, TRANSACTION, ~is_reply)
    ).drop(BLOCK_COLUMN)

    if reprocessed_chargers is not None:
        # A reply's link may be stale. A null connector clears it unless another reply is linked.
        replies = starts_and_replies.filter(is_reply).join(
            reprocessed_chargers, "charger_id", "left_semi"
        )
        links = links.unionByName(
            replies.drop("connector_id"), allowMissingColumns=True
        )
    state_updates = _nullify_unused_key(
        filter_by_action(starts_and_replies, START), MESSAGE
    ).unionByName(_nullify_unused_key(links, TRANSACTION))
    priority = struct(is_reply & col("connector_id").isNotNull(), *ARRIVAL)
    latest = state_updates.groupBy(*_KEYS).agg(
        max_by(struct("*"), priority).alias("latest")
    )
    submit_background(state.update, latest.select("latest.*"))
    return stops
