"""Reconstruct the final messages of conversations from an event log, using only DataFrame operations.

Each event has a ``conv_id``, a ``message_id``, a sequence number ``seq``, a ``kind``, a ``role`` and a ``text``:

- ``message`` starts a message with its full or initial text;
- ``delta`` appends streamed text;
- ``edit`` and ``regenerate`` replace the accumulated text with their own;
- ``delete`` removes the message, unless a later event recreates it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarelens.llm.corpus import or_empty
from rarelens.llm.offsets import exclusive_prefix_sum

# Events with the same sequence number are applied in this order.
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")


def replay_events(events_df: DataFrame) -> DataFrame:
    """Return one row per non-deleted message: ``conv_id``, ``message_id``, ``position``, ``role`` and ``text``.

    A message keeps the position of its first event and its first non-null role. Events may arrive in any order and
    are deduplicated on all six columns. A null ``seq`` sorts last, with ties broken by kind, role and text. Null text
    is treated as empty, null ids are grouped like any other id, and unknown event kinds and extra columns are
    ignored. Deltas with no initial event still form a message, and empty input produces empty output.

    Events are partitioned by conversation and message, so even a conversation that dominates the log spans many tasks.
    """
    valid_df = events_df.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        "conv_id", "message_id", "seq", "kind", "role", or_empty().alias("text")
    )
    kind_order = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
    latest_first_window = Window.partitionBy("conv_id", "message_id").orderBy(
        F.desc_nulls_first("seq"), kind_order.desc(), F.desc("role"), F.desc("text")
    )
    event = F.struct("seq", "kind", "role", "text")
    is_reset = F.col("kind") != "delta"
    is_duplicate = event.eqNullSafe(F.lag(event).over(latest_first_window))
    should_apply = (
        exclusive_prefix_sum(is_reset.cast("int"), latest_first_window) == 0
    ) & ~is_duplicate
    ranked_df = valid_df.withColumns(
        {"age": F.row_number().over(latest_first_window), "applies": should_apply}
    )

    fragments = F.sort_array(
        F.collect_list(F.when(F.col("applies"), F.struct("age", "text"))), asc=False
    )
    messages_df = ranked_df.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("position"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("age"))).alias("role"),
        F.array_join(fragments["text"], "").alias("text"),
        F.bool_or(F.col("applies") & (F.col("kind") == "delete")).alias("deleted"),
    )
    return messages_df.filter(~F.col("deleted")).drop("deleted")


def events_from_turns(turns_df: DataFrame) -> DataFrame:
    """Convert each completed turn (``conv_id``, ``turn``, ``role``, ``text``) to a ``message`` event.

    Every row becomes its own message, including duplicates. Null turns sort last, with ties broken by role and text.
    The output is partitioned by conversation, so replay and rendering need no further shuffle.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), or_empty("role"), or_empty()
    )
    numbered_df = turns_df.select(
        "conv_id", F.row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered_df.withColumns(
        {"seq": F.col("message_id").cast("long"), "kind": F.lit("message")}
    )
