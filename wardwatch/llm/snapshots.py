"""Deduplicate chat logs and render each conversation once for training.

Chat services often log the full history on every request, so a log contains many snapshots of each conversation,
truncated at different turns. Training on all of them would overrepresent the opening turns. A rolling hash over the
turns identifies every prefix, and a conversation is dropped if its full hash matches a proper prefix of another.

Like a document, each conversation becomes one output row, and all its turns are processed in one task. Any number of
conversations may share a prefix.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    bit_xor,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    inline,
    lead,
    length,
    lit,
    md5,
    row_number,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from wardwatch.operators.joins import broadcast_if_small
from wardwatch.session import materialize

# Use two 64-bit hashes to avoid collisions across billions of prefixes.
_PREFIX_HASH_COLUMNS = ["prefix_high", "prefix_low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role`` + role + ``after_role`` + text + ``after_text``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for each conversation that is not a proper prefix of another.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by their roles and texts; turn numbers
    only determine the order. Among identical conversations, the lowest id is kept. Rows with a null ``conv_id`` are
    dropped, duplicate rows count once, and a null role or text is treated as empty. Null turn numbers sort last, and
    ties are broken by content hash.
    """
    hashed = _deduplicate_by_conversation(
        _clean_turns(turns).withColumn("digest", _turn_digest()), "turn", "digest"
    )
    numbered = hashed.withColumn("length", row_number().over(_turn_order_window()))
    cumulative_window = _turn_order_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolling_hashes = [
        bit_xor(xxhash64(lit(name), "length", "digest"))
        .over(cumulative_window)
        .alias(name)
        for name in _PREFIX_HASH_COLUMNS
    ]
    is_last_turn = lead("digest").over(_turn_order_window()).isNull()
    prefixes = materialize(
        numbered.select("conv_id", *rolling_hashes, is_last_turn.alias("is_whole"))
    )

    grouped_by_hash = prefixes.filter("is_whole").groupBy(*_PREFIX_HASH_COLUMNS)
    distinct_conversations = grouped_by_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefixes.filter("NOT is_whole").select(*_PREFIX_HASH_COLUMNS).distinct()
    )
    return distinct_conversations.join(
        proper_prefixes, _PREFIX_HASH_COLUMNS, "left_anti"
    ).select("conv_id", "n_copies")


def render_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each conversation selected by ``find_maximal_conversations`` using ``template``.

    Returns ``conv_id``, ``n_copies``, ``n_turns``, ``text`` and ``trained_spans``. Each span gives the ``start`` and
    exclusive ``stop``, in code points, of a message from the trained role, including its end-of-turn marker. An empty
    log returns no rows.
    """
    maximal_turns = _clean_turns(turns).join(
        broadcast_if_small(materialize(find_maximal_conversations(turns))), "conv_id"
    )
    distinct_turns = _deduplicate_by_conversation(
        maximal_turns, "n_copies", "turn", "role", "text"
    ).withColumn("digest", _turn_digest())
    message_body = concat("text", lit(template.after_text))
    rendered = concat(
        lit(template.before_role), "role", lit(template.after_role), message_body
    )
    with_offsets = distinct_turns.withColumn(
        "stop", F.sum(length(rendered)).over(_turn_order_window())
    )
    span = struct((col("stop") - length(message_body)).alias("start"), "stop")
    sorted_turns = sort_array(collect_list(struct("stop", rendered.alias("rendered"))))
    return with_offsets.groupBy("conv_id", "n_copies").agg(
        count("*").alias("n_turns"),
        array_join(sorted_turns["rendered"], "").alias("text"),
        sort_array(
            collect_list(when(col("role") == template.trained_role, span))
        ).alias("trained_spans"),
    )


def _turn_order_window() -> Window:
    return Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), "digest")


def _clean_turns(turns: DataFrame) -> DataFrame:
    return (
        turns.select("conv_id", "turn", "role", "text")
        .filter("conv_id IS NOT NULL")
        .fillna("", ["role", "text"])
    )


def _turn_digest() -> Column:
    return unhex(md5(concat_ws(":", length("role"), "role", "text")))


def _deduplicate_by_conversation(turns: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns`` per conversation, partitioned by ``conv_id``.

    Duplicates are combined map-side, and later per-conversation windows and aggregations need no further shuffle.
    """
    grouped = turns.groupBy("conv_id").agg(collect_set(struct(*columns)).alias("turns"))
    return grouped.select("conv_id", inline("turns"))
