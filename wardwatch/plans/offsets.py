"""Reset out-of-range consumer offsets and record the offset ranges that were lost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, greatest

from wardwatch.deployment import Deployment
from wardwatch.functions.times import current_timestamp_literal
from wardwatch.operators.joins import skew_safe_left_join
from wardwatch.operators.redeliveries import count_offsets_from, build_offset_masks
from wardwatch.schemas import OFFSET_COMMITS, TOPIC_MESSAGES, TableSchema
from wardwatch.session import materialize

# Offsets in [first_lost, start_offset) were never consumed. first_lost is null when the state is 'ahead'.
OFFSET_RESETS = TableSchema(
    "offset_resets",
    "group_name string, partition_id bigint, committed_at timestamp_ntz, start_offset bigint, state string, "
    "committed_offset bigint, first_lost bigint",
    key=("group_name", "partition_id", "committed_at", "start_offset"),
    sparse=True,
)

_GROUP_PARTITION_KEY = ["group_name", "partition_id"]


class ExpiredOffsetError(RuntimeError):
    """Raised when a committed offset is outside the topic's retained range and offset resets are disabled."""


def consumer_positions(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the latest commit's state, the start offset and the backlog for each consumer group and partition."""
    offset_col = col("msg_offset")
    masks = materialize(
        build_offset_masks(
            messages,
            F.min(offset_col).alias("lowest"),
            F.max(offset_col).alias("highest"),
        )
    )
    latest_commits = commits.groupBy(_GROUP_PARTITION_KEY).agg(
        expr("max(struct(committed_at, next_offset AS committed_offset)) AS last")
    )
    state = """CASE WHEN committed_offset IS NULL THEN 'no_commit'
                    WHEN committed_offset < lowest THEN 'expired'
                    WHEN committed_offset - 1 > highest THEN 'ahead'
                    ELSE 'valid' END"""
    positions = materialize(
        masks.groupBy("partition_id")
        .agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
        .withColumn("groups", commits.agg(collect_set("group_name")).scalar())
        .withColumn("group_name", explode("groups"))
        .join(
            latest_commits.select(*_GROUP_PARTITION_KEY, "last.*"),
            _GROUP_PARTITION_KEY,
            "left",
        )
        .withColumn("state", expr(state))
        .withColumn(
            "start_offset", expr("if(state = 'valid', committed_offset, lowest)")
        )
        .drop("groups")
    )
    start_key = ["partition_id", "start_offset"]
    masks_by_start = skew_safe_left_join(
        masks,
        positions.select(start_key).distinct(),
        ["partition_id"],
        spread_by="offset_block",
    )
    pending_counts = masks_by_start.groupBy(start_key).agg(
        count_offsets_from("start_offset").alias("pending_records")
    )
    return positions.join(pending_counts, start_key).selectExpr(
        *_GROUP_PARTITION_KEY,
        "state",
        "committed_offset",
        "start_offset",
        "if(state = 'expired', start_offset - committed_offset, 0) AS expired_offsets",
        "highest - start_offset + 1 - pending_records AS gap_offsets",
        "pending_records",
        "committed_at",
    )


def reset_offsets(deployment: Deployment) -> DataFrame:
    """Record and reset out-of-range offsets if the settings allow it, and return all pre-reset positions."""
    commits = deployment.table(OFFSET_COMMITS).pinned()
    resets = deployment.table(OFFSET_RESETS)
    positions = materialize(consumer_positions(deployment.messages(), commits.read()))
    out_of_range = positions.filter("state IN ('expired', 'ahead')")
    if (first := out_of_range.orderBy(_GROUP_PARTITION_KEY).first()) is None:
        return positions
    if not deployment.settings.reset_expired_offsets:
        raise ExpiredOffsetError(
            f"offset {first.committed_offset} of group {first.group_name!r} in partition {first.partition_id} is "
            f"{first.state}; set reset_expired_offsets to go on from the earliest record"
        )
    # An interrupted run may have already recorded the start of a lost offset range that has since grown.
    commit_key = [*_GROUP_PARTITION_KEY, "committed_at"]
    recorded_resets = (
        resets.read()
        .groupBy(commit_key)
        .agg(F.max("start_offset").alias("recorded_until"))
    )
    first_lost = expr(
        "if(state = 'expired', greatest(committed_offset, recorded_until), NULL)"
    )
    resets.append_new(
        out_of_range.join(recorded_resets, commit_key, "left").withColumn(
            "first_lost", first_lost
        )
    )
    commit_time = greatest(
        current_timestamp_literal(), expr("committed_at + INTERVAL 1 MICROSECOND")
    )
    commits.append(
        out_of_range.withColumns(
            {"next_offset": col("start_offset"), "committed_at": commit_time}
        )
    )
    return positions


def reset_expired_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset out-of-range consumers to the earliest retained offset and return all pre-reset positions."""
    deployment = Deployment.scratch(spark, data_dir, TOPIC_MESSAGES, OFFSET_COMMITS)
    return reset_offsets(deployment.with_settings(reset_expired_offsets=True)).drop(
        "committed_at"
    )
