"""Earliest-deadline-first (EDF) scheduling of unit-length jobs, parallelized over ranges of time slots.

The queue length at any time depends only on release times. At the start of a range, only jobs with later deadlines can
still be queued, and such jobs run only when no higher-priority job is waiting. The minimum queue length since their
release therefore determines which of them remain, so no range depends on the previous range's schedule.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    ifnull,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from wardwatch.session import materialize

# Controls the partition size only; it does not affect the resulting schedule.
RANGE_SLOTS = 900

_JOB = ["lane", "block", "release", "deadline"]
# Sorts a slot event after all jobs released at the same time.
_LAST_TURN = 2**31 - 1
_SO_FAR = (Window.unboundedPreceding, 0)
_BEFORE = (Window.unboundedPreceding, -1)


def schedule_earliest_deadline_first(jobs: DataFrame, n_lanes: int) -> DataFrame:
    """Return each job's ``lane``, ``block``, ``release``, ``deadline`` and assigned ``slot``.

    Ties go to the lowest lane. Job windows must be proportionate-fair (Pfair) windows of ``n_lanes`` lanes whose
    weights sum to at most 1. This guarantees that every job meets its deadline and that at most one window per lane
    spans any slot boundary.
    """
    range_width = max(RANGE_SLOTS, n_lanes)
    events = _build_queue_events(_assign_candidate_ranges(jobs, range_width))
    assigned_events = _assign_slots(events, (range_width + 2 * n_lanes).bit_length())
    slot = F.max(when(isnull("lane"), col("time"))).over(
        Window.partitionBy("start", "rank")
    )
    in_range = f"lane IS NOT NULL AND slot >= start AND slot < start + {range_width}"
    return (
        assigned_events.withColumn("slot", slot).filter(in_range).select(*_JOB, "slot")
    )


def _arrival_window() -> WindowSpec:
    return Window.partitionBy("start").orderBy("release", "lane", "block")


def _assign_candidate_ranges(jobs: DataFrame, range_width: int) -> DataFrame:
    """Expand each job to one row per range it may run in, identified by the range's ``start``.

    For a job released before the range, ``room`` is the minimum queue length between its arrival and ``start``.
    """
    arrivals = materialize(
        jobs.withColumn("start", expr(f"release - release % {range_width}"))
        .withColumn("lead", row_number().over(_arrival_window()) - 1 - col("release"))
        .withColumn(
            "last_start", expr(f"deadline - 1 - (deadline - 1) % {range_width}")
        )
    )
    ranges = materialize(_summarise_ranges(arrivals, range_width))
    queue_length = col("lead") - least(
        "idle_lead", F.min("lead").over(_arrival_window().rowsBetween(*_SO_FAR))
    )
    reverse_arrival_window = Window.partitionBy("start").orderBy(
        desc("release"), desc("lane"), desc("block")
    )
    prior_ranges_window = (
        Window.partitionBy("lane", "block").orderBy("number").rowsBetween(*_BEFORE)
    )
    min_queue_length = F.min(
        expr("if(release >= start, shortest_after, shortest)")
    ).over(prior_ranges_window)
    return (
        arrivals.join(
            ranges.selectExpr("start", "number AS first", "idle_lead"), "start"
        )
        .withColumn("waiting", queue_length)
        .withColumn(
            "shortest_after",
            F.min("waiting").over(reverse_arrival_window.rowsBetween(*_BEFORE)),
        )
        .join(ranges.selectExpr("start AS last_start", "number AS last"), "last_start")
        .select(
            *_JOB, "shortest_after", explode(sequence("first", "last")).alias("number")
        )
        .join(ranges, "number")
        .select(*_JOB, "start", least("carried", min_queue_length).alias("room"))
    )


def _summarise_ranges(arrivals: DataFrame, range_width: int) -> DataFrame:
    """Compute queue statistics for each active range, indexed by ``number``.

    ``carried`` is the backlog at the start of the range and ``shortest`` is the minimum queue length seen by an
    arrival. An arrival with ``lead <= idle_lead`` occurs after the backlog has drained. The queue length never exceeds
    the range width, so only a range with arrivals and the one after it can be busy.
    """
    active_ranges_sql = f"stack(3, start, 1, lead, start + {range_width}, 0, NULL, last_start, 0, NULL) AS (start, size, lead)"
    prior_ranges_window = Window.orderBy("start").rowsBetween(*_BEFORE)
    min_prior_lead = least(
        lit(0), F.min(expr("earlier + lead")).over(prior_ranges_window)
    )
    return (
        arrivals.selectExpr(active_ranges_sql)
        .groupBy("start")
        .agg(F.sum("size").alias("size"), F.min("lead").alias("lead"))
        .withColumns(
            {
                "number": count("*").over(prior_ranges_window),
                "earlier": ifnull(F.sum("size").over(prior_ranges_window), lit(0)),
            }
        )
        .withColumn("idle_lead", min_prior_lead - col("earlier"))
        .selectExpr(
            "start",
            "number",
            "idle_lead",
            "greatest(-start - idle_lead, 0) AS carried",
            "lead - least(lead, idle_lead) AS shortest",
        )
    )


def _build_queue_events(candidates: DataFrame) -> DataFrame:
    """Build the job and slot events of each range, with ``time`` and ``turn`` as the sort key.

    Job events carry a priority ``rank``; slot events have a null ``lane``. When jobs released before the range exceed
    their ``room``, a slot event before the range's start dequeues one of them.
    """
    running_window = _arrival_window().rowsBetween(*_SO_FAR)
    priority_window = Window.partitionBy("start").orderBy("deadline", "lane")
    n_dequeued = greatest(
        lit(0), F.max("excess").over(_arrival_window().rowsBetween(*_BEFORE))
    )
    busy_slot = col("place") + F.max(expr("greatest(release, start) - place")).over(
        running_window
    )
    slot_event_sql = f"NULL, ifnull(busy_slot, release), if(busy_slot IS NULL, 2 * turn + 1, {_LAST_TURN}), 0"
    events_sql = f"stack(2, lane, release, 2 * turn, rank, {slot_event_sql})"
    return (
        candidates.withColumn("rank", row_number().over(priority_window) - 1)
        .withColumn("turn", row_number().over(_arrival_window()))
        .withColumn("excess", expr("if(release < start, turn - room, 0)"))
        .withColumn("gone", n_dequeued)
        .withColumn("place", expr("if(excess > gone, NULL, turn - gone)"))
        .withColumn("busy_slot", busy_slot)
        .selectExpr(
            "start",
            "block",
            "release",
            "deadline",
            f"{events_sql} AS (lane, time, turn, rank)",
        )
    )


def _assign_slots(events: DataFrame, rank_bits: int) -> DataFrame:
    """Assign each slot the ``rank`` of the job it runs, one bit at a time.

    Each pass splits a group of jobs in two. The higher-priority half takes every slot at which one of its jobs is
    queued, and the remaining slots go to the lower-priority half.
    """
    for bit in reversed(range(rank_bits)):
        window_prefix = "PARTITION BY start, peers ORDER BY time, turn ROWS BETWEEN UNBOUNDED PRECEDING AND"
        balance_sql = f"sum(if(lane IS NULL, -1, 1 - getbit(rank, {bit}))) OVER ({window_prefix} CURRENT ROW)"
        is_free_slot = (
            f"balance < least(0, min(balance) OVER ({window_prefix} 1 PRECEDING))"
        )
        events = (
            events.selectExpr("*", f"shiftright(rank, {bit + 1}) AS peers")
            .selectExpr("*", f"{balance_sql} AS balance")
            .selectExpr(
                *_JOB,
                "start",
                "time",
                "turn",
                f"rank + if({is_free_slot}, {2**bit}, 0) AS rank",
            )
        )
    return events
