"""Shared operators compared with brute-force results, including code paths used only for large inputs."""

import math
import random
from datetime import datetime
from itertools import accumulate, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import at, create_df, get_physical_plan, collect_sorted_rows
from wardwatch.operators import joins
from wardwatch.operators.components import STEPS_PER_PERIOD, find_connected_components
from wardwatch.operators.intervals import (
    merge_spans,
    aggregate_bucket_spans,
    asof_join_forward,
)
from wardwatch.operators.numbering import with_rank, with_rank_within
from wardwatch.operators.proximity import (
    EARTH_RADIUS_KM,
    fuzzy_join,
    find_nearby_locations,
)
from wardwatch.operators.redeliveries import build_offset_masks, exclude_seen_offsets
from wardwatch.operators.sequences import find_gaps, with_preceding_max


@pytest.fixture
def draw():
    return random.Random(11)


def test_skew_safe_join_distributes_hot_key_when_dimension_is_too_large_to_broadcast(
    spark, as_if_large
):
    keys = ["hot"] * 2000 + [None] * 1000 + [f"key {number}" for number in range(3000)]
    lookup = {"hot": -1, "absent": -2} | {
        f"key {number}": number for number in range(0, 3000, 2)
    }
    facts = create_df(spark, "id bigint, key string", enumerate(keys))
    joined = joins.skew_safe_left_join(
        facts,
        create_df(spark, "key string, value int", lookup.items()),
        ["key"],
        spread_by="id",
    )

    assert "Broadcast" not in get_physical_plan(joined)
    assert collect_sorted_rows(joined.select("id", "value")) == [
        (id_, lookup.get(key)) for id_, key in enumerate(keys)
    ]
    key_partitions = collect_sorted_rows(joined.select("key", spark_partition_id()))
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    )


@pytest.mark.parametrize("limit", [-1, joins.MAX_BROADCAST_BYTES])
def test_without_known_is_anti_join_at_any_broadcast_threshold(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    ddl = "moment timestamp_ntz, name string"
    keys = [
        (at(microseconds=step), name)
        for step in range(20)
        for name in ("", "a", "\N{HOSPITAL}")
    ]
    unmatched_df = joins.without_known(
        create_df(spark, ddl, keys[9:30]),
        create_df(spark, ddl, keys[1::2]),
        ["moment", "name"],
    )
    assert collect_sorted_rows(unmatched_df) == keys[10:30:2]


def test_ranks_are_contiguous_across_partitions(spark, draw, as_if_large):
    rows = [(draw.choice("aaab"), value) for value in draw.sample(range(10_000), 800)]
    df = create_df(spark, "name string, value int", rows)

    ranked = with_rank(df, ["name", "value"], "rank", start=5)
    assert len(set(collect_sorted_rows(ranked.select(spark_partition_id())))) > 1
    assert collect_sorted_rows(ranked) == [
        (*row, rank) for rank, row in enumerate(sorted(rows), 5)
    ]
    groups = [sorted(row for row in rows if row[0] == name) for name in "ab"]
    expected = [(*row, rank) for group in groups for rank, row in enumerate(group)]
    assert (
        collect_sorted_rows(with_rank_within(df, "name", ["value"], "rank", start=0))
        == expected
    )


def test_gaps_and_running_max_span_block_boundaries(spark, draw, as_if_large):
    steps = draw.choices([1, 1, 1, 2, 2**16, 2**40, 2**50], k=300)
    numbers = sorted(
        {
            -(2**62),
            -1,
            0,
            2**16 - 1,
            2**16,
            2**40 - 1,
            2**40,
            2**63 - 1,
            *accumulate(steps),
        }
    )
    rows = [(number, draw.randrange(index + 5)) for index, number in enumerate(numbers)]
    df = create_df(spark, "number bigint, value int", rows)

    gaps = [
        (a + 1, b - 1, b - a - 1, before, after)
        for (a, before), (b, after) in pairwise(rows)
        if b - a > 1
    ]
    assert collect_sorted_rows(find_gaps(df, "number", "value")) == gaps
    maxima = [None, *accumulate((value for _, value in rows), max)]
    assert collect_sorted_rows(with_preceding_max(df, "number", "value", [])) == [
        (*row, preceding_max) for row, preceding_max in zip(rows, maxima)
    ]


def test_offset_masks_exclude_exactly_the_seen_offsets(spark):
    ddl = "partition_id bigint, msg_offset bigint"
    records = list(
        product((0, 5, 64, 2**33), [-1, *range(0, 130), 2**40 + 63, 2**63 - 1])
    )
    masks = build_offset_masks(create_df(spark, ddl, records[::3] * 2))
    assert collect_sorted_rows(
        exclude_seen_offsets(create_df(spark, ddl, records), masks)
    ) == sorted(set(records) - set(records[::3]))


@pytest.mark.parametrize(
    ("mark_count", "strays"),
    [(0, []), (1, []), (60, []), (60, [datetime.min, datetime.max])],
)
def test_forward_asof_join_matches_first_timestamp_at_or_after_each_row(
    spark, draw, mark_count, strays
):
    right_times = [
        at(seconds=30 * step) for step in draw.sample(range(2000), mark_count)
    ] + strays
    left_times = [
        *right_times,
        at(days=-900),
        at(days=900),
        *(at(seconds=draw.uniform(-900, 61_000)) for _ in range(300)),
    ]
    left_df = create_df(
        spark, "id bigint, moment timestamp_ntz", enumerate([*left_times, None])
    )
    joined = asof_join_forward(
        left_df,
        "moment",
        create_df(spark, "mark timestamp_ntz", zip(right_times)),
        spread_by="id",
    )
    expected = [
        min((right for right in right_times if right >= left), default=None)
        for left in left_times
    ]
    assert collect_sorted_rows(joined.select("id", "mark")) == list(enumerate(expected))


def test_gap_equal_to_threshold_does_not_split_span(spark):
    times = [
        at(seconds=0),
        at(seconds=0),
        at(seconds=60),
        at(seconds=120, microseconds=1),
        at(seconds=179),
    ]
    df = create_df(
        spark, "name string, moment timestamp_ntz", [("a", time) for time in times]
    )
    spans = aggregate_bucket_spans(df, "name", "moment", 60, count("*").alias("n"))
    merged = merge_spans(spans, "name", 60, [F.sum("n")])
    assert collect_sorted_rows(merged) == [
        ("a", times[0], times[2], 3),
        ("a", times[3], times[4], 2),
    ]


def test_connected_components_span_multiple_periods(spark, draw):
    nodes_per_step = 6
    num_steps = 2 * STEPS_PER_PERIOD**2
    nodes = range(nodes_per_step * num_steps)
    edges = [(node, node) for node in nodes] + [
        (node, node + nodes_per_step) for node in nodes[:-nodes_per_step:nodes_per_step]
    ]
    for source in draw.choices(nodes[:-nodes_per_step], k=len(nodes) * 2 // 3):
        edges.append(
            (
                source,
                draw.randrange(source, (source // nodes_per_step + 2) * nodes_per_step),
            )
        )
    roots = list(nodes)
    while unmerged_edges := [
        (source, target) for source, target in edges if roots[source] != roots[target]
    ]:
        for source, target in sorted(unmerged_edges):
            roots[source] = roots[target] = min(roots[source], roots[target])

    edges_df = create_df(
        spark,
        "step bigint, source bigint, target bigint",
        [(edge[0] // nodes_per_step, *edge) for edge in edges],
    )
    assert collect_sorted_rows(find_connected_components(edges_df)) == list(
        enumerate(roots)
    )


def _edit_distance(left: str, right: str) -> int:
    costs = range(len(right) + 1)
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, draw):
    names, known_names = (
        {
            "".join(draw.choices("ab\N{HOSPITAL}", k=draw.randrange(9)))
            for _ in range(150)
        }
        for _ in "ab"
    )
    pairs = fuzzy_join(
        create_df(spark, "name string", zip(names)),
        create_df(spark, "known_name string", zip(known_names)),
        2,
    )
    expected = {
        (name, known_name, distance)
        for name, known_name in product(names, known_names)
        if (distance := _edit_distance(name, known_name)) <= 2
    }
    assert set(collect_sorted_rows(pairs)) == expected


def test_finds_nearby_locations_across_poles_equator_and_antimeridian(spark, draw):
    centres = draw.choices(
        [(88, 0), (88, 120), (-88, 60), (0, 178), (0, -178), (50, 0)], k=150
    )
    locations = [
        (str(n), lat + draw.uniform(-2, 2), lon + draw.uniform(-2, 2))
        for n, (lat, lon) in enumerate(centres)
    ]

    def great_circle_km(left: tuple, right: tuple) -> float:
        lat1, lon1, lat2, lon2 = map(math.radians, (*left[1:], *right[1:]))
        cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(
            lat2
        ) * math.cos(lon1 - lon2)
        return EARTH_RADIUS_KM * math.acos(min(cosine, 1))

    expected = sorted(
        (left[0], right[0])
        for left, right in product(locations, locations)
        if great_circle_km(left, right) <= 150
    )
    assert (
        collect_sorted_rows(
            find_nearby_locations(
                create_df(spark, "location string, lat double, lon double", locations),
                150,
            )
        )
        == expected
    )
