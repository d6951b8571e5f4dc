"""Exact string-similarity and spatial joins, implemented as equi-joins to avoid a cross join."""

import math
from itertools import product

from pyspark.sql import DataFrame

from wardwatch.functions.literals import inline_rows

EARTH_RADIUS_KM = 6371

_GREAT_CIRCLE_KM = f"""
    2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(
        pow(sin(radians(other_lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(other_lat)) * pow(sin(radians(other_lon - lon) / 2), 2))))"""


def fuzzy_join(names: DataFrame, known_names: DataFrame, max_edits: int) -> DataFrame:
    """Join ``names.name`` to each ``known_names.known_name`` within ``max_edits`` edits and add ``edit_distance``.

    Each known name is split into ``max_edits + 1`` segments. A match must contain one of them unchanged,
    at an offset consistent with the edits before and after it, so the segments serve as join keys
    (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). A pair appears once per shared segment.
    """
    num_segments = max_edits + 1
    segment_start = f"piece_no * known_length DIV {num_segments}"
    segment_length = (
        f"(piece_no + 1) * known_length DIV {num_segments} - {segment_start}"
    )
    segment_index = known_names.selectExpr(
        "*",
        "length(known_name) AS known_length",
        f"explode(sequence(0, {max_edits})) AS piece_no",
    ).selectExpr(
        "*", f"substr(known_name, {segment_start} + 1, {segment_length}) AS piece"
    )

    deltas = range(-max_edits, max_edits + 1)
    probes = [
        (length_diff, segment_idx, shift)
        for length_diff, segment_idx, shift in product(
            deltas, range(num_segments), deltas
        )
        if abs(shift) <= segment_idx
        and abs(length_diff - shift) <= max_edits - segment_idx
    ]
    probe_segments = (
        names.select("*", inline_rows(probes, "growth int, piece_no int, shift int"))
        .selectExpr("*", "length(name) - growth AS known_length")
        .selectExpr(
            "*", f"substr(name, {segment_start} + shift + 1, {segment_length}) AS piece"
        )
    )
    return (
        probe_segments.join(segment_index, ["known_length", "piece_no", "piece"])
        .selectExpr(
            *names.columns,
            *known_names.columns,
            "levenshtein(name, known_name) AS edit_distance",
        )
        .filter(f"edit_distance <= {max_edits}")
    )


def find_nearby_locations(locations: DataFrame, radius_km: float) -> DataFrame:
    """Return ``(location, neighbour)`` pairs within ``radius_km``, in both directions and including self-pairs.

    Locations are bucketed into a 3D Cartesian grid with cells as wide as the radius. Only the same and adjacent
    cells are compared, and the poles and the antimeridian need no special handling.
    """
    cell_size = 2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    bucketed = locations.selectExpr(
        "location",
        "lat",
        "lon",
        f"floor(cos(radians(lat)) * cos(radians(lon)) / {cell_size}) AS x",
        f"floor(cos(radians(lat)) * sin(radians(lon)) / {cell_size}) AS y",
        f"floor(sin(radians(lat)) / {cell_size}) AS z",
    )
    cell_offsets = inline_rows(product((-1, 0, 1), repeat=3), "dx int, dy int, dz int")
    candidates = bucketed.select("*", cell_offsets).selectExpr(
        "location AS neighbour",
        "lat AS other_lat",
        "lon AS other_lon",
        "x + dx AS x",
        "y + dy AS y",
        "z + dz AS z",
    )
    nearby_pairs = bucketed.join(candidates, ["x", "y", "z"]).filter(
        f"{_GREAT_CIRCLE_KM} <= {radius_km}"
    )
    return nearby_pairs.select("location", "neighbour")
