"""Find links (similar pairs) within neighbourhoods of shingle sets, using tiles of bounded size.

A neighbourhood that is too large for one task is hash-partitioned into blocks, and each tile compares a pair of blocks.
Within a tile, the Hamming distance between bitmap sketches prunes most pairs, and the rest are verified exactly.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from wardwatch.llm.batches import list_column_to_arrays
from wardwatch.llm.sketches import Similarity, build_bitmap_sketches
from wardwatch.operators.joins import skew_safe_left_join
from wardwatch.session import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of shingles per block, including a fixed overhead for each set.
BLOCK_SHINGLES = 2**18
_SHINGLES_PER_SET = 256

_TILE = ["hood", "probe_block", "target_block"]
_LINKS = pa.schema(
    {
        "hood": pa.int64(),
        "source": pa.int64(),
        "target": pa.int64(),
        "jaccard": pa.float64(),
    }
)


def find_all_links(
    members: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return all distinct links within neighbourhoods: set numbers ``source`` < ``target`` and their ``jaccard``.

    ``members`` has ``hood``, ``set_no``, ``size`` and ``novelty``; ``shingle_sets`` has ``set_no`` and ``shingles``.
    """
    tiles = _assign_tiles(members.withColumn("settled", lit(False)))
    return (
        _compare_tiles(tiles, shingle_sets, similarity, spanning=False)
        .drop("hood")
        .distinct()
    )


def find_spanning_links(
    members: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a subset of ``find_all_links`` with the same connected components, as one spanning forest per tile.

    Members of a large neighbourhood are first compared with its centre, the set with the lowest novelty. Those linked
    to the centre are marked ``settled``: they are already connected, so they are not compared with each other. This
    keeps the work linear for large groups of near-duplicates.
    """
    centre = F.min(struct("novelty", "set_no"))["set_no"]
    large_neighbourhoods = materialize(
        members.groupBy("hood")
        .agg(_count_blocks("true").alias("blocks"), centre.alias("centre"))
        .filter("blocks > 1")
    )
    non_centre_members = skew_safe_left_join(
        members, large_neighbourhoods, ["hood"], spread_by="set_no"
    ).filter("set_no <> centre")
    probes = large_neighbourhoods.selectExpr(
        "hood",
        "centre set_no",
        "-1L block",
        "explode(sequence(0, blocks - 1)) AS target_block",
    )
    targets = non_centre_members.selectExpr(
        "hood",
        "set_no",
        "pmod(xxhash64(set_no), blocks) AS block",
        "block AS target_block",
    )
    centre_links = materialize(
        _compare_tiles(
            probes.union(targets).withColumn("probe_block", lit(-1)),
            shingle_sets,
            similarity,
            spanning=True,
        )
    )

    settled_members = centre_links.selectExpr(
        "hood", "explode(array(source, target)) AS set_no", "true AS settled"
    ).distinct()
    flagged_members = materialize(
        members.join(settled_members, ["hood", "set_no"], "left").fillna(
            False, ["settled"]
        )
    )
    return centre_links.union(
        _compare_tiles(
            _assign_tiles(flagged_members), shingle_sets, similarity, spanning=True
        )
    ).drop("hood")


def _count_blocks(condition: str) -> Column:
    """Return an aggregate expression for the number of blocks needed by the members matching ``condition``."""
    return expr(
        f"ceil(sum(if({condition}, size + {_SHINGLES_PER_SET}, 0)) / {BLOCK_SHINGLES})"
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Return one row per member and tile. Unsettled blocks come first and pair with themselves and all later blocks."""
    count_exprs = [
        _count_blocks("NOT settled").alias("open"),
        _count_blocks("settled").alias("closed"),
    ]
    block_counts = materialize(members.groupBy("hood").agg(*count_exprs))
    return (
        skew_safe_left_join(members, block_counts, ["hood"], spread_by="set_no")
        .filter("open > 0")
        .selectExpr(
            "hood",
            "set_no",
            "if(settled, open + pmod(xxhash64(set_no), closed), pmod(xxhash64(set_no), open)) AS block",
            "explode(sequence(0, if(settled, open, open + closed) - 1)) AS other",
        )
        .selectExpr(
            "hood",
            "set_no",
            "block",
            "least(block, other) probe_block",
            "greatest(block, other) target_block",
        )
    )


def _compare_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(similarity, spanning, tile)

    grouped_tiles = tiles.join(
        shingle_sets.select("set_no", "shingles"), "set_no"
    ).groupBy(*_TILE)
    return grouped_tiles.applyInArrow(
        find_links, "hood bigint, source bigint, target bigint, jaccard double"
    )


def _find_tile_links(
    similarity: Similarity, spanning: bool, tile: pa.Table
) -> pa.Table:
    """Find links between a tile's probe and target blocks. If ``spanning``, skip pairs that are already connected."""
    neighbourhood_id, probe_block, target_block = (
        tile[name][0].as_py() for name in _TILE
    )
    set_numbers = tile["set_no"].to_numpy()
    blocks = tile["block"].to_numpy()
    shingle_sets = [
        shingles.view(np.uint64)
        for shingles in list_column_to_arrays(tile["shingles"].combine_chunks())
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = build_bitmap_sketches(shingle_sets)
    targets = np.flatnonzero(blocks == target_block)
    component_ids = np.arange(len(shingle_sets))

    links = []
    for probe in np.flatnonzero(blocks == probe_block):
        candidates = (
            targets[targets > probe] if probe_block == target_block else targets
        )
        candidates = candidates[component_ids[candidates] != component_ids[probe]]
        distances = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
            axis=1, dtype=np.int64
        )
        within_threshold = similarity.allows(
            distances, sizes[candidates] + sizes[probe]
        )
        pending = candidates[within_threshold][np.argsort(distances[within_threshold])]
        while len(pending):
            candidate, pending = pending[0], pending[1:]
            total_size = sizes[probe] + sizes[candidate]
            intersection_size = len(
                np.intersect1d(
                    shingle_sets[probe], shingle_sets[candidate], assume_unique=True
                )
            )
            if similarity.allows(total_size - 2 * intersection_size, total_size):
                links.append(
                    (
                        neighbourhood_id,
                        *sorted(set_numbers[[probe, candidate]]),
                        intersection_size / (total_size - intersection_size),
                    )
                )
                if spanning:
                    component_ids[component_ids == component_ids[candidate]] = (
                        component_ids[probe]
                    )
                    pending = pending[component_ids[pending] != component_ids[probe]]
    return pa.table(list(zip(*links)), _LINKS) if links else _LINKS.empty_table()
