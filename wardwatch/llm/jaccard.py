"""Exact Jaccard similarity self-join of documents, using parity sketches.

Similar sets differ in few shingles, so the number of differing sketch segments is bounded by a tolerance derived from
their size band. By the pigeonhole principle, a similar set shares at least one of any tolerance + 1 segments.

1. Count all signatures and prune texts whose unique signatures exceed their tolerance, as they cannot match. This
   eliminates most of a corpus, regardless of shared boilerplate.
2. Deduplicate the remaining texts by shingle set, so that all copies collapse to one row.
3. Join each set on its tolerance + 1 rarest signatures (prefix filtering). Instead of generating pairs, group the sets
   that share a signature into one neighbourhood, together with the sets of related signatures.
4. Verify the neighbourhoods in tiles and compute connected components from the resulting links.

No sampling or capping is applied. Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    ifnull,
    inline,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from wardwatch.llm.batches import (
    SMALL_BATCH_CONF,
    iter_chunks,
    list_column,
    list_column_to_arrays,
)
from wardwatch.llm.components import find_component_roots
from wardwatch.llm.documents import doc_key, stored, join_findings
from wardwatch.llm.sketches import Similarity
from wardwatch.llm.verification import find_all_links, find_spanning_links
from wardwatch.operators.joins import broadcast_if_small, skew_safe_left_join
from wardwatch.session import default_settings, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_SETS_PER_BATCH = 256
# Every step is materialized, so its shuffle files can be deleted immediately instead of waiting for garbage collection.
_SPARK_CONF = {
    **SMALL_BATCH_CONF,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The first DataFrame has ``set_a``, ``set_b`` and ``jaccard``. The second has ``doc_id`` and ``set_hash`` for every
    row of ``docs``. Large near-duplicate groups produce many pairs; ``group_near_duplicates`` avoids enumerating them.
    """
    tables = _Join.of(docs, similarity)
    pairs = find_all_links(tables.members, tables.sets, similarity)
    for endpoint_col, hash_col in (("source", "set_a"), ("target", "set_b")):
        pairs = pairs.join(
            tables.sets.selectExpr(
                f"set_no AS {endpoint_col}", f"set_hash AS {hash_col}"
            ),
            endpoint_col,
        )
    return pairs.select("set_a", "set_b", "jaccard"), tables.profiles.select(
        "doc.doc_id", "set_hash"
    )


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign every row of ``docs`` to a near-duplicate group.

    Reads ``doc_id`` and ``text``. Returns ``doc_id``, ``n_shingles``, ``component_id``, ``group_size`` (in rows),
    ``doc`` (the row's key) and ``keeper`` (the key of the group's canonical document). ``component_id`` is the smallest
    id in the connected component, including the row's own, and is null only if all of those ids are null.

    The similarity threshold is inclusive. Texts without words match nothing, not even each other. Different texts with
    the same id are distinct documents.
    """
    tables = _Join.of(docs, similarity)
    roots = find_component_roots(
        find_spanning_links(tables.members, tables.sets, similarity)
    )
    set_hashes = tables.sets.select("set_no", "set_hash")
    linked_sets = roots.join(set_hashes.toDF("node", "set_hash"), "node")
    root_hashes = skew_safe_left_join(
        linked_sets, set_hashes.toDF("root", "root_hash"), ["root"], spread_by="node"
    )
    profiles_with_root = skew_safe_left_join(
        tables.profiles,
        materialize(root_hashes.select("set_hash", "root_hash")),
        ["set_hash"],
        spread_by="doc",
    )

    singleton_id = unhex(md5(to_json("doc")))
    group_id = when(col("size") == 0, singleton_id).otherwise(
        coalesce("root_hash", "set_hash")
    )
    docs_with_group = profiles_with_root.select("doc", "size", group_id.alias("group"))
    canonical_doc = F.min(struct(isnull("doc.doc_id"), "doc"))["doc"]
    groups = docs_with_group.groupBy("group").agg(
        canonical_doc.alias("keeper"), count("*").alias("group_size")
    )
    return (
        skew_safe_left_join(
            docs_with_group,
            materialize(groups.filter("group_size > 1")),
            ["group"],
            spread_by="doc",
        )
        .withColumns(
            {
                "keeper": coalesce("keeper", "doc"),
                "group_size": ifnull("group_size", lit(1)),
            }
        )
        .selectExpr(
            "doc.doc_id",
            "size AS n_shingles",
            "keeper.doc_id AS component_id",
            "group_size",
            "doc",
            "keeper",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` group, unchanged.

    If that row occurs more than once, only one copy is kept.
    """
    duplicates = group_near_duplicates(docs, similarity).filter("group_size > 1")
    keep_flags = duplicates.groupBy(
        "doc", (col("doc") == col("keeper")).alias("stays")
    ).count()
    affected_docs = broadcast_if_small(
        materialize(keep_flags.filter("NOT stays OR count > 1"))
    )
    flagged_rows = docs.select(doc_key(), struct("*").alias("row")).join(
        affected_docs, "doc", "left"
    )
    return (
        flagged_rows.filter("stays IS NULL")
        .union(flagged_rows.filter("stays").dropDuplicates(["doc"]))
        .select("row.*")
    )


@dataclass(frozen=True)
class _Join:
    """Materialized intermediate tables used to verify candidate pairs."""

    # One row per input row: doc, set_hash, the set's size, and its bands with their tolerances.
    profiles: DataFrame
    # One row per distinct candidate set: set_no, set_hash, novelty and shingles.
    sets: DataFrame
    # One row per set and neighbourhood: hood, set_no, size and novelty.
    members: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, similarity: Similarity) -> "_Join":
        with default_settings(docs.sparkSession, _SPARK_CONF):
            profiles = materialize(_profile_documents(docs, similarity))
            candidates = _find_candidate_sets(
                profiles, _count_unique_signatures(docs, similarity)
            )
            sets = stored(_build_shingle_sets(docs, candidates, similarity))
            return cls(
                profiles,
                sets,
                materialize(
                    _build_neighbourhoods(_select_prefix_signatures(sets, similarity))
                ),
            )


def _profile_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    keyed_docs = docs.select(doc_key(), "text")
    doc_ddl = f"doc {keyed_docs.schema['doc'].dataType.simpleString()}"
    output_schema = f"{doc_ddl}, set_hash binary, size bigint, bands array<struct<band: bigint, tolerance: bigint>>"
    return keyed_docs.mapInArrow(partial(_profile_batches, similarity), output_schema)


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    texts = join_findings(
        docs, candidates.withColumn("set_no", monotonically_increasing_id()), "inner"
    )
    distinct_texts = texts.select("set_no", "set_hash", "novelty", "text").distinct()
    output_schema = (
        "set_no bigint, set_hash binary, novelty double, shingles array<bigint>"
    )
    return distinct_texts.mapInArrow(
        partial(_shingle_batches, similarity), output_schema
    )


def _count_unique_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Count the signatures unique to each ``owner``, which identifies a (text, band) pair."""
    texts = docs.select(xxhash64("text").alias("text_hash"), "text")
    text_signatures = texts.mapInArrow(
        partial(_compute_text_signatures, similarity),
        "owner bigint, signatures array<bigint>",
    )
    signature_owners = (
        text_signatures.select("owner", explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
    )
    return (
        signature_owners.filter("owner = other")
        .groupBy("owner")
        .agg(count("*").alias("n_unique"))
    )


def _find_candidate_sets(profiles: DataFrame, unique_counts: DataFrame) -> DataFrame:
    """Return each ``set_hash`` that may have a match, with a representative ``doc`` and its ``novelty``.

    ``novelty`` is the minimum ratio of unique signatures to set size.
    """
    texts = profiles.groupBy("doc.text_hash", "set_hash", "size", "bands").agg(
        F.min("doc.doc_id").alias("doc_id")
    )
    text_bands = texts.select("*", inline("bands")).withColumn(
        "owner", expr("text_hash ^ band")
    )
    return (
        text_bands.join(unique_counts, "owner", "left")
        .fillna(0, ["n_unique"])
        .filter("n_unique <= tolerance")
        .groupBy("set_hash")
        .agg(
            expr("min(struct(doc_id, text_hash)) AS doc"),
            expr("min(n_unique / size) AS novelty"),
        )
    )


def _select_prefix_signatures(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each set with the ``holder`` of each shared signature among its tolerance + 1 rarest per band.

    ``holder`` is the smallest ``set_no`` with that signature. Signatures follow a global ordering, so the rarest
    signature shared by two similar sets is in the prefix of both.
    """
    output_schema = "set_no bigint, novelty double, size bigint, band bigint, spare bigint, signatures array<bigint>"
    set_signatures = sets.mapInArrow(
        partial(_compute_set_signatures, similarity), output_schema
    )
    exploded = set_signatures.withColumn("signature", explode("signatures")).drop(
        "signatures"
    )
    signature_counts = exploded.groupBy("signature").agg(
        count("*").alias("n_sets"), F.min("set_no").alias("holder")
    )
    with_counts = skew_safe_left_join(
        exploded,
        materialize(signature_counts.filter("n_sets > 1")),
        ["signature"],
        spread_by="set_no",
    )
    frequency_window = Window.partitionBy("set_no", "band").orderBy(
        desc("n_sets"), "signature"
    )
    ranked = with_counts.filter("holder IS NOT NULL").withColumn(
        "place", row_number().over(frequency_window)
    )
    return (
        ranked.filter("place > spare")
        .select("holder", "set_no", "size", "novelty")
        .distinct()
    )


def _build_neighbourhoods(prefix_matches: DataFrame) -> DataFrame:
    """Merge each holder's sets into a neighbourhood (``hood``), keyed by the smallest holder that any of them matched.

    Near duplicates share many signatures with different holders. Merging lets them be shuffled and compared about once.
    """
    prefix_matches = materialize(prefix_matches)
    with_min_holder = prefix_matches.withColumn(
        "hood", F.min("holder").over(Window.partitionBy("set_no"))
    )
    neighbourhoods = with_min_holder.groupBy("holder").agg(
        F.min("hood").alias("hood"), count("*").alias("n_sets")
    )
    members = skew_safe_left_join(
        prefix_matches,
        materialize(neighbourhoods.filter("n_sets > 1")),
        ["holder"],
        spread_by="set_no",
    )
    return (
        members.filter("hood IS NOT NULL")
        .select("hood", "set_no", "size", "novelty")
        .distinct()
    )


def _profile_batches(similarity: Similarity, batches: Batches) -> Batches:
    bands_type = pa.list_(pa.struct({"band": pa.int64(), "tolerance": pa.int64()}))
    for chunk in iter_chunks(batches, "text"):
        sets = similarity.shingle_sets(chunk["text"])
        sizes = [len(shingles) for shingles in sets]
        bands = [
            [
                (band, similarity.tolerance(size, band))
                for band in similarity.bands(size)
            ]
            for size in sizes
        ]
        set_hashes = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        profile_columns = {
            "set_hash": set_hashes,
            "size": sizes,
            "bands": pa.array(bands, bands_type),
        }
        yield pa.record_batch({"doc": chunk["doc"], **profile_columns})


def _compute_text_signatures(similarity: Similarity, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "text"):
        owners, signatures = [], []
        for text_hash, shingles in zip(
            chunk["text_hash"].to_pylist(), similarity.shingle_sets(chunk["text"])
        ):
            for band in similarity.bands(len(shingles)):
                owners.append(text_hash ^ band)
                signatures.append(similarity.signatures(shingles, band))
        yield pa.record_batch(
            {
                "owner": pa.array(owners, pa.int64()),
                "signatures": list_column(signatures, np.int64),
            }
        )


def _shingle_batches(similarity: Similarity, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "text"):
        shingles = list_column(similarity.shingle_sets(chunk["text"]), np.int64)
        yield chunk.drop_columns("text").append_column("shingles", shingles)


def _compute_set_signatures(similarity: Similarity, batches: Batches) -> Batches:
    """Emit one row per set and band, with its signatures and the number that fall outside the prefix (``spare``)."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _SETS_PER_BATCH):
            chunk, rows = batch.slice(offset, _SETS_PER_BATCH), []
            for index, shingles in enumerate(list_column_to_arrays(chunk["shingles"])):
                for band in similarity.bands(len(shingles)):
                    band_signatures = similarity.signatures(
                        shingles.view(np.uint64), band
                    )
                    suffix_length = len(band_signatures) - (
                        similarity.tolerance(len(shingles), band) + 1
                    )
                    rows.append(
                        (index, len(shingles), band, suffix_length, band_signatures)
                    )
            indexes, sizes, bands, suffix_lengths, signatures = map(list, zip(*rows))
            passthrough_columns = {
                name: chunk[name].take(indexes) for name in ("set_no", "novelty")
            }
            signature_columns = {
                "size": sizes,
                "band": bands,
                "spare": suffix_lengths,
                "signatures": list_column(signatures, np.int64),
            }
            yield pa.record_batch(passthrough_columns | signature_columns)
