"""Entry points that run each operator with its production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text), each as ``<name>.parquet``.
Output files are written to a new directory under ``spark.checkpoint.dir``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    ifnull,
    lit,
    sha2,
    size,
    sort_array,
)

from wardwatch.llm.decontamination import flag_contamination
from wardwatch.llm.documents import read_corpus_table
from wardwatch.llm.jaccard import group_near_duplicates
from wardwatch.llm.licenses import load_builtin_templates, scan_licenses
from wardwatch.llm.link_graph import UrlPolicy, classify_urls, extract_page_links
from wardwatch.llm.mixing import schedule_sources, compute_temperature_weights
from wardwatch.llm.quality import evaluate_quality
from wardwatch.llm.repeated_lines import delete_repeated_lines
from wardwatch.llm.sharding import SlotMapStore, row_size, write_shards
from wardwatch.llm.snapshots import render_conversations
from wardwatch.llm.token_files import read_checksums, write_tokens
from wardwatch.llm.urls import UrlRule
from wardwatch.session import scratch_dir

N_SHARDS = 40
TOKENIZER_NAME = "byte_bpe_50k.json"
URL_POLICY = UrlPolicy(
    rules=(
        UrlRule("allow", "org", "/"),
        UrlRule("block", "example.org", "/es/"),
        UrlRule("block", "example.org", "/en/1"),
        UrlRule("allow", "com", "/fr/"),
        UrlRule("block", "com", "/de/"),
    )
)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules calibrated for its language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    quality_results = evaluate_quality(docs, labels)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    broken_rules = _join_sorted_distinct(col("broken_rules")).alias("broken_rules")
    return quality_results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        broken_rules,
        "false_rejection_bound",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's link graph scores."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, extract_page_links(pages), URL_POLICY)


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with their training spans, dropping any that is a prefix of another."""
    return render_conversations(read_corpus_table(spark, data_dir, "conversations"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of roughly equal byte size and read back each document's location."""
    output_dir = scratch_dir(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_shards(
        docs,
        f"{output_dir}/shards",
        SlotMapStore(spark, f"{output_dir}/maps"),
        N_SHARDS,
    ).select(
        "doc_id",
        row_size().alias("size"),
        crc32(ifnull("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token IDs to files and read back each document's location and checksum.

    The ``TOKENIZER_DIR`` environment variable must point to the directory containing the tokenizer.
    """
    output_dir = scratch_dir(spark)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    write_tokens(
        read_corpus_table(spark, data_dir, "documents"), output_dir, tokenizer_path
    )
    return read_checksums(spark, output_dir)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matched item IDs."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses by exact phrase (base) and by template, with the highest containment score."""
    scan_results = scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), load_builtin_templates(spark)
    )
    return scan_results.select(
        "doc_id",
        "n_words",
        size("places").cast("bigint").alias("n_base"),
        array_min("places.word").cast("bigint").alias("first_word"),
        array_max("places.word").cast("bigint").alias("last_word"),
        _join_sorted_distinct(col("places.label")).alias("base_labels"),
        _join_sorted_distinct(concat("places.label", "matches.label")).alias("labels"),
        ifnull(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any sequences of lines that appear earlier in the corpus."""
    return delete_repeated_lines(read_corpus_table(spark, data_dir, "documents"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that interleaves sources by temperature-scaled weights."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return (
        schedule_sources(docs, compute_temperature_weights(docs))
        .select("row.*", "*")
        .drop("row", "lane")
    )


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
