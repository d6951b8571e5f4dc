"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last returns rows of ``docs`` with the input columns unchanged, regardless
of their names, and all stages accept empty input. See the operator docstrings for how nulls, ties and duplicate rows
are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from wardwatch.llm.decontamination import drop_contaminated
from wardwatch.llm.documents import read_corpus_table, stored
from wardwatch.llm.jaccard import drop_near_duplicates
from wardwatch.llm.mixing import mix_sources, compute_temperature_weights
from wardwatch.llm.quality import drop_low_quality
from wardwatch.llm.queries import N_SHARDS
from wardwatch.llm.sharding import SlotMapStore, assign_shards
from wardwatch.session import scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short or repetitive, or fails a quality rule calibrated for its language."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group: the one with the lowest ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by temperature-scaled weight and drop excess rows. Null counts as a source."""
    return mix_sources(docs, compute_temperature_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``position`` within it, overwriting any existing columns with those names."""
    return assign_shards(docs, SlotMapStore(spark, scratch_dir(spark)), N_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
