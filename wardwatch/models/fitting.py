"""Fit MLlib classifiers on labelled events and predict with the fitted pipelines."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    FeatureHasher,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_repeat, count, desc, explode, lit, row_number

from wardwatch.models.features import (
    CALENDAR_FEATURES,
    CATEGORICAL_FEATURES,
    SEED,
    PIPELINE_COLUMN_NAMES,
    count_categories,
    with_calendar_features,
)
from wardwatch.session import materialize

MAX_DEPTH = 10
MAX_BINS = 128

_CATEGORY_COLUMNS = [PIPELINE_COLUMN_NAMES[name] for name in CATEGORICAL_FEATURES]
_INDEX_COLUMNS = [f"{name}_index" for name in CATEGORICAL_FEATURES]
_ASSEMBLER_INPUT_COLUMNS = [
    *_INDEX_COLUMNS,
    *(PIPELINE_COLUMN_NAMES[name] for name in CALENDAR_FEATURES),
]
_TARGET_PARAMS = {"labelCol": "is_anomaly", "weightCol": "weight"}
# Declaring both classes saves MLlib a pass over the labels and lets it fit when one class is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

Stages = list[Estimator | Transformer]


def decision_tree(max_depth: int = MAX_DEPTH) -> Stages:
    """Return the pipeline stages for the decision tree used as the anomaly model."""
    return [
        DecisionTreeClassifier(
            impurity="gini",
            maxDepth=max_depth,
            maxBins=MAX_BINS,
            seed=SEED,
            **_TARGET_PARAMS,
        )
    ]


def random_forest() -> Stages:
    forest = RandomForestClassifier(
        numTrees=15,
        maxDepth=7,
        maxBins=MAX_BINS,
        featureSubsetStrategy="0.6",
        seed=SEED,
        **_TARGET_PARAMS,
    )
    return [forest]


def logistic_regression() -> Stages:
    # Use feature hashing because one-hot encoding names a vector slot after each value and rejects the empty string.
    hasher = FeatureHasher(
        inputCols=_ASSEMBLER_INPUT_COLUMNS,
        categoricalCols=_INDEX_COLUMNS,
        outputCol="indicators",
        numFeatures=2**14,
    )
    return [
        hasher,
        LogisticRegression(
            featuresCol="indicators", maxIter=15, regParam=1e-4, **_TARGET_PARAMS
        ),
    ]


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed training data that can be reused across fits.

    Each vocabulary holds a categorical feature's most frequent values, up to the tree's bin limit. Null, unseen
    and rarer values share the remaining bin, so free text cannot fail a fit or cause rows to be dropped.

    Rows with the same encoded features and label are aggregated into one weighted example, without shuffling any
    text. Each training pass then scans only the distinct examples, whose number is bounded by the bins.
    """

    examples: DataFrame
    vocabularies: StringIndexerModel

    @classmethod
    def of(cls, labelled_df: DataFrame) -> "TrainingSet":
        """Build a training set from rows with the four categorical features, ``event_time`` and ``is_anomaly``."""
        vocabularies = _fit_vocabularies(labelled_df)
        encoded_df = vocabularies.transform(
            to_pipeline_input(labelled_df, "event_time")
        )
        weighted_df = encoded_df.groupBy(*_ASSEMBLER_INPUT_COLUMNS, "is_anomaly").agg(
            count("*").alias("weight")
        )
        repartitioned_df = weighted_df.repartition(
            labelled_df.sparkSession.sparkContext.defaultParallelism,
            *_ASSEMBLER_INPUT_COLUMNS,
        )
        examples = materialize(
            _build_assembler().transform(
                repartitioned_df.withMetadata("is_anomaly", _BINARY_LABEL_METADATA)
            )
        )
        if examples.isEmpty():
            raise ValueError("there are no usable rows to train on")
        return cls(examples, vocabularies)

    def fit(self, stages: Stages) -> PipelineModel:
        """Fit a classifier. The returned pipeline includes the vocabularies."""
        model = Pipeline(stages=stages).fit(self._padded)
        return PipelineModel(
            [self.vocabularies.copy(), _build_assembler(), *model.stages]
        )

    @cached_property
    def _padded(self) -> DataFrame:
        """The examples padded with zero-weight rows, which do not affect the fit.

        MLlib requires more examples than a vocabulary has values.
        """
        padding_df = self.examples.limit(1).withColumn(
            "weight", explode(array_repeat(lit(0), MAX_BINS))
        )
        return self.examples.union(materialize(padding_df))


def to_pipeline_input(df: DataFrame, time_col: str) -> DataFrame:
    """Add the calendar features and rename all eight features to the column names a fitted pipeline expects."""
    return with_calendar_features(df, time_col).withColumnsRenamed(
        PIPELINE_COLUMN_NAMES
    )


def with_prediction(
    df: DataFrame, model: PipelineModel, time_col: str = "event_time"
) -> DataFrame:
    """Add a fitted pipeline's ``prediction`` (0 or 1) to rows with the four categorical features and a timestamp."""
    columns = [
        f"{PIPELINE_COLUMN_NAMES.get(name, name)} AS {name}" for name in df.columns
    ]
    return model.transform(to_pipeline_input(df, time_col)).selectExpr(
        *columns, "CAST(prediction AS INT) AS prediction"
    )


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=_ASSEMBLER_INPUT_COLUMNS, outputCol="features")


def _fit_vocabularies(labelled_df: DataFrame) -> StringIndexerModel:
    """Index each categorical feature's values from 0, in descending order of frequency.

    ``StringIndexer`` collects every distinct value in one place, so it is fitted only on the values that get a bin.
    More frequent values are repeated more often to preserve their order.
    """
    frequency_window = Window.partitionBy("feature").orderBy(
        desc("row_count"), "category"
    )
    ranked_df = count_categories(labelled_df).withColumn(
        "rank", row_number().over(frequency_window)
    )
    category_exprs = [
        f"if(feature = '{name}', category, NULL) AS {PIPELINE_COLUMN_NAMES[name]}"
        for name in CATEGORICAL_FEATURES
    ]
    indexer = StringIndexer(
        inputCols=_CATEGORY_COLUMNS, outputCols=_INDEX_COLUMNS, handleInvalid="keep"
    )
    top_categories = ranked_df.filter(f"rank < {MAX_BINS}").selectExpr(
        "*", f"explode(sequence(rank, {MAX_BINS - 1}))"
    )
    return indexer.fit(top_categories.selectExpr(*category_exprs))
