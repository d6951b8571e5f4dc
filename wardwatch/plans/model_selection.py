"""Model selection: tree depth tuning, classifier comparison and time-based backtesting.

The labelled events are parsed once, and independent fits run concurrently.
Each fit builds its vocabularies from its own training rows to prevent data leakage from the test rows.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, to_date, trunc

from wardwatch.deployment import Deployment
from wardwatch.functions.literals import create_literal_df
from wardwatch.models.depths import confusion_by_depth
from wardwatch.models.features import deterministic_uniform, usable_rows, with_split
from wardwatch.models.fitting import (
    Stages,
    TrainingSet,
    decision_tree,
    logistic_regression,
    random_forest,
    with_prediction,
)
from wardwatch.models.metrics import Confusion
from wardwatch.models.store import ModelStore
from wardwatch.schemas import TRAINING_EVENTS
from wardwatch.session import cached, run_concurrently
from wardwatch.sources.tables import read_table

CANDIDATE_DEPTHS = (3, 5, 10, 15)
NUM_FOLDS = 3
BEST_CLASSIFIER = "best_classifier"

# A depth-0 tree has no splits, so it always predicts the majority class.
CLASSIFIERS = {
    "majority": partial(decision_tree, max_depth=0),
    "decision_tree": decision_tree,
    "random_forest": random_forest,
    "logistic_regression": logistic_regression,
}


def tune_depth(
    deployment: Deployment, depths: Sequence[int] = CANDIDATE_DEPTHS
) -> DataFrame:
    """Cross-validate each depth, then refit the most accurate on all rows and save it."""
    spark = deployment.spark
    fold = floor(deterministic_uniform(TRAINING_EVENTS.key) * NUM_FOLDS)

    def evaluate_fold(df: DataFrame, holdout_fold: int) -> dict[int, Confusion]:
        deepest_model = TrainingSet.of(df.filter(fold != holdout_fold)).fit(
            decision_tree(max(depths))
        )
        return confusion_by_depth(
            deepest_model, df.filter(fold == holdout_fold), depths
        )

    with cached(usable_rows(deployment.read(TRAINING_EVENTS))) as usable_df:
        fold_tasks = [
            partial(evaluate_fold, usable_df, holdout_fold)
            for holdout_fold in range(NUM_FOLDS)
        ]
        full_train_set, *fold_results = run_concurrently(
            spark, [partial(TrainingSet.of, usable_df), *fold_tasks]
        )
    pooled = {
        depth: Confusion.pooled(result[depth] for result in fold_results)
        for depth in sorted(depths)
    }
    best_depth = max(pooled, key=lambda depth: pooled[depth].correct)
    ModelStore(spark, deployment.model_dir).save(
        full_train_set.fit(decision_tree(best_depth))
    )
    report = [
        (depth, metrics.rows, metrics.correct, metrics.accuracy, depth == best_depth)
        for depth, metrics in pooled.items()
    ]
    ddl = "max_depth int, tested_rows bigint, correct_rows bigint, accuracy double, chosen boolean"
    return create_literal_df(spark, report, ddl)


def pick_classifier(deployment: Deployment) -> DataFrame:
    """Fit and evaluate each classifier on the same train/validation split, and save the most accurate.

    The best model is saved to a separate directory because the predictor can deploy only a single tree.
    """
    with cached(
        with_split(usable_rows(deployment.read(TRAINING_EVENTS)), TRAINING_EVENTS.key)
    ) as df:
        train_set = TrainingSet.of(df.filter("split = 'train'"))
        validation_df = df.filter("split = 'validation'")
        fit_tasks = [
            partial(_fit_and_evaluate, train_set, build_stages(), validation_df)
            for build_stages in CLASSIFIERS.values()
        ]
        usable_count, *results = run_concurrently(
            deployment.spark, [df.count, *fit_tasks]
        )
    best_model, _ = max(results, key=lambda result: result[1].correct)
    ModelStore(deployment.spark, deployment.path(BEST_CLASSIFIER)).save(best_model)
    report = [
        (name, usable_count, *metrics, metrics.accuracy)
        for name, (_, metrics) in zip(CLASSIFIERS, results)
    ]
    ddl = "model string, usable_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double"
    return create_literal_df(deployment.spark, report, ddl)


def quarterly_backtest(training_events: DataFrame) -> DataFrame:
    """For each quarter after the first, fit a tree on all earlier quarters and evaluate it on that quarter."""
    spark = training_events.sparkSession
    quarter = trunc(to_date("event_time"), "quarter")

    def backtest(df: DataFrame, start: date, train_count: int) -> tuple:
        train_set = TrainingSet.of(df.filter(quarter < start.isoformat()))
        _, metrics = _fit_and_evaluate(
            train_set, decision_tree(), df.filter(quarter == start.isoformat())
        )
        return (
            start,
            train_count,
            metrics.rows,
            metrics.tp + metrics.fn,
            metrics.correct,
            metrics.accuracy,
        )

    with cached(usable_rows(training_events)) as usable_df:
        quarter_counts = dict(sorted(usable_df.groupBy(quarter).count().collect()))
        train_counts = zip(
            list(quarter_counts)[1:], accumulate(quarter_counts.values())
        )
        report = run_concurrently(
            spark,
            [
                partial(backtest, usable_df, start, count)
                for start, count in train_counts
            ],
        )
    ddl = (
        "quarter_start date, train_rows bigint, test_rows bigint, test_anomalies bigint, "
        "correct_rows bigint, accuracy double"
    )
    return create_literal_df(spark, report, ddl)


def _fit_and_evaluate(
    train_set: TrainingSet, stages: Stages, test: DataFrame
) -> tuple[PipelineModel, Confusion]:
    model = train_set.fit(stages)
    return model, Confusion.of(with_prediction(test, model))


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the tree's depth by three-fold cross-validation."""
    return tune_depth(Deployment.scratch(spark, data_dir, TRAINING_EVENTS))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the decision tree with other classifiers on the same validation set."""
    return pick_classifier(Deployment.scratch(spark, data_dir, TRAINING_EVENTS))


def backtest_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest that mirrors production use: train on past data, then predict the next quarter."""
    return quarterly_backtest(read_table(spark, data_dir, TRAINING_EVENTS))
