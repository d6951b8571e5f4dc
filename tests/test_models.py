"""Model training, persistence, selection and deployment, evaluated on held-out data."""

from collections import Counter
from datetime import date

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler

from tests.odd_tables import EDGE_CASE_ROWS, odd
from tests.support import (
    append_parquet_file,
    at,
    event,
    create_df,
    collect_sorted_rows,
    run_sql,
    stopped_at,
)
from wardwatch.deployment import Deployment
from wardwatch.models.depths import confusion_by_depth
from wardwatch.models.features import (
    CALENDAR_FEATURES,
    CATEGORICAL_FEATURES,
    PIPELINE_COLUMN_NAMES,
    usable_rows,
    with_split,
)
from wardwatch.models.fitting import (
    MAX_BINS,
    TrainingSet,
    to_pipeline_input,
    decision_tree,
    random_forest,
    with_prediction,
)
from wardwatch.models.metrics import Confusion
from wardwatch.models.store import ModelStore
from wardwatch.plans import model_selection, scoring, training, training_data
from wardwatch.plans.training_sql import (
    SETTLED_LABELS,
    USABLE_ROWS_BY_LABEL,
    USABLE_ROWS_BY_QUARTER,
)
from wardwatch.schemas import (
    HEALTH_EVENTS,
    MODEL_NODES,
    PREDICTIONS,
    TRAINING_EVENTS,
    TRAINING_LINES,
    UNDATED_EVENTS,
)
from wardwatch.sources.tables import read_table
from wardwatch.streaming import retraining
from wardwatch.streaming.service import await_all


def _make_training_rows(anomalous_severity: str, row_ids: range) -> list[tuple]:
    """Build labelled training rows in which only the given severity is anomalous."""
    severities = {row_id: ("low", "high")[row_id % 2] for row_id in row_ids}
    return [
        (
            row_id,
            "vaccination",
            str(at(hours=row_id)),
            "Paris",
            severity,
            None,
            int(severity == anomalous_severity),
        )
        for row_id, severity in severities.items()
    ]


def _count_usable_rows(data_dir) -> int:
    return sum(
        row_count
        for _, row_count in collect_sorted_rows(run_sql(data_dir, USABLE_ROWS_BY_LABEL))
    )


def test_trained_tree_is_accurate_on_validation_split(spark, medium_dir, caplog):
    deployment = Deployment.scratch(spark, medium_dir, TRAINING_LINES)
    with caplog.at_level("INFO", "wardwatch"):
        scored_lines = training.train(deployment)
    confusion = Confusion.of(scored_lines.filter("split = 'validation'"))
    assert confusion.accuracy > 0.95
    assert f"validation accuracy {confusion.accuracy}" in caplog.text
    total_lines = training_data.load_training_csv(spark, medium_dir).count()
    assert (
        scored_lines.count() + deployment.read(training_data.REJECTED_LINES).count()
        == total_lines
    )


def test_confusion_matrix_counts_every_usable_row(spark, medium_dir):
    deployment = Deployment.scratch(spark, medium_dir, TRAINING_EVENTS)
    cells = training.evaluate(deployment).collect()
    assert len(cells) == 8
    for label, row_count in collect_sorted_rows(
        run_sql(medium_dir, USABLE_ROWS_BY_LABEL)
    ):
        assert {cell.label_rows for cell in cells if cell.label == label} == {row_count}
        assert sum(cell.row_count for cell in cells if cell.label == label) == row_count
    confusion = Confusion.of(deployment.read(training.VALIDATION_PREDICTIONS))
    assert {cell.accuracy for cell in cells if cell.split == "validation"} == {
        confusion.accuracy
    }
    assert confusion.accuracy > 0.95


def test_rescored_events_match_dominant_training_label(spark, medium_dir):
    predictions = dict(
        collect_sorted_rows(training.retrain_and_rescore_events(spark, medium_dir))
    )
    outcomes = Counter(
        (label, predictions.get(id_))
        for id_, label in collect_sorted_rows(run_sql(medium_dir, SETTLED_LABELS))
    )
    for label in (0, 1):
        assert (
            outcomes[label, label]
            >= 0.85 * (outcomes[label, 0] + outcomes[label, 1])
            > 0
        )


def test_rare_unseen_and_null_values_share_one_bin(spark):
    frequent_values = [f"phrase {number}" for number in range(MAX_BINS - 1)]
    details = [*frequent_values * 3, *(f"note {number}" for number in range(200))]
    rows = [
        (0, "", str(at()), None, "low", text, int(text not in frequent_values))
        for text in details
    ]
    train_set = TrainingSet.of(usable_rows(create_df(spark, TRAINING_EVENTS.ddl, rows)))
    assert sorted(
        train_set.vocabularies.labelsArray[CATEGORICAL_FEATURES.index("details")]
    ) == sorted(frequent_values)
    assert train_set.examples.count() == MAX_BINS

    events = [
        event(id_, details=text)
        for id_, text in enumerate(["phrase 5", "note 5", "never seen", None])
    ]
    scored = with_prediction(
        create_df(spark, HEALTH_EVENTS.ddl, events),
        train_set.fit(decision_tree()),
        "ingested_at",
    )
    assert collect_sorted_rows(scored.select("id", "prediction")) == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_published_feature_vectors_match_pipeline_encoding(spark, small_dir):
    rows = usable_rows(read_table(spark, small_dir, TRAINING_EVENTS))
    train_set = TrainingSet.of(rows)
    vocabulary = training_data.rank_categories(rows)
    ranked = collect_sorted_rows(
        vocabulary.select("feature", "category_index", "category")
    )
    labels = [
        tuple(value for feature, _, value in ranked if feature == name)[: MAX_BINS - 1]
        for name in CATEGORICAL_FEATURES
    ]
    assert list(map(tuple, train_set.vocabularies.labelsArray)) == labels
    assert train_set.examples.rdd.getNumPartitions() > 1

    events = read_table(spark, small_dir, HEALTH_EVENTS)
    model = train_set.fit(decision_tree())
    encoded = training_data.encode(
        events, vocabulary.filter(f"category_index < {MAX_BINS - 1}")
    )
    vector_predictions = model.stages[-1].transform(model.stages[1].transform(encoded))
    pipeline_predictions = with_prediction(
        events.filter("ingested_at IS NOT NULL"), model, "ingested_at"
    )
    assert collect_sorted_rows(
        vector_predictions.select("id", "prediction")
    ) == collect_sorted_rows(pipeline_predictions.select("id", "prediction"))


def test_training_requires_at_least_one_usable_row(deploy, inbox):
    deployment = deploy(
        {
            TRAINING_EVENTS: [(1, "a", "no time", "b", "c", "d", 1)],
            HEALTH_EVENTS: [event(1)],
        }
    )
    with pytest.raises(ValueError, match="no usable rows"):
        training.retrain_and_rescore(deployment)
    append_parquet_file(inbox, TRAINING_EVENTS, _make_training_rows("low", range(1)))
    assert collect_sorted_rows(
        training.retrain_and_rescore(deployment).select("id", "is_anomaly")
    ) == [(1, 1)]


def test_deployed_tree_matches_pipeline_predictions(deploy, inbox):
    deployment = deploy(odd(TRAINING_EVENTS, HEALTH_EVENTS, MODEL_NODES))
    pipeline_predictions = collect_sorted_rows(
        training.retrain_and_rescore(deployment).select("id", "is_anomaly")
    )
    assert {flag for _, flag in pipeline_predictions} == {0, 1}
    assert len(pipeline_predictions) + deployment.read(UNDATED_EVENTS).count() == len(
        EDGE_CASE_ROWS[HEALTH_EVENTS]
    )
    rejected_count = deployment.read(training.REJECTED_TRAINING_EVENTS).count()
    assert _count_usable_rows(inbox) + rejected_count == len(
        EDGE_CASE_ROWS[TRAINING_EVENTS]
    )

    training.deploy_model(deployment)
    tree_predictions = scoring.rescore_all(deployment).select(
        "id", "is_anomaly", "model_version"
    )
    assert collect_sorted_rows(tree_predictions) == [
        (*row, 8) for row in pipeline_predictions
    ]


def test_pipeline_saved_by_plain_mllib_can_be_deployed(spark, deploy, tmp_path):
    deployment = deploy(odd(TRAINING_EVENTS), model_dir=str(tmp_path / "pipeline"))
    rows = usable_rows(deployment.read(TRAINING_EVENTS))
    indexers = [
        StringIndexer(
            inputCol=PIPELINE_COLUMN_NAMES[name],
            outputCol=f"{name}_no",
            handleInvalid="keep",
        )
        for name in CATEGORICAL_FEATURES
    ]
    feature_columns = [f"{name}_no" for name in CATEGORICAL_FEATURES] + [
        PIPELINE_COLUMN_NAMES[name] for name in CALENDAR_FEATURES
    ]
    stages = [
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        DecisionTreeClassifier(labelCol="is_anomaly"),
    ]
    low_cardinality_df = rows.filter("details IS NULL OR details NOT LIKE 'note%'")
    model = Pipeline(stages=indexers + stages).fit(
        to_pipeline_input(low_cardinality_df, "event_time")
    )
    model.save(deployment.model_dir)

    training.deploy_model(deployment)
    flag = scoring.deployed_tree(deployment).flag("event_time")
    assert set(
        collect_sorted_rows(with_prediction(rows, model).select("prediction", flag))
    ) == {(0, 0), (1, 1)}


def test_random_forest_cannot_be_deployed(spark, deploy):
    deployment = deploy({TRAINING_EVENTS: _make_training_rows("high", range(20))})
    forest = TrainingSet.of(usable_rows(deployment.read(TRAINING_EVENTS))).fit(
        random_forest()
    )
    ModelStore(spark, deployment.model_dir).save(forest)
    with pytest.raises(ValueError, match="RandomForest"):
        training.deploy_model(deployment)


def test_save_replaces_model_atomically(spark, tmp_path):
    train_set = TrainingSet.of(
        usable_rows(
            create_df(
                spark, TRAINING_EVENTS.ddl, _make_training_rows("high", range(20))
            )
        )
    )
    old_model, new_model = (train_set.fit(decision_tree(depth)) for depth in (0, 1))
    store = ModelStore(spark, str(tmp_path / "model"))
    store.save(old_model)
    with stopped_at("model"):
        store.save(new_model)
    assert store.load().stages[-1].depth == 0
    store.save(new_model)
    assert store.load().stages[-1].depth == 1


def test_truncated_deep_tree_matches_shallow_tree_confusion_matrix(spark, small_dir):
    rows = with_split(
        usable_rows(read_table(spark, small_dir, TRAINING_EVENTS)), TRAINING_EVENTS.key
    )
    train_set = TrainingSet.of(rows.filter("split = 'train'"))
    validation_df = rows.filter("split = 'validation'")
    models = {depth: train_set.fit(decision_tree(depth)) for depth in (1, 3, 8)}
    expected = {
        depth: Confusion.of(with_prediction(validation_df, model))
        for depth, model in models.items()
    }
    assert confusion_by_depth(models[8], validation_df, list(models)) == expected


def test_tuning_saves_most_accurate_depth(spark, medium_dir):
    deployment = Deployment.scratch(spark, medium_dir, TRAINING_EVENTS)
    trials = sorted(model_selection.tune_depth(deployment).collect())
    assert [trial.max_depth for trial in trials] == [3, 5, 10, 15]
    assert {trial.tested_rows for trial in trials} == {_count_usable_rows(medium_dir)}
    best = max(trials, key=lambda trial: trial.accuracy)
    assert [trial for trial in trials if trial.chosen] == [best]
    assert best.accuracy > 0.95
    assert (
        ModelStore(spark, deployment.model_dir).load().stages[-1].getMaxDepth()
        == best.max_depth
    )


def test_all_classifiers_beat_majority_baseline_and_best_is_saved(spark, medium_dir):
    deployment = Deployment.scratch(spark, medium_dir, TRAINING_EVENTS, TRAINING_LINES)
    training.train(deployment)
    trials = {
        trial.model: trial
        for trial in model_selection.pick_classifier(deployment).collect()
    }
    assert (
        len({(trial.tp + trial.fn, trial.fp + trial.tn) for trial in trials.values()})
        == 1
    )
    baseline = trials.pop("majority")
    assert (baseline.tp, baseline.fp, baseline.usable_rows) == (
        0,
        0,
        _count_usable_rows(medium_dir),
    )
    assert min(trial.accuracy for trial in trials.values()) > baseline.accuracy
    assert trials["decision_tree"].accuracy > 0.95

    validation_df = with_split(
        usable_rows(deployment.read(TRAINING_EVENTS)), TRAINING_EVENTS.key
    ).filter("split = 'validation'")
    predictions = with_prediction(
        validation_df,
        ModelStore(spark, deployment.path(model_selection.BEST_CLASSIFIER)).load(),
    )
    assert Confusion.of(predictions).accuracy == max(
        trial.accuracy for trial in trials.values()
    )
    assert not training.deploy_model(deployment).isEmpty()


def test_backtest_trains_on_all_preceding_quarters(spark, medium_dir):
    quarters = collect_sorted_rows(run_sql(medium_dir, USABLE_ROWS_BY_QUARTER))
    trials = sorted(model_selection.backtest_by_quarter(spark, medium_dir).collect())
    assert [
        (trial.quarter_start, trial.test_rows, trial.test_anomalies) for trial in trials
    ] == quarters[1:]
    for trial in trials:
        assert trial.train_rows == sum(
            row_count for start, row_count, _ in quarters if start < trial.quarter_start
        )
    assert (
        min(
            trial.accuracy
            for trial in trials
            if trial.train_rows >= 5000 and trial.test_rows >= 400
        )
        > 0.93
    )


def test_backtest_does_not_leak_future_labels(spark):
    rows = _make_training_rows("high", range(40)) + _make_training_rows(
        "low", range(1000, 1400)
    )
    backtest = model_selection.quarterly_backtest(
        create_df(spark, TRAINING_EVENTS.ddl, rows)
    )
    assert collect_sorted_rows(backtest) == [(date(2025, 1, 1), 40, 400, 200, 0, 0.0)]


def test_streaming_scorer_switches_only_to_better_model(deploy, inbox):
    tables = {
        TRAINING_EVENTS: _make_training_rows("high", range(60)),
        HEALTH_EVENTS: [event(1, severity="high")],
    }
    deployment = deploy(tables, drain=False, scoring_interval="100 milliseconds")
    trainer, scorer = retraining.start_self_updating_scoring(deployment)
    try:
        scorer.processAllAvailable()
        for id_, training_rows in {
            2: _make_training_rows("high", range(60, 90)),
            3: _make_training_rows("low", range(100, 700)),
        }.items():
            append_parquet_file(inbox, TRAINING_EVENTS, training_rows)
            trainer.processAllAvailable()
            append_parquet_file(
                inbox, HEALTH_EVENTS, [event(id_, at(days=20), severity="high")]
            )
            scorer.processAllAvailable()
    finally:
        trainer.stop()
        scorer.stop()
    assert collect_sorted_rows(deployment.read(PREDICTIONS)) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 2),
    ]
    assert collect_sorted_rows(
        deployment.read(retraining.MODEL_TRIALS).select("promoted_version")
    ) == [(None,), (1,), (2,)]


def test_interrupted_retraining_promotes_model_once_and_skips_small_increments(
    deploy, inbox
):
    deployment = deploy(odd(TRAINING_EVENTS, HEALTH_EVENTS))
    with stopped_at(MODEL_NODES.name):
        await_all(retraining.start_retraining(deployment))
    await_all(*retraining.start_self_updating_scoring(deployment))
    version_counts = Counter(
        collect_sorted_rows(deployment.read(PREDICTIONS).select("model_version"))
    )
    assert version_counts == {
        (1,): sum(row[-1] is not None for row in EDGE_CASE_ROWS[HEALTH_EVENTS])
    }
    append_parquet_file(
        inbox, TRAINING_EVENTS, _make_training_rows("low", range(5000, 5010))
    )
    await_all(retraining.start_retraining(deployment))
    assert deployment.read(retraining.MODEL_TRIALS).count() == 1
