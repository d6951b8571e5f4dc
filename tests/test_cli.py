"""Tests for settings files and the CLI."""

import inspect
import signal

import pytest

from tests.odd_tables import odd
from tests.support import append_parquet_file, at, event, collect_sorted_rows
from wardwatch import catalog, cli
from wardwatch.deployment import Deployment
from wardwatch.schemas import HEALTH_EVENTS, MODEL_NODES, PREDICTIONS
from wardwatch.settings import Settings


@pytest.fixture
def wardwatch(spark, monkeypatch):
    """Yield a CLI runner that uses the test Spark session."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    original_handlers = {
        signum: signal.getsignal(signum) for signum in (signal.SIGINT, signal.SIGTERM)
    }
    yield lambda *args: cli.main([str(arg) for arg in args])
    for signum, handler in original_handlers.items():
        signal.signal(signum, handler)


@pytest.fixture
def settings_file(tmp_path, inbox):
    tables = {
        HEALTH_EVENTS: [event(1, at(hours=-1)), event(2, severity="high")],
        **odd(MODEL_NODES),
    }
    for schema, rows in tables.items():
        append_parquet_file(inbox, schema, rows)
    path = tmp_path / "settings.toml"
    inputs = [f'{schema.name} = "{inbox}/{schema.name}.parquet"' for schema in tables]
    path.write_text("\n".join([f'output_dir = "{tmp_path}/out"', "[inputs]", *inputs]))
    return path


def test_jobs_and_services_use_configured_tables(spark, wardwatch, settings_file):
    deployment = Deployment(spark, Settings.from_file(settings_file))
    wardwatch(
        "run", "score-recent", "--settings", settings_file, "--run-time", at(minutes=5)
    )
    assert collect_sorted_rows(deployment.read(PREDICTIONS)) == [(2, 1, 7)]
    wardwatch("serve", "scoring", "live-counts", "--settings", settings_file, "--drain")
    assert collect_sorted_rows(deployment.read(PREDICTIONS)) == [(1, 0, 7), (2, 1, 7)]
    assert spark.streams.active == []


def test_service_stops_on_sigterm_and_resumes_on_restart(
    spark, wardwatch, settings_file, monkeypatch
):
    def start_and_terminate(deployment):
        service = catalog.SERVICES["scoring"](deployment)
        signal.raise_signal(signal.SIGTERM)
        return service

    monkeypatch.setitem(catalog.SERVICES, "terminated", start_and_terminate)
    wardwatch("serve", "terminated", "--settings", settings_file)
    assert spark.streams.active == []
    wardwatch("serve", "scoring", "--settings", settings_file, "--drain")
    assert collect_sorted_rows(
        Deployment(spark, Settings.from_file(settings_file)).read(PREDICTIONS)
    ) == [(1, 0, 7), (2, 1, 7)]


def test_report_reads_input_and_output_tables(
    spark, wardwatch, settings_file, tmp_path
):
    wardwatch("run", "score-unscored", "--settings", settings_file)
    wardwatch(
        "report",
        "anomaly-rates",
        "--settings",
        settings_file,
        "--output",
        tmp_path / "report",
    )
    rates = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report"))
    assert rates == [("Paris", "high", 1, 1, 1, 1.0), ("Paris", "low", 1, 1, 0, 0.0)]


def test_trial_run_does_not_modify_data_directory(
    wardwatch, settings_file, inbox, capsys
):
    files_before = set(inbox.rglob("*"))
    wardwatch("run", "dashboard", "--data", inbox)
    assert "Paris" in capsys.readouterr().out
    assert set(inbox.rglob("*")) == files_before
    with pytest.raises(FileNotFoundError):
        wardwatch("run", "dashboard", "--data", inbox / "misspelled")


def test_required_report_parameters_match_registered_inputs():
    for report in catalog.REPORTS.values():
        for parameter in inspect.signature(report).parameters.values():
            assert (parameter.name in catalog.REPORT_INPUTS) == (
                parameter.default is parameter.empty
            ), report


def test_list_describes_all_jobs_services_and_reports(wardwatch, capsys):
    wardwatch("list")
    listed_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if len(line.split()) > 3
    ]
    assert listed_names == [*catalog.JOBS, *catalog.SERVICES, *catalog.REPORTS]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('interval = "1 second"', "must set output_dir"),
        ('output_dir = "out"\nintervall = "1 second"', "intervall"),
        ('output_dir = "out"\n[inputs]\nhealth_event = "events"', "health_event"),
        (
            'output_dir = "out"\n[database]\nuser = "${WARDWATCH_UNSET}"',
            "WARDWATCH_UNSET",
        ),
    ],
)
def test_invalid_settings_raise_descriptive_error(tmp_path, text, complaint):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        Settings.from_file(str(tmp_path / "settings.toml"))


def test_secrets_are_read_from_environment_and_excluded_from_repr(
    tmp_path, monkeypatch
):
    # Dummy password for this test.
    monkeypatch.setenv("DB_PASSWORD", "not-a-secret")
    path = tmp_path / "settings.toml"
    path.write_text(
        'output_dir = "out"\n[database]\npassword = "${DB_PASSWORD}"\nbatchsize = 5'
    )
    settings = Settings.from_file(str(path))
    assert settings.database == {"password": "not-a-secret", "batchsize": "5"}
    assert "not-a-secret" not in repr(settings)
