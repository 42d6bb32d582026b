"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from claimsieve import cli
from claimsieve.catalog import JOBS
from tests.support import VALID_CODES, make_worklist_entry, line, write_tables


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_all_jobs(capsys):
    assert cli.main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_run_passes_parameters_to_job_and_saves_result(tmp_path):
    data_dir = write_tables(
        tmp_path / "in", claim_lines=[line(process_id="1"), line(process_id="2")]
    )
    options = [
        "--set",
        "health_plan=PlanA",
        "--set",
        "process_id=2",
        "--save",
        str(tmp_path / "result"),
    ]
    assert cli.main(["run", "staged_claims", "--source", data_dir, *options]) == 0
    assert pq.read_table(tmp_path / "result")["process_id"].to_pylist() == ["2"]


@pytest.mark.parametrize(
    ("job", "service_code", "exit_code"),
    [
        (["run_worklist"], "?", cli.EXIT_BATCH_FAILED),
        (
            [
                "run_single_batch",
                "--set",
                "health_plan=PlanA",
                "--set",
                "process_id=P1",
            ],
            "99213",
            0,
        ),
    ],
)
def test_exit_code_reflects_batch_status(tmp_path, job, service_code, exit_code):
    tables = {
        "claim_lines": [line(service_code=service_code)],
        "worklist": [make_worklist_entry(1, "P1")],
        **VALID_CODES,
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    assert (
        cli.main(["run", *job, "--source", data_dir, "--output", str(tmp_path / "out")])
        == exit_code
    )


def test_describe_prints_job_parameters(capsys):
    assert cli.main(["describe", "profile_drift"]) == 0
    assert "baseline_batches: int = 5" in capsys.readouterr().out


def test_rejects_unknown_parameter(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "null_checks", "--source", "anywhere", "--set", "threshold=3"])
    assert "no parameters" in capsys.readouterr().err
