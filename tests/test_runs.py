"""Test the state of output tables after a run, a rerun and an interrupted run."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException

from claimsieve import Logs, NullCheck, Runner, StoredTable
from claimsieve.crosscheck import get_expected_sql
from claimsieve.plans import declared, history, loading, runs, upkeep
from claimsieve.sources.inputs import read_claims
from tests.support import (
    VALID_CODES,
    add_file,
    assert_matches_sql,
    to_multiset,
    create_claims_df,
    make_worklist_entry,
    line,
    query,
    to_records,
    write_tables,
)

MEMBER_CHECK = NullCheck(name="member", columns=["member_id"], threshold=0)


@pytest.fixture
def queue(tmp_path):
    lines = [line(), line(process_id="P2", member_id=None), line(process_id="P3")]
    entries = [
        make_worklist_entry(1, "P2"),
        make_worklist_entry(2, "P1"),
        make_worklist_entry(3, "P2"),
        make_worklist_entry(4, "no lines"),
    ]
    return write_tables(
        tmp_path / "in", claim_lines=lines, worklist=entries, **VALID_CODES
    )


def create_small_runner(
    spark, data_dir, output_dir, checks=(MEMBER_CHECK,), columns=("member_id",)
):
    return Runner(
        read_claims(spark, data_dir),
        Logs(spark, str(output_dir), data_dir),
        checks,
        columns,
    )


def collect_log_rows(logs):
    run_log_df = logs.run_log.read().drop("run_start_time", "run_end_time")
    log_dfs = (
        logs.summary_log.read(),
        logs.failure_detail.read(),
        run_log_df,
        logs.worklist.read(),
    )
    return [to_multiset(df) for df in log_dfs]


def test_run_updates_all_four_tables(spark, odd_data, tmp_path):
    runs.run_worklist(spark, odd_data, str(tmp_path))
    run_log_sql = f"SELECT * EXCLUDE (run_start_time, run_end_time) FROM ({get_expected_sql(runs.run_log_append)})"
    statements = [
        get_expected_sql(runs.summary_log_upsert),
        get_expected_sql(runs.failure_detail_upsert),
        run_log_sql,
        get_expected_sql(runs.worklist_close),
    ]
    assert collect_log_rows(Logs(spark, str(tmp_path))) == [
        to_multiset(query(odd_data, sql)) for sql in statements
    ]


def test_restart_after_any_interruption_matches_uninterrupted_run(
    spark, queue, tmp_path, monkeypatch
):
    baseline_runner = create_small_runner(spark, queue, tmp_path / "whole")
    baseline_runner.run_worklist()

    # Each attempt fails one write later than the previous one; the final run also completes the second wave of batches.
    original_write = StoredTable._write
    for failing_table in ("failure_detail", "run_log", "worklist"):

        def write_or_interrupt(table, *args, failing_table=failing_table, **kwargs):
            if table.path.endswith(failing_table):
                raise KeyboardInterrupt
            return original_write(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(StoredTable, "_write", write_or_interrupt)
            create_small_runner(spark, queue, tmp_path / "stopped").run_worklist()

    restarted_runner = create_small_runner(spark, queue, tmp_path / "stopped")
    assert sorted(
        row.entry_id
        for row in restarted_runner.run_worklist(batches_per_wave=2).collect()
    ) == [1, 2, 3, 4]
    assert collect_log_rows(restarted_runner.logs) == collect_log_rows(
        baseline_runner.logs
    )
    assert (
        create_small_runner(spark, queue, tmp_path / "stopped").run_worklist().isEmpty()
    )


def test_next_run_processes_new_source_entries(spark, queue, tmp_path):
    output_dir = str(tmp_path / "out")
    create_small_runner(spark, queue, output_dir).run_worklist()
    # Requeueing assigns ID 5 to P3, which collides with the ID of the next source entry.
    runs.requeue_batches(spark, queue, output_dir)
    add_file(queue, "worklist", [make_worklist_entry(5, "P1")])

    outcomes_df = create_small_runner(spark, queue, output_dir).run_worklist()
    assert to_multiset(outcomes_df.select("entry_id", "process_id")) == {
        (5, "P3"): 1,
        (6, "P1"): 1,
    }
    entries_df = upkeep.export_table(spark, queue, output_dir, "worklist")
    assert to_multiset(entries_df.select("entry_id", "is_active")) == {
        (entry_id, 0): 1 for entry_id in range(1, 7)
    }


def test_source_active_flag_change_requeues_or_cancels_entry_once(spark, tmp_path):
    def create_runner_with_flags(name, *flags):
        entries = [
            make_worklist_entry(i, f"P{i}") | {"is_active": flag}
            for i, flag in enumerate(flags)
        ]
        return create_small_runner(
            spark, write_tables(tmp_path / name, worklist=entries), tmp_path / "out"
        )

    first_runner = create_runner_with_flags("given", 1, 1, 0)
    first_runner.run(first_runner.active_entries().filter("entry_id = 0"))
    second_runner = create_runner_with_flags("edited", 1, 0, 1)
    assert [row.entry_id for row in second_runner.active_entries().collect()] == [2]
    assert [row.entry_id for row in second_runner.run_worklist().collect()] == [2]
    assert second_runner.run_worklist().isEmpty()


def test_unclosed_run_keeps_its_log_row_when_another_batch_runs(
    spark, queue, tmp_path, monkeypatch
):
    runner = create_small_runner(spark, queue, tmp_path / "out")
    entries_df, _ = runner.pin_active_entries()
    with monkeypatch.context() as patch:
        patch.setattr(Runner, "close", lambda *_: None)
        runner.run(entries_df.filter("process_id = 'P1'"))
    runner.run(entries_df.filter("entry_id = 1"))
    assert to_multiset(runner.logs.run_log.read().select("process_id")) == {
        ("P1",): 1,
        ("P2",): 1,
    }


def test_log_writing_jobs_can_share_output_directory(spark, odd_data, tmp_path):
    for job in (
        runs.failure_detail_of_run,
        runs.failure_detail_upsert,
        runs.validate_active_batches,
    ):
        assert_matches_sql(job(spark, odd_data, str(tmp_path)), job, odd_data)
    for job in (
        runs.profile_active_batches,
        runs.summary_log_upsert,
        declared.log_declared_rules,
        runs.run_worklist,
    ):
        assert_matches_sql(job(spark, odd_data, str(tmp_path)), job, odd_data)
    assert_matches_sql(
        runs.worklist_close(spark, odd_data, str(tmp_path)),
        runs.worklist_close,
        odd_data,
    )
    details_df = (
        Logs(spark, str(tmp_path))
        .failure_detail.read()
        .filter("model_name != 'declared_rules'")
    )
    assert_matches_sql(details_df, runs.failure_detail_upsert, odd_data)


def test_reports_and_compaction_read_run_output(spark, queue, tmp_path):
    output_dir = str(tmp_path / "out")
    runner = create_small_runner(spark, queue, output_dir)
    runner.run_worklist()
    assert history.run_durations(spark, queue).isEmpty()
    # The batch that was queued twice produced duplicate rows, which the report counts as one run.
    assert to_multiset(
        history.run_durations(spark, queue, output_dir).select(
            "run_count", "validation_failures"
        )
    ) == {(3, 1): 1}
    assert history.log_reconciliation(spark, queue, output_dir).isEmpty()

    rows_before_compaction = collect_log_rows(runner.logs)
    unused_folders = [
        row.unused_folder
        for row in upkeep.compact_logs(spark, queue, output_dir).collect()
    ]
    # The run wrote the summary rows, the failure details and the closed worklist entries.
    assert len(unused_folders) == 3
    files_in_use = [
        path
        for name in Logs.TABLES
        for path in getattr(runner.logs, name).read().inputFiles()
    ]
    assert not [
        path for path in files_in_use for folder in unused_folders if folder in path
    ]
    assert collect_log_rows(runner.logs) == rows_before_compaction


def test_passing_rerun_removes_stale_failure_details(spark, queue, tmp_path):
    batch_df = spark.createDataFrame(
        [("PlanA", "P2")], "health_plan string, process_id string"
    )
    runner = create_small_runner(spark, queue, tmp_path / "out")
    runner.run(batch_df)
    assert runner.logs.failure_detail.read().count() == 1

    runner.lines = create_claims_df(spark, [line(process_id="P2")])
    runner.run(batch_df)
    assert runner.logs.failure_detail.read().isEmpty()
    assert to_multiset(runner.logs.summary_log.read().select("result_status")) == {
        ("PASS",): 1,
        (None,): 1,
    }
    assert to_multiset(runner.logs.run_log.read().select("validation_status")) == {
        ("FAIL",): 1,
        ("SUCCESS",): 1,
    }


def test_validation_continues_when_profiling_fails(spark, queue, tmp_path):
    outcomes_df = create_small_runner(
        spark, queue, tmp_path / "out", columns=["unknown"]
    ).run_worklist()
    statuses_df = outcomes_df.select("profiling_status", "validation_status")
    assert to_multiset(statuses_df) == {("FAIL", "FAIL"): 2, ("FAIL", "SUCCESS"): 2}


def test_check_on_unknown_column_fails_run_before_any_write(spark, queue, tmp_path):
    checks = [NullCheck(name="x", columns=["unknown"], threshold=0)]
    with pytest.raises(AnalysisException):
        create_small_runner(spark, queue, tmp_path / "out", checks).run_worklist()
    assert not (tmp_path / "out").exists()


def test_run_log_timestamps_default_to_system_clock(spark, queue):
    earliest_start = datetime.now(timezone.utc) - timedelta(seconds=1)
    for run in to_records(runs.run_log_append(spark, queue)):
        assert (
            earliest_start
            <= run["run_start_time"]
            <= run["run_end_time"]
            <= datetime.now(timezone.utc)
        )


def test_requeueing_is_idempotent(spark, queue, tmp_path):
    add_file(queue, "claim_lines", [line(process_id="P4")])
    output_dir = str(tmp_path / "out")
    assert runs.requeue_batches(spark, queue, output_dir).count() == 2
    assert runs.requeue_batches(spark, queue, output_dir).isEmpty()
    new_entries_df = Logs(spark, output_dir).worklist.read().filter("entry_id > 4")
    assert to_multiset(new_entries_df) == {
        (5, "PlanA", "P3", 1): 1,
        (6, "PlanA", "P4", 1): 1,
    }


def test_republishing_moves_corrected_line_out_of_quarantine(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for name, paid in (("broken", "N/A"), ("repaired", "80")):
        tables = {
            "claim_lines": [line(service_paid_amount=paid)],
            "worklist": [make_worklist_entry(1, "P1")],
            **VALID_CODES,
        }
        loading.publish_clean_claims(
            spark, write_tables(tmp_path / name, **tables), output_dir
        )
    (clean_row,) = to_records(
        upkeep.export_table(spark, str(tmp_path), output_dir, "clean")
    )
    assert clean_row.items() >= line(service_paid_amount="80", paid=80).items()
    assert upkeep.export_table(spark, str(tmp_path), output_dir, "quarantine").isEmpty()


def test_redelivered_file_replaces_previous_lines(spark, tmp_path):
    def make_delivery(day, text):
        file_metadata = {
            "file_name": "a.txt",
            "line_no": 2,
            "health_plan": "PlanA",
            "process_id": "P1",
        }
        return [
            {
                **file_metadata,
                "raw_text": text,
                "received_at": datetime(2025, 5, day, tzinfo=timezone.utc),
            }
        ]

    data_dir = write_tables(
        tmp_path / "in", claim_file_lines=make_delivery(1, "cut|short")
    )
    output_dir = str(tmp_path / "out")
    loading.load_claim_files(spark, data_dir, output_dir)
    quarantine = StoredTable(
        spark,
        f"{output_dir}/rejected_lines",
        loading.REJECTED_LINES_SCHEMA,
        ["file_name"],
    )
    assert to_multiset(quarantine.read().select("raw_text", "reject_reason")) == {
        ("cut|short", "field_count"): 1
    }

    add_file(data_dir, "claim_file_lines", make_delivery(2, "C9" + "|" * 17))
    assert to_multiset(
        loading.load_claim_files(spark, data_dir, output_dir).select("claim_number")
    ) == {("C9",): 1}
    assert quarantine.read().isEmpty()


def test_upsert_is_independent_of_load_order(spark, odd_data):
    lines_df = read_claims(spark, odd_data)
    table = loading.get_current_lines_table(spark)
    for load_filter in ("record_id >= 900", "record_id < 900", "record_id >= 0"):
        loading.upsert_staged_lines(table, lines_df.filter(load_filter))
    assert to_multiset(table.read()) == to_multiset(
        query(odd_data, get_expected_sql(loading.merge_current_claim_lines))
    )


def test_file_validation_matches_validation_of_loaded_lines(spark, odd_data, tmp_path):
    parsed_rows = query(
        odd_data, get_expected_sql(loading.load_claim_files)
    ).to_pylist()
    lines = [
        {**row, "record_id": 0} for row in parsed_rows if row["reject_reason"] is None
    ]
    codes = {name: query(odd_data, f"FROM {name}").to_pylist() for name in VALID_CODES}
    entries = [
        {**row, "entry_id": index, "is_active": 1} for index, row in enumerate(lines)
    ]
    staging_dir = write_tables(tmp_path, claim_lines=lines, worklist=entries, **codes)

    results_df = loading.validate_claim_files(spark, odd_data).drop("file_name")
    assert to_multiset(results_df) == to_multiset(
        query(staging_dir, get_expected_sql(runs.validate_active_batches)).select(
            results_df.columns
        )
    )
