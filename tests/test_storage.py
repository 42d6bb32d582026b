"""Tests for reading inputs and for table writes under failures and retries."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from claimsieve import Logs, StoredTable
from claimsieve.plans.batch_checks import null_checks
from claimsieve.plans.loading import staged_claims
from claimsieve.plans.profiles import profile_all_columns
from claimsieve.session import materialize, releasing_scratch, get_shared_dir
from claimsieve.sources import files, tables
from claimsieve.sources.inputs import (
    MissingColumnError,
    read_claims,
    read_table,
    stream_table,
)
from claimsieve.sources.schemas import INT, STRING, build_schema
from claimsieve.streaming.intake import stream_batch_deliveries
from tests.support import create_arrow_table, to_multiset, line, write_tables

SCHEMA = build_schema(key=STRING, value=INT)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    return StoredTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        seed=rows(("a", 1), ("a", 1), ("b", 2), (None, 3)),
    )


def test_replace_removes_all_rows_for_matching_keys_only(table, rows):
    snapshot_df = table.read()
    table.replace(rows((None, 4), ("c", 5), ("c", 6)), keys=rows(("b", None)))
    table.append(rows(("c", 7), ("b", 8)))
    assert to_multiset(table.read()) == {
        ("a", 1): 2,
        (None, 4): 1,
        ("c", 5): 1,
        ("c", 6): 1,
        ("c", 7): 1,
        ("b", 8): 1,
    }
    table.replace(rows(("c", 9)))
    assert to_multiset(table.read()) == {
        ("a", 1): 2,
        (None, 4): 1,
        ("c", 9): 1,
        ("b", 8): 1,
    }
    assert snapshot_df.count() == 4


def test_table_can_be_opened_by_path(spark, table, rows):
    with pytest.raises(ValueError, match="no table"):
        StoredTable.open(spark, table.path)
    table.replace(rows(("a", 5)))
    table.replace(rows())
    assert to_multiset(StoredTable.open(spark, table.path).read()) == {
        ("a", 5): 1,
        ("b", 2): 1,
        (None, 3): 1,
    }


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows(("b", 5)))
    rows_before = to_multiset(table.read())
    with pytest.raises(PySparkException, match="staged failure"):
        table.replace(
            rows(("a", 6), ("b", 7)).filter(
                assert_true(col("value") < 7, "staged failure").isNull()
            )
        )
    assert (
        to_multiset(StoredTable(spark, table.path, SCHEMA, ["key"]).read())
        == rows_before
    )


def test_append_with_same_label_overwrites_previous_append(table, rows):
    table.append(rows(("x", 1)), "load.1")
    table.append(rows(("y", 2)), "load.2")
    table.append(rows(("x", 1), ("z", 3)), "load.1")
    assert to_multiset(table.read().filter("key > 'b'")) == {
        ("x", 1): 1,
        ("y", 2): 1,
        ("z", 3): 1,
    }
    assert table.labels() == {"load.1", "load.2"}


def test_small_writes_read_and_rewrite_only_affected_bucket(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_BUCKET", 3)
    table.replace(rows(("a", 4)))
    table.compact()
    other_bucket_files = set(table.read_matching(rows(("a", 0))).inputFiles())
    for value in range(9):
        table.replace(rows(("b", value)))

    updated_df = table.read_matching(rows(("b", 0)))
    assert to_multiset(updated_df) == {("b", 8): 1}
    assert (
        len(
            {
                Path(path).parent
                for path in updated_df.inputFiles()
                if table.path in path
            }
        )
        <= 3
    )
    other_bucket_files = {path for path in other_bucket_files if table.path in path}
    assert (
        other_bucket_files
        and other_bucket_files.isdisjoint(updated_df.inputFiles())
        and other_bucket_files < set(table.read().inputFiles())
    )
    assert to_multiset(table.read()) == {("a", 4): 1, ("b", 8): 1, (None, 3): 1}
    assert {Path(folder).exists() for folder in table.unused_folders()} == {True}


def test_appends_are_compacted_once_and_can_still_be_retried(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_BUCKET", 3)
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for value in (0, 1, 2, 3, 4, 5, 5, 6):
        table.append(rows(("a", value)), f"load-{value}")
    assert to_multiset(table.read()) == {("a", value): 1 for value in range(7)}
    assert len({Path(path).parent for path in table.read().inputFiles()}) < 7


def test_published_view_reflects_every_write(spark, table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_BUCKET", 2)
    table.publish("published.pairs")
    assert to_multiset(spark.sql("SELECT * FROM published.pairs")) == {
        ("a", 1): 2,
        ("b", 2): 1,
        (None, 3): 1,
    }
    for value in (5, 6):
        StoredTable.open(spark, table.path).replace(
            rows((None, value)), keys=rows(("a", None))
        )
        assert to_multiset(spark.sql("SELECT * FROM published.pairs")) == {
            ("b", 2): 1,
            (None, value): 1,
        }

    StoredTable(spark, f"{table.path}/empty", SCHEMA).publish("published.nothing")
    assert (
        spark.table("published.nothing").dtypes == rows().dtypes
        and spark.table("published.nothing").isEmpty()
    )


def test_releasing_scratch_deletes_only_dirs_created_in_context(spark, rows):
    outer_df = materialize(rows(("a", 1)))
    with releasing_scratch(spark):
        inner_files = materialize(outer_df).inputFiles()
    assert inner_files and not any(files.exists(spark, path) for path in inner_files)
    assert outer_df.count() == 1


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_read_raises_on_missing_schema_column(spark, tmp_path, read):
    pq.write_table(
        create_arrow_table("claim_lines", [line()]).drop(["bill_type"]),
        tmp_path / "claim_lines.parquet",
    )
    with pytest.raises(MissingColumnError, match="bill_type"):
        read(spark, str(tmp_path), "claim_lines")


def test_logs_start_empty_when_missing_from_source(spark, tmp_path):
    assert Logs(spark, source=str(tmp_path)).summary_log.read().isEmpty()


def test_extra_claim_columns_pass_through_staging(spark, tmp_path):
    lines = (
        create_arrow_table("claim_lines", [line()])
        .append_column("provider_id", [["X1"]])
        .append_column("paid", [["yes"]])
    )
    pq.write_table(lines, tmp_path / "claim_lines.parquet")
    assert staged_claims(spark, str(tmp_path), process_id="P1").first()[-2:] == (
        "X1",
        "yes",
    )
    assert read_claims(spark, str(tmp_path))["paid", "stored_paid"].first() == (
        80,
        "yes",
    )
    assert profile_all_columns(spark, str(tmp_path)).count() == 26


def test_staging_applies_optional_plan_and_process_filters(spark, tmp_path):
    lines = [
        line(),
        line(process_id="P2"),
        line(health_plan="plana"),
        line(health_plan="plana", process_id="P3"),
    ]
    data_dir = write_tables(tmp_path, claim_lines=lines)
    filters = [("PlanA", None), ("", "P1"), ("PlanA", "P2"), (None, "")]
    assert [
        staged_claims(spark, data_dir, *filter_args).count() for filter_args in filters
    ] == [2, 2, 1, 4]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
