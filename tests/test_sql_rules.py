"""Tests for running custom SQL rules across multiple batches and for handling rule errors."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from claimsieve import Logs, NullCheck, PredicateCheck, QueryCheck, Runner, validate
from claimsieve.operators import containment
from claimsieve.plans import batch_checks
from claimsieve.sources.inputs import read_claims
from claimsieve.sources.schemas import BATCH_SCHEMA
from tests.support import (
    to_multiset,
    create_claims_df,
    make_worklist_entry,
    line,
    write_tables,
)

# (claim number, line number, paid amount) per batch. Each rule's counts change if rows leak across batches.
LINES = {
    "P1": [("A", 1, 10), ("A", 2, 30), ("B", 2, 50)],
    "P2": [("B", 1, 100), ("A", 2, 300)],
    "P3": [("A", 3, None)],
}

RULES = {
    "scalar": (
        "SELECT * FROM {lines} WHERE paid > (SELECT avg(paid) FROM {lines})",
        [1, 1, 0],
    ),
    "empty count": (
        "SELECT * FROM {lines} WHERE (SELECT count(*) FROM {lines} WHERE line_number = 1) = 0",
        [0, 0, 1],
    ),
    "in": (
        "FROM {lines} WHERE claim_number IN (SELECT claim_number FROM {lines} WHERE line_number = 1)",
        [2, 1, 0],
    ),
    "not in": (
        "FROM {lines} WHERE line_number + 1 NOT IN (SELECT line_number FROM {lines})",
        [2, 1, 1],
    ),
    "not exists": (
        """FROM {lines} a WHERE NOT EXISTS (
               SELECT 1 FROM {lines} b WHERE b.claim_number = a.claim_number AND b.line_number = 1)""",
        [1, 1, 1],
    ),
    "two levels": (
        """FROM {lines} WHERE claim_number IN (
               SELECT claim_number FROM {lines} WHERE paid = (SELECT min(paid) FROM {lines}))""",
        [2, 1, 0],
    ),
    "anti join": (
        """FROM {lines} a LEFT ANTI JOIN {lines} AS b
           ON left(b.claim_number, 9) = a.claim_number AND b.line_number = 1 OR b.paid > 200 OR b.remark = ') where'
           WHERE a.record_id = 1""",
        [1, 0, 1],
    ),
    "join using": (
        "FROM {lines} a LEFT JOIN {lines} b USING (claim_number)",
        [5, 2, 1],
    ),
    "outer join to a query": (
        """FROM {lines} a LEFT JOIN (SELECT claim_number, min(line_number) AS least FROM {lines} GROUP BY 1) b
           ON a.claim_number = b.claim_number AND b.least = 1 WHERE b.least IS NULL""",
        [1, 1, 1],
    ),
    "anti join to a query": (
        """FROM {lines} a ANTI JOIN (SELECT claim_number FROM {lines} WHERE line_number = 1) b
           ON a.claim_number = b.claim_number WHERE a.record_id = 1""",
        [1, 1, 1],
    ),
    "semi join to a query": (
        "FROM {lines} LEFT SEMI JOIN (SELECT claim_number c FROM {lines} WHERE line_number = 1) ON claim_number = c",
        [2, 1, 0],
    ),
    "batch by batch": (
        "SELECT 1 FROM {lines} a FULL JOIN {lines} b ON a.line_number = b.line_number + 1",
        [5, 3, 2],
    ),
    "having": (
        "SELECT claim_number FROM {lines} GROUP BY 1 HAVING 2 * count(*) > (SELECT count(*) FROM {lines})",
        [1, 0, 1],
    ),
}


def build_sql_check(name, query):
    return QueryCheck(
        name=name,
        query=f"SELECT * {query}" if query.startswith("FROM") else query,
        threshold=0,
    )


@pytest.mark.parametrize("name", RULES)
def test_every_lines_reference_is_scoped_to_one_batch(spark, tmp_path, caplog, name):
    (query, expected_counts), num_copies = RULES[name], (
        1 if name == "batch by batch" else 400
    )
    rows = [
        line(
            process_id=f"{process_id}/{copy_index}",
            claim_number=claim_number,
            claim_line=str(line_number),
            service_paid_amount=str(paid),
        )
        for copy_index in range(num_copies)
        for process_id, batch_lines in LINES.items()
        for claim_number, line_number, paid in batch_lines
    ]
    results_df = validate(
        read_claims(spark, write_tables(tmp_path, claim_lines=rows)),
        [build_sql_check(name, query)],
    )
    assert to_multiset(
        results_df.selectExpr("left(process_id, 2)", "error_count")
    ) == dict.fromkeys(zip(LINES, expected_counts), num_copies)
    assert ("batch by batch" in caplog.text) == (name == "batch by batch")


def test_rules_can_reference_other_tables_and_parse_amounts_in_new_session(
    spark, tmp_path
):
    rows = [
        line(allowed_amount="$1,000"),
        line(member_id="M2", allowed_amount="$1,000"),
        line(member_id="M2"),
    ]
    data_dir = write_tables(
        tmp_path,
        claim_lines=rows,
        member_roster=[{"member_id": "M1", "health_plan": "Other"}],
    )
    query = """SELECT * FROM {lines}
        WHERE to_amount(allowed_amount) > 999 AND member_id NOT IN (SELECT member_id FROM member_roster)"""
    assert (
        batch_checks.custom_query_check(spark.newSession(), data_dir, query)
        .first()
        .error_count
        == 1
    )
    result_df = batch_checks.expression_rule_check(
        spark.newSession(), data_dir, check="to_amount(allowed_amount) - 80"
    )
    assert result_df.first().error_count == 2


@pytest.mark.usefixtures("any_size")
def test_invalid_value_outside_selected_batches_is_not_evaluated(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        claim_lines=[line(bill_type="7"), line(process_id="P2", bill_type="1A")],
    )
    predicate = "int(bill_type) > 5"
    checks = [
        PredicateCheck(name="line", fails=predicate, threshold=0),
        build_sql_check("sql", "FROM {lines} WHERE " + predicate),
    ]
    results_df = validate(
        read_claims(spark, data_dir),
        checks,
        spark.createDataFrame([("PlanA", "P1")], BATCH_SCHEMA),
    )
    assert to_multiset(results_df["process_id", "test_name", "error_count"]) == {
        ("P1", "line", 1): 1,
        ("P1", "sql", 1): 1,
    }


def test_error_percentage_overflow_raises_rule_error(spark):
    with pytest.raises(PySparkException, match="10 errors in 1 lines") as exc_info:
        validate(
            create_claims_df(spark, [line()]),
            [build_sql_check("many", "FROM {lines}, range(10)")],
        ).collect()
    assert containment.is_rule_error(exc_info.value)


def create_strict_runner(spark, tmp_path, bill_types, check):
    rows = [
        line(process_id=f"P{i}", bill_type=bill_type)
        for i, bill_type in enumerate(bill_types)
    ]
    existing_log_row = {
        **make_worklist_entry(0, "P1"),
        "model_name": "claims_source",
        "test_category": "old",
        "test_name": "strict",
    }
    data_dir = write_tables(
        tmp_path / "in",
        claim_lines=rows,
        worklist=[
            make_worklist_entry(i, row["process_id"]) for i, row in enumerate(rows)
        ],
        summary_log=[{**existing_log_row, "total_count": 99, "error_count": 99}],
        failure_detail=[{**existing_log_row, "record_id": 99}],
    )
    checks = [NullCheck(name="sound", columns=["member_id"], threshold=0), check]
    return Runner(
        read_claims(spark, data_dir),
        Logs(spark, str(tmp_path / "out"), data_dir),
        checks,
        ["member_id"],
    )


def test_rule_error_fails_only_affected_batch_and_preserves_existing_log_rows(
    spark, tmp_path
):
    check = PredicateCheck(name="strict", fails="int(bill_type) > 5", threshold=0)
    runner = create_strict_runner(spark, tmp_path, ["3", "1A", "7"], check)
    outcomes_df = runner.run_worklist()["process_id", "tests_run", "validation_status"]
    assert sorted(outcomes_df.collect()) == [
        ("P0", 2, "SUCCESS"),
        ("P1", 1, "FAIL"),
        ("P2", 2, "FAIL"),
    ]

    logs = runner.logs
    summary_df = logs.summary_log.read().filter("test_name = 'strict'")
    assert sorted(summary_df["process_id", "error_count"].collect()) == [
        ("P0", 0),
        ("P1", 99),
        ("P2", 1),
    ]
    assert sorted(logs.failure_detail.read()["process_id", "record_id"].collect()) == [
        ("P1", 99),
        ("P2", 1),
    ]
    assert to_multiset(logs.run_log.read().select("validation_status")) == {
        ("SUCCESS",): 1,
        ("FAIL",): 2,
    }
    assert runner.active_entries().isEmpty()


@pytest.mark.parametrize(
    ("query", "bill_types", "most_attempts"),
    [
        ("FROM {lines} l WHERE int(l.bill_type) > 5", ["3", "1A"] * 100, 3),
        (
            """FROM (SELECT lead(CAST(bill_type AS INT)) OVER (PARTITION BY claim_number ORDER BY record_id) AS next
                     FROM {lines}) WHERE next > 5""",
            ["3", "1A"] * 100,
            3,
        ),
        (
            "SELECT claim_number FROM {lines} GROUP BY 1 HAVING sum(int(bill_type)) > 5",
            ["3", "1A", "3"],
            9,
        ),
    ],
)
def test_identifies_batches_that_cause_sql_errors(
    spark, tmp_path, monkeypatch, query, bill_types, most_attempts
):
    attempts = []
    monkeypatch.setattr(
        containment, "validate", lambda *args: attempts.append(1) or validate(*args)
    )
    runner = create_strict_runner(
        spark, tmp_path, bill_types, build_sql_check("strict", query)
    )
    results_df, errors_df = runner.check(runner.active_entries())
    assert to_multiset(errors_df) == {
        ("PlanA", f"P{i}", "strict"): 1 for i in range(1, len(bill_types), 2)
    }
    expected = {("sound", 0): len(bill_types), ("strict", 0): bill_types.count("3")}
    assert to_multiset(results_df["test_name", "error_count"]) == expected
    assert len(attempts) <= most_attempts


def test_read_failure_leaves_worklist_entries_active(spark, tmp_path):
    runner = create_strict_runner(
        spark,
        tmp_path,
        ["3"],
        PredicateCheck(name="strict", fails=lit(False), threshold=0),
    )
    # Deliberately corrupt the file after its schema has been read.
    (parquet_file,) = (tmp_path / "in" / "claim_lines.parquet").iterdir()
    parquet_file.write_text("not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        runner.run_worklist()
    assert runner.active_entries().count() == 1 and runner.logs.run_log.read().isEmpty()
