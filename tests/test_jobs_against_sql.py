"""Every job with an exact result must match its reference SQL query."""

import pytest

from claimsieve import catalog
from claimsieve.crosscheck import get_expected_sql
from claimsieve.operators import joins
from claimsieve.plans.examples import EXAMPLES
from tests.support import assert_matches_sql

JOBS = catalog.JOBS | EXAMPLES
EXACT_JOBS = [name for name, job in JOBS.items() if get_expected_sql(job)]


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    # incomplete_runs may be empty because every closed batch in this sample has a complete run.
    assert_matches_sql(
        JOBS[name](spark, data_dir),
        JOBS[name],
        data_dir,
        may_be_empty=name == "incomplete_runs",
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_edge_cases(spark, odd_data, name):
    assert_matches_sql(JOBS[name](spark, odd_data), JOBS[name], odd_data)


@pytest.mark.parametrize(
    "name", ["failure_detail_of_run", "load_claim_files", "unmatched_reversals"]
)
def test_matches_sql_with_join_key_pushdown(spark, odd_data, monkeypatch, name):
    monkeypatch.setattr(joins, "MIN_BYTES_FOR_PUSHDOWN", 0)
    assert_matches_sql(JOBS[name](spark, odd_data), JOBS[name], odd_data)
