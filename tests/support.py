"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from claimsieve.crosscheck import get_expected_sql
from claimsieve.functions.values import with_numbers
from claimsieve.sources.schemas import INPUT_SCHEMAS

# All claims, members and codes in the tests are synthetic.
VALID_LINE = {
    "record_id": 1,
    "health_plan": "PlanA",
    "process_id": "P1",
    "claim_number": "C1",
    "claim_line": "1",
    "member_id": "M1",
    "dos_from": date(2024, 3, 1),
    "paid_date": date(2024, 3, 9),
    "claim_status": "PAID",
    "line_of_business": "Commercial",
    "service_code": "99213",
    "service_paid_amount": "80.00",
    "allowed_amount": "80.00",
    "submitted_amount": "100.00",
    "primary_diag_code": "E11.9",
    "place_of_service": "11",
    "loaded_at": datetime(2024, 3, 10, tzinfo=timezone.utc),
}
VALID_CODES = {
    "diagnosis_codes": [{"diagnosis_code_nodec": "E119"}],
    "service_codes": [{"service_code": "99213"}],
}


def line(**overrides) -> dict:
    """Return the default valid claim line with the given field overrides applied."""
    return {**VALID_LINE, **overrides}


def make_worklist_entry(entry_id: int, process_id: str) -> dict:
    """Return an active worklist entry for a batch in the same health plan as ``VALID_LINE``."""
    return {
        "entry_id": entry_id,
        "health_plan": "PlanA",
        "process_id": process_id,
        "is_active": 1,
    }


def create_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(INPUT_SCHEMAS[name]))


def create_claims_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return with_numbers(
        spark.createDataFrame(
            create_arrow_table("claim_lines", rows), INPUT_SCHEMAS["claim_lines"]
        )
    )


def add_file(data_dir: Path | str, name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each input table as up to three Parquet files. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        rows = tables.get(name, [])
        for part in range(3 if len(rows) > 100 else 1):
            add_file(data_dir, name, rows[part::3] if len(rows) > 100 else rows)
    return str(data_dir)


def query(data_dir: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_multiset(table: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row, rounding floats to ten significant digits."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = (
        [
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return Counter(zip(*columns))


def to_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_matches_sql(
    result_df: DataFrame,
    job: Callable,
    data_dir: Path | str,
    may_be_empty: bool = False,
) -> None:
    expected = query(data_dir, get_expected_sql(job))
    assert expected.num_rows or may_be_empty, "two empty results prove nothing"
    assert result_df.columns == expected.column_names
    actual_rows = to_multiset(result_df)
    expected_rows = to_multiset(expected)
    assert not actual_rows - expected_rows, "rows that should not be there"
    assert not expected_rows - actual_rows, "rows that are missing"


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
