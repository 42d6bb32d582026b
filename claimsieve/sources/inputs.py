"""Readers for the input tables.

``source`` specifies their location. It is either a directory containing ``<name>.parquet`` files or
directories, or ``catalog:<database>`` for tables and views of any format registered in the session's catalogs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from claimsieve.functions.values import with_numbers
from claimsieve.sources import files
from claimsieve.sources.schemas import INPUT_SCHEMAS, build_schema, select_fields

CATALOG_PREFIX = "catalog:"

# Cap the micro-batch size so a backlog is processed in checkpointed steps that survive a restart.
MAX_BYTES_PER_MICRO_BATCH = 256 * 1024**3


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str = "the input"
) -> None:
    """Raise :class:`MissingColumnError` if ``df`` is missing any of ``required_columns``."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnError(
            f"{table_name} lacks the columns {', '.join(missing_columns)}"
        )


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether the table ``name`` exists in ``source``."""
    location = _resolve_table_location(source, name)
    return (
        spark.catalog.tableExists(location)
        if _is_catalog(source)
        else files.exists(spark, location)
    )


def open_table(
    spark: SparkSession, source: str, name: str, required_columns: Iterable[str]
) -> DataFrame:
    """Read any table in ``source`` with its stored schema and validate that it has ``required_columns``."""
    location = _resolve_table_location(source, name)
    df = spark.table(location) if _is_catalog(source) else spark.read.parquet(location)
    require_columns(df, required_columns, name)
    return df


def read_table(
    spark: SparkSession, source: str, name: str, keep_other_columns: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    A missing column raises an error: it would otherwise be read as nulls, which pass most tests.
    """
    schema = INPUT_SCHEMAS[name]
    df = open_table(spark, source, name, schema.names)
    if keep_other_columns:
        schema = build_schema(
            schema,
            select_fields(
                df.schema,
                (column for column in df.columns if column not in schema.names),
            ),
        )
    if not _is_catalog(source):
        df = spark.read.schema(schema).parquet(_resolve_table_location(source, name))
    return df.to(schema)


def stream_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    location = _resolve_table_location(source, name)
    open_table(spark, source, name, schema.names)
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_MICRO_BATCH)
    if _is_catalog(source):
        return reader.table(location).to(schema)
    if files.is_file(spark, location):
        # The file source only accepts directories and globs, so match the single file with a glob.
        location = _resolve_table_location(source, f"{{{name}}}")
    return reader.schema(schema).parquet(location)


def load_referenced_tables(
    spark: SparkSession, source: str, sql: str
) -> dict[str, DataFrame]:
    """Load the tables in ``source`` that a user-supplied SQL string may reference."""
    lowercase_sql = sql.lower()
    candidate_names = {
        *re.findall(r"\b(?:from|join)\s+([a-z]\w*)", lowercase_sql),
        *(INPUT_SCHEMAS.keys() & re.findall(r"\w+", lowercase_sql)),
    }
    return {
        name: (
            read_table(spark, source, name, True)
            if name in INPUT_SCHEMAS
            else open_table(spark, source, name, [])
        )
        for name in sorted(candidate_names)
        if has_table(spark, source, name)
    }


def read_staged(
    spark: SparkSession,
    source: str,
    health_plan: str | None = None,
    process_id: str | None = None,
) -> DataFrame:
    """Read the claim lines with all columns, filtering by ``health_plan`` and ``process_id`` when non-empty."""
    lines_df = read_table(spark, source, "claim_lines", keep_other_columns=True)
    for name, filter_value in (
        ("health_plan", health_plan),
        ("process_id", process_id),
    ):
        if filter_value:
            lines_df = lines_df.filter(col(name) == filter_value)
    return lines_df


def read_claims(
    spark: SparkSession,
    source: str,
    health_plan: str | None = None,
    process_id: str | None = None,
) -> DataFrame:
    """Read the staged lines and add parsed numeric columns. Undeclared columns are kept for rules and profiles."""
    return with_numbers(read_staged(spark, source, health_plan, process_id))


def stream_claims(spark: SparkSession, source: str) -> DataFrame:
    """Read the claim lines as a stream and add parsed numeric columns."""
    return with_numbers(stream_table(spark, source, "claim_lines"))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"cast(null as {field.dataType.simpleString()}) as `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _is_catalog(source: str) -> bool:
    return source.startswith(CATALOG_PREFIX)


def _resolve_table_location(source: str, name: str) -> str:
    if _is_catalog(source):
        return ".".join(filter(None, (source.removeprefix(CATALOG_PREFIX), name)))
    return f"{source.rstrip('/')}/{name}.parquet"
