"""Jobs that load claim lines into staging and publish them as clean tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from claimsieve.functions.values import NUMERIC_COLUMN_ALIASES, with_numbers
from claimsieve.operators.joins import filter_by_keys
from claimsieve.operators.reshape import prevent_inlining, stack, union_all
from claimsieve.operators.validation import (
    VERDICT_COLUMNS,
    get_failed_test_names,
    flag_failing_lines,
    validate,
)
from claimsieve.operators.worklist import active_entries
from claimsieve.plans.standard import build_line_checks, standard_tests
from claimsieve.session import materialize, resolve_output_dir
from claimsieve.sources.claim_files import (
    ACCEPTED_LINES_SCHEMA,
    REJECTED_LINES_SCHEMA,
    get_latest_deliveries,
    parse_lines,
)
from claimsieve.sources.inputs import read_claims, read_staged, read_table
from claimsieve.sources.schemas import (
    BATCH_KEY,
    CLAIM_KEY,
    CLAIM_LINES_SCHEMA,
    DELIVERED_FIELDS_SCHEMA,
    INT,
    STRING,
    build_schema,
    select_fields,
)
from claimsieve.sources.tables import StoredTable

UNPARSEABLE_VALUE = "Unreadable_Value"

CURRENT_LINE_KEY = (*CLAIM_KEY, "line_number")
# Sort order for versions of a line; the version that sorts last is the latest.
VERSION_ORDER = (
    "loaded_at",
    "record_id",
    "process_id",
    "claim_status",
    "service_paid_amount",
)
CURRENT_LINES_SCHEMA = select_fields(
    build_schema(CLAIM_LINES_SCHEMA, line_number=INT),
    [*CURRENT_LINE_KEY, *VERSION_ORDER[1:], "loaded_at"],
)

START_OF_2025 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def staged_claims(
    spark: SparkSession,
    source: str,
    health_plan: str | None = None,
    process_id: str | None = None,
) -> DataFrame:
    """Return staged claim lines filtered by health plan, process, or both. Unset or empty filters are ignored.

    Values are returned unchanged, and the filters are pushed down to the scan.
    """
    return read_staged(spark, source, health_plan, process_id)


def load_claim_files(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load each file's latest delivery into a staging table and quarantine malformed lines.

    Reloading a file replaces its lines in both tables. Returns every loaded line, with null fields
    and a ``reject_reason`` if it was quarantined.
    """
    output_path = resolve_output_dir(spark, output_dir)
    file_lines = read_table(spark, source, "claim_file_lines")
    file_names = file_lines.select("file_name").distinct()
    parsed = parse_lines(get_latest_deliveries(file_lines))
    staging = StoredTable(
        spark, f"{output_path}/staged_lines", ACCEPTED_LINES_SCHEMA, ["file_name"]
    )
    quarantine = StoredTable(
        spark, f"{output_path}/rejected_lines", REJECTED_LINES_SCHEMA, ["file_name"]
    )
    accepted = staging.replace(parsed.filter("reject_reason is null"), file_names)
    rejected = quarantine.replace(
        parsed.filter("reject_reason is not null"), file_names
    )
    return union_all([accepted, rejected]).select(
        "file_name",
        "line_no",
        *BATCH_KEY,
        *DELIVERED_FIELDS_SCHEMA.names,
        "reject_reason",
    )


def validate_claim_files(spark: SparkSession, source: str) -> DataFrame:
    """Run the standard tests on each file's latest delivery, so that a bad file can be rejected before loading.

    Only lines that the load would accept are tested.
    """
    parsed = parse_lines(
        get_latest_deliveries(read_table(spark, source, "claim_file_lines"))
    )
    # Materialize to avoid re-parsing the raw text in every test scan.
    accepted = materialize(
        parsed.filter("reject_reason is null").select(*ACCEPTED_LINES_SCHEMA.names)
    )
    keys = ["file_name", *BATCH_KEY]
    results = validate(with_numbers(accepted), standard_tests(spark, source), keys=keys)
    return results.select(*keys, "test_name", *VERDICT_COLUMNS)


def unreadable_values(spark: SparkSession, source: str) -> DataFrame:
    """Count, per batch and column, the unparseable amounts and line numbers, which the tests do not catch.

    Nulls are not counted. ``example`` is the minimum unparseable string, to show the health plan what to correct.
    """
    lines = read_claims(spark, source)
    unparseable_exprs = [
        (column, when(isnull(alias), col(column)))
        for column, alias in NUMERIC_COLUMN_ALIASES.items()
    ]
    unparseable_counts = (
        lines.select(*BATCH_KEY, stack(unparseable_exprs, "column_name", "text"))
        .filter("text is not null")
        .groupBy(*BATCH_KEY, "column_name")
        .agg(
            count("*").alias("unreadable_count"),
            count_distinct("text").alias("distinct_count"),
            F.min("text").alias("example"),
        )
    )
    totals = lines.groupBy(*BATCH_KEY).agg(count("*").alias("total_count"))
    return unparseable_counts.join(totals, list(BATCH_KEY)).select(
        *BATCH_KEY,
        "column_name",
        "total_count",
        "unreadable_count",
        "distinct_count",
        "example",
    )


def publish_clean_claims(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the numeric columns of active batches and split their lines into clean and quarantine tables.

    A line is quarantined if it fails a line-level test or contains an unparseable number. A rerun replaces the batch
    in both tables. Returns each line's parsed values, failure reasons and destination.
    """
    output_path = resolve_output_dir(spark, output_dir)
    batches = (
        active_entries(read_table(spark, source, "worklist"))
        .select(*BATCH_KEY)
        .distinct()
    )
    staged = read_claims(spark, source)
    lines, failure_flags = flag_failing_lines(
        filter_by_keys(staged, batches, BATCH_KEY), build_line_checks(spark, source)
    )
    unparseable_exprs = (
        f"({column} is not null and {alias} is null)"
        for column, alias in NUMERIC_COLUMN_ALIASES.items()
    )
    failure_flags[UNPARSEABLE_VALUE] = expr(" or ".join(unparseable_exprs))
    lines = lines.withColumn(
        "reasons", concat_ws(",", *get_failed_test_names(failure_flags))
    )
    lines = lines.withColumn("reasons", prevent_inlining(col("reasons")))

    # Scanning the lines twice is cheaper than materializing the full intermediate result.
    def publish(destination: str, schema: StructType, condition: Column) -> DataFrame:
        table = StoredTable(spark, f"{output_path}/{destination}", schema, BATCH_KEY)
        return table.replace(lines.filter(condition), keys=batches).withColumn(
            "destination", lit(destination)
        )

    clean = publish("clean", staged.schema, col("reasons") == "")
    quarantined = publish(
        "quarantine", build_schema(staged.schema, reasons=STRING), col("reasons") != ""
    )
    return union_all([clean, quarantined]).select(
        "record_id",
        *BATCH_KEY,
        "claim_number",
        *NUMERIC_COLUMN_ALIASES.values(),
        "reasons",
        "destination",
    )


def get_current_lines_table(
    spark: SparkSession, output_dir: str | None = None
) -> StoredTable:
    """Return the table that holds the latest version of each claim line."""
    path = f"{resolve_output_dir(spark, output_dir)}/current_lines"
    return StoredTable(
        spark, path, CURRENT_LINES_SCHEMA, CURRENT_LINE_KEY, bucket_by=CLAIM_KEY
    )


def upsert_staged_lines(table: StoredTable, staged_lines: DataFrame) -> None:
    """Upsert staged lines into the current lines table. Only new lines and newer versions are written."""
    version = struct(*VERSION_ORDER)
    latest_versions = (
        staged_lines.filter("claim_number is not null and line_number is not null")
        .groupBy(*CURRENT_LINE_KEY)
        .agg(F.max(version).alias("offered"))
    )
    if table.exists():
        # Read only the matching claims, so that a small load does not shuffle the whole table.
        stored_versions = table.read_matching(staged_lines).select(
            *CURRENT_LINE_KEY, version.alias("stored")
        )
        latest_versions = latest_versions.join(
            stored_versions, list(CURRENT_LINE_KEY), "left"
        ).filter("stored is null or offered > stored")
    table.replace(latest_versions.select(*CURRENT_LINE_KEY, "offered.*"))


def merge_current_claim_lines(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    backfill_until: datetime = START_OF_2025,
) -> DataFrame:
    """Upsert the latest version of each claim line into the current lines table and return the table.

    Lines loaded before ``backfill_until`` backfill the table; the rest are merged as an incremental load.
    """
    lines = read_claims(spark, source)
    table = get_current_lines_table(spark, output_dir)
    is_backfill = col("loaded_at") < lit(backfill_until)
    upsert_staged_lines(table, lines.filter(is_backfill))
    upsert_staged_lines(table, lines.filter(~is_backfill))
    return table.read()
