"""Schemas for the input and log tables, and column groups shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(19, 4)
THRESHOLD = DecimalType(9, 4)
PERCENTAGE = DecimalType(5, 2)


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema by concatenating the schemas in ``parts`` and appending ``columns``."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


# A batch is one delivery from one health plan.
BATCH_SCHEMA = build_schema(health_plan=STRING, process_id=STRING)
BATCH_KEY = tuple(BATCH_SCHEMA.names)

# Claim numbers are unique only within a plan. A claim's lines may span several batches.
CLAIM_KEY = ("health_plan", "claim_number")

# Upsert key for the logs: a rerun replaces the rows that match on these columns.
LOG_KEY = (*BATCH_KEY, "model_name", "test_name")

# The fields of a delivered file, in file order.
DELIVERED_FIELDS_SCHEMA = build_schema(
    claim_number=STRING,
    claim_line=STRING,
    member_id=STRING,
    dos_from=DATE,
    paid_date=DATE,
    claim_status=STRING,
    line_of_business=STRING,
    service_code=STRING,
    service_paid_amount=STRING,
    allowed_amount=STRING,
    submitted_amount=STRING,
    primary_diag_code=STRING,
    secondary_diag_code=STRING,
    diag_code3=STRING,
    diag_code4=STRING,
    diag_code5=STRING,
    place_of_service=STRING,
    bill_type=STRING,
)

CLAIM_LINES_SCHEMA = build_schema(
    build_schema(record_id=LONG),
    BATCH_SCHEMA,
    DELIVERED_FIELDS_SCHEMA,
    replaces_claim_number=STRING,
    remark=STRING,
    loaded_at=TIMESTAMP,
)

# Columns written to the failure log for each failing line.
DETAIL_COLUMNS = (
    "record_id",
    "claim_number",
    "claim_line",
    "member_id",
    "dos_from",
    "paid_date",
    "claim_status",
    "line_of_business",
    "service_code",
    "service_paid_amount",
    "primary_diag_code",
    "secondary_diag_code",
)

# The summary log holds test rows and profile rows; each row type leaves the other's metrics null.
LOG_LABELS_SCHEMA = build_schema(
    BATCH_SCHEMA, model_name=STRING, test_category=STRING, test_name=STRING
)
TEST_METRICS_SCHEMA = build_schema(
    error_count=LONG,
    threshold_percentage=THRESHOLD,
    error_percentage=PERCENTAGE,
    result_status=STRING,
)
PROFILE_METRICS_SCHEMA = build_schema(
    null_count=LONG,
    null_percentage=DOUBLE,
    distinct_count=LONG,
    min_value=STRING,
    max_value=STRING,
)
SUMMARY_LOG_SCHEMA = build_schema(
    LOG_LABELS_SCHEMA,
    build_schema(total_count=LONG),
    TEST_METRICS_SCHEMA,
    PROFILE_METRICS_SCHEMA,
)

FAILURE_DETAIL_SCHEMA = build_schema(
    LOG_LABELS_SCHEMA, select_fields(CLAIM_LINES_SCHEMA, DETAIL_COLUMNS)
)

RUN_LOG_SCHEMA = build_schema(
    build_schema(run_start_time=TIMESTAMP, run_end_time=TIMESTAMP),
    BATCH_SCHEMA,
    profiling_status=STRING,
    validation_status=STRING,
)

WORKLIST_SCHEMA = build_schema(build_schema(entry_id=LONG), BATCH_SCHEMA, is_active=INT)

DECLARED_RULES_SCHEMA = build_schema(
    rule_id=LONG,
    test_name=STRING,
    test_category=STRING,
    health_plan=STRING,
    column_list=STRING,
    lookup_table=STRING,
    match_column=STRING,
    match_values=ArrayType(STRING),
    check_column=STRING,
    check_operator=STRING,
    check_value=AMOUNT,
    threshold=THRESHOLD,
)

CLAIM_FILE_LINES_SCHEMA = build_schema(
    build_schema(file_name=STRING, line_no=INT),
    BATCH_SCHEMA,
    raw_text=STRING,
    received_at=TIMESTAMP,
)

INPUT_SCHEMAS = {
    "claim_lines": CLAIM_LINES_SCHEMA,
    "claim_file_lines": CLAIM_FILE_LINES_SCHEMA,
    "diagnosis_codes": build_schema(diagnosis_code_nodec=STRING),
    "service_codes": build_schema(service_code=STRING),
    "member_roster": build_schema(
        member_id=STRING, health_plan=STRING, enrolled_from=DATE, enrolled_to=DATE
    ),
    "declared_rules": DECLARED_RULES_SCHEMA,
    "worklist": WORKLIST_SCHEMA,
    "summary_log": SUMMARY_LOG_SCHEMA,
    "failure_detail": FAILURE_DETAIL_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
}
