"""Parsing for delivered claim files, which contain a header followed by one claim line per text line."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr, split, when

from claimsieve.functions.values import parse_strict_date
from claimsieve.operators.joins import join_lookup
from claimsieve.operators.reshape import prevent_inlining
from claimsieve.sources.schemas import (
    CLAIM_FILE_LINES_SCHEMA,
    DATE,
    DELIVERED_FIELDS_SCHEMA,
    STRING,
    build_schema,
    select_fields,
)

SEPARATOR = "|"
HEADER_LINE = 1

FIELD_COUNT, BAD_DATE = "field_count", "bad_date"

_SOURCE_METADATA_SCHEMA = select_fields(
    CLAIM_FILE_LINES_SCHEMA,
    ["file_name", "line_no", "health_plan", "process_id", "received_at"],
)
ACCEPTED_LINES_SCHEMA = build_schema(_SOURCE_METADATA_SCHEMA, DELIVERED_FIELDS_SCHEMA)
REJECTED_LINES_SCHEMA = build_schema(
    _SOURCE_METADATA_SCHEMA, raw_text=STRING, reject_reason=STRING
)


def get_latest_deliveries(file_lines_df: DataFrame) -> DataFrame:
    """Keep only the most recent delivery of each file."""
    latest_df = file_lines_df.groupBy("file_name").agg(
        F.max("received_at").alias("received_at")
    )
    return join_lookup(
        file_lines_df, latest_df, ["file_name", "received_at"], "left_semi"
    )


def parse_lines(file_lines_df: DataFrame) -> DataFrame:
    """Parse each non-header line into typed columns and add ``reject_reason``.

    Empty fields become null and other values are not trimmed. A line is rejected if it has the wrong field
    count or an invalid date, in which case its parsed values are unreliable. Amounts and line numbers
    remain strings and never cause a rejection.
    """
    string_cols = {
        name: expr(f"nullif(get(_fields, {index}), '')")
        for index, name in enumerate(DELIVERED_FIELDS_SCHEMA.names)
    }
    date_cols = {
        field.name: parse_strict_date(string_cols[field.name])
        for field in DELIVERED_FIELDS_SCHEMA
        if field.dataType == DATE
    }
    has_wrong_field_count = ~array_size("_fields").eqNullSafe(
        len(DELIVERED_FIELDS_SCHEMA)
    )
    has_invalid_date = reduce(
        or_,
        (
            string_cols[name].isNotNull() & date.isNull()
            for name, date in date_cols.items()
        ),
    )
    return (
        file_lines_df.filter(col("line_no") != HEADER_LINE)
        .withColumn(
            "_fields", prevent_inlining(split("raw_text", re.escape(SEPARATOR)))
        )
        .withColumns(
            {
                **string_cols,
                **date_cols,
                "reject_reason": when(has_wrong_field_count, FIELD_COUNT).when(
                    has_invalid_date, BAD_DATE
                ),
            }
        )
        .drop("_fields")
    )
