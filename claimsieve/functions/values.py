"""Parse and normalize amounts, line numbers and codes stored as strings.

Malformed numbers become null, so that one bad claim line cannot abort a run.
"""

from __future__ import annotations

import string
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    replace,
    rtrim,
    substring,
    translate,
    trim,
    when,
)

AMOUNT_TYPE = "decimal(19,4)"
SERVICE_CODE_LENGTH = 5

# Valid formats for amounts, line numbers and dates. The \A and \z anchors reject a trailing newline.
AMOUNT_PATTERN = r"\A[+-]?(?:[0-9]{1,14}(?:\.[0-9]*)?|\.[0-9]+)\z"
LINE_NUMBER_PATTERN = r"\A[+-]?[0-9]{1,9}\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Numeric columns stored as strings, mapped to the names of their parsed columns.
AMOUNT_COLUMN_ALIASES = {
    "service_paid_amount": "paid",
    "allowed_amount": "allowed",
    "submitted_amount": "submitted",
}
NUMERIC_COLUMN_ALIASES = {"claim_line": "line_number", **AMOUNT_COLUMN_ALIASES}

_SESSIONS_WITH_FUNCTIONS: WeakSet[SparkSession] = WeakSet()


def _build_number_cast_sql(expr: str, pattern: str, data_type: str) -> str:
    return f"cast(case when {expr} rlike r'{pattern}' then {expr} when {expr} = '' then '0' end as {data_type})"


def _build_amount_cast_sql(column: str) -> str:
    return _build_number_cast_sql(
        f"trim(replace(replace({column}, '$'), ','))", AMOUNT_PATTERN, AMOUNT_TYPE
    )


def _build_line_number_cast_sql(column: str) -> str:
    return _build_number_cast_sql(f"trim({column})", LINE_NUMBER_PATTERN, "int")


def amount(column: str) -> Column:
    """Parse a currency string such as ``$1,234.50`` to four decimal places; blank strings become 0."""
    return F.expr(_build_amount_cast_sql(column))


def parse_line_number(column: str) -> Column:
    """Parse a line number such as ``003`` as an integer; blank strings become 0."""
    return F.expr(_build_line_number_cast_sql(column))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``to_amount`` and ``to_line_number`` so that SQL rules can parse any string column as a number."""
    if spark in _SESSIONS_WITH_FUNCTIONS:
        return
    for name, body in (
        ("to_amount", _build_amount_cast_sql("text")),
        ("to_line_number", _build_line_number_cast_sql("text")),
    ):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURN {body}"
        )
    _SESSIONS_WITH_FUNCTIONS.add(spark)


def is_zero_amount(column: str) -> Column:
    """Return whether an amount is 0. Every string form of 0 sorts before ``1``, so most values skip the cast."""
    return (col(column) < "1") & (amount(column) == 0)


def with_numbers(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add numeric ``line_number``, ``paid``, ``allowed`` and ``submitted`` columns where their source columns exist.

    Each column is parsed once per row regardless of how many checks use it, and is pruned if unused. With
    ``strict``, a malformed value raises an error when evaluated instead of becoming null. An existing column with
    one of these names is renamed to ``stored_<name>``.
    """
    parsed_columns = {}
    existing_columns = {column.lower() for column in lines_df.columns}
    for column, alias in NUMERIC_COLUMN_ALIASES.items():
        if column not in lines_df.columns:
            continue
        if alias in existing_columns:
            if f"stored_{alias}" in existing_columns:
                raise ValueError(
                    f"the lines have columns named both {alias} and stored_{alias}; rename one"
                )
            lines_df = lines_df.withColumnRenamed(alias, f"stored_{alias}")
        parsed = (
            amount(column)
            if column in AMOUNT_COLUMN_ALIASES
            else parse_line_number(column)
        )
        if strict:
            parse_error = raise_error(
                concat(lit(f"{column} is not a number: "), column)
            )
            parsed = coalesce(parsed, when(col(column).isNotNull(), parse_error))
        parsed_columns[alias] = parsed
    return lines_df.withColumns(parsed_columns)


def parse_strict_date(text: Column) -> Column:
    """Parse a valid calendar date in exact yyyy-MM-dd format; anything else becomes null."""
    return when(text.rlike(DATE_PATTERN), text).try_cast("date")


def diagnosis_form(code: Column | str) -> Column:
    """Normalize a diagnosis code for code list lookups by removing dots."""
    return replace(code, lit("."))


def service_form(code: Column | str) -> Column:
    """Normalize a service code for code list lookups by removing padding and any modifier."""
    return substring(trim(code), 1, SERVICE_CODE_LENGTH)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalize_for_comparison(text: Column | str) -> Column:
    """Uppercase ASCII letters and trim trailing spaces to mimic a case-insensitive database collation."""
    return ascii_upper(rtrim(text))


def to_value_pattern(text: Column | str) -> Column:
    """Convert a string to its character-class pattern: ``e11.9`` becomes ``a99.9``."""
    characters = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return translate(text, characters, "9" * 10 + "A" * 26 + "a" * 26)
