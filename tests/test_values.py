"""Tests for number and date parsing, code normalization and error percentage thresholds."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from claimsieve.functions import times, values, verdicts
from tests.support import settings

# Synthetic test data; the unparseable strings are deliberately malformed.
AMOUNTS = {
    "12.50": "12.5",
    " $1,234.50 ": "1234.5",
    "$-3.10": "-3.1",
    "": "0",
    " $ ": "0",
    "25.": "25",
    "+.5": "0.5",
    "0.00005": "0.0001",
    "-0.00005": "-0.0001",
    "0.00004" + "9" * 60: "0",
    "99999999999999.99995": "100000000000000",
    **dict.fromkeys(
        [
            None,
            "123456789012345",
            "(12.50)",
            "1e3",
            "NaN",
            ".",
            "\t7",
            "7\n",
            "１２",
            "1.2.3",
            "- 1",
        ]
    ),
}
LINE_NUMBERS = {
    "003": 3,
    " +2 ": 2,
    "-1": -1,
    " ": 0,
    "999999999": 999999999,
    **dict.fromkeys([None, "1234567890", "1A", "1.0", "2\n", "\t2", "+"]),
}


def evaluate_expression(spark, expression, inputs):
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return dict(df.select("text", expression).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_amounts_and_line_numbers(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        expected = {text: value and Decimal(value) for text, value in AMOUNTS.items()}
        assert evaluate_expression(spark, values.amount("text"), AMOUNTS) == expected
        assert (
            evaluate_expression(spark, values.parse_line_number("text"), LINE_NUMBERS)
            == LINE_NUMBERS
        )


def test_zero_amount_fast_path_matches_full_parsing(spark):
    inputs = [
        "".join(chars)
        for length in range(5)
        for chars in product(" $,+-.01", repeat=length)
    ] + list(AMOUNTS)
    zero_inputs = {
        text
        for text, value in evaluate_expression(
            spark, values.amount("text"), inputs
        ).items()
        if value == 0
    }
    assert {
        text
        for text, is_zero in evaluate_expression(
            spark, values.is_zero_amount("text"), inputs
        ).items()
        if is_zero
    } == zero_inputs


def test_strict_parsing_rejects_malformed_numbers_but_allows_null(spark):
    def parse_paid_amount(text):
        lines_df = spark.createDataFrame([(text,)], "service_paid_amount string")
        return values.with_numbers(lines_df, strict=True).first().paid

    assert (parse_paid_amount("$5"), parse_paid_amount(None)) == (5, None)
    with pytest.raises(
        PySparkException, match="service_paid_amount is not a number: N/A"
    ):
        parse_paid_amount("N/A")


def test_parse_strict_date_requires_valid_date_in_exact_format(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-3-4",
        " 2025-03-04",
        "2025-03-04T",
        "2025",
        "0000-01-01",
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    assert (
        evaluate_expression(spark, values.parse_strict_date(col("text")), expected)
        == expected
    )


def test_code_normalization_and_value_patterns(spark):
    service_codes = {" 99213-25": "99213", "\t99213": "\t9921"}
    assert (
        evaluate_expression(spark, values.service_form("text"), service_codes)
        == service_codes
    )
    assert evaluate_expression(
        spark, values.normalize_for_comparison("text"), [" paid  ", "éß"]
    ) == {" paid  ": " PAID", "éß": "éß"}
    assert evaluate_expression(
        spark, values.to_value_pattern("text"), ["e11.9 Zé"]
    ) == {"e11.9 Zé": "a99.9 Aé"}


def test_timestamp_conversions_use_utc(spark):
    timestamp = expr("timestamp '2024-12-31 23:59:59.999999Z'")
    row = (
        spark.range(1)
        .select(
            times.to_utc_date(timestamp),
            times.to_utc_month(timestamp),
            times.format_utc_timestamp(timestamp),
        )
        .first()
    )
    assert tuple(row) == (date(2024, 12, 31), date(2024, 12, 1), "2024-12-31 23:59:59")


@pytest.mark.parametrize(
    ("errors", "total", "threshold", "percentage", "status", "fails_run"),
    [
        (0, 0, 0, "0.00", "PASS", False),
        (5, 100, 5, "5.00", "PASS", False),
        (5004, 100_000, 5, "5.00", "PASS", True),
        (5005, 100_000, 5, "5.01", "FAIL", True),
        (201, 20_000, 1, "1.01", "FAIL", True),
        (1, 10**13, 0, "0.00", "PASS", True),
        (99_999, 10_000, 0, "999.99", "FAIL", True),
    ],
)
def test_rounded_result_status_and_exact_threshold_check(
    spark, errors, total, threshold, percentage, status, fails_run
):
    counts_df = spark.sql(
        f"SELECT {errors}L error_count, {total}L total_count, {threshold}.0000 threshold_percentage"
    )
    row = counts_df.select(
        verdicts.error_percentage(),
        verdicts.result_status(col("threshold_percentage")),
        verdicts.exceeds_threshold(),
    ).first()
    assert tuple(row) == (Decimal(percentage), status, fails_run)
