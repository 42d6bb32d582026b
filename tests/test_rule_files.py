"""Test how rule files configure a run and how invalid rule files are rejected."""

from decimal import Decimal

import pytest

from claimsieve.plans.rule_files import load_suite, validate_client_rules
from claimsieve.plans.runs import run_single_batch
from tests.support import to_multiset, line, write_tables

MEMBER_RULE = """
[[checks]]
kind = "null"
name = "Member_Present"
columns = ["member_id"]
threshold = 49.99
"""


@pytest.fixture
def rule_file(tmp_path):
    def write_rules(text):
        path = tmp_path / "rules.toml"
        path.write_text(text, encoding="utf-8")
        return str(path)

    return write_rules


def test_rule_file_extends_standard_checks_and_overrides_thresholds(
    spark, odd_data, rule_file
):
    def load_thresholds(path):
        return {
            check.name: check.threshold
            for check in load_suite(spark, odd_data, path).checks
        }

    overrides = {
        "DX1_DX2_Lookup_Check": Decimal("2.5"),
        "Member_Present": Decimal("49.99"),
    }
    assert (
        load_thresholds(
            rule_file(f"[thresholds]\nDX1_DX2_Lookup_Check = 2.5{MEMBER_RULE}")
        )
        == load_thresholds(None) | overrides
    )


def test_run_logs_configured_checks_and_columns_under_model_name(
    spark, tmp_path, rule_file
):
    data_dir = write_tables(tmp_path / "in", claim_lines=[line(), line(member_id=None)])
    rules_path = rule_file(
        f'model_name = "own"\nstandard_tests = false\nprofiled_columns = ["paid"]{MEMBER_RULE}'
    )
    summary_df = run_single_batch(
        spark, data_dir, rule_file=rules_path, health_plan="PlanA", process_id="P1"
    )
    assert to_multiset(
        summary_df.select("model_name", "test_name", "result_status", "max_value")
    ) == {
        ("own", "Member_Present", "FAIL", None): 1,
        ("own", "ColumnProfile_paid", None, "80.0000"): 1,
    }


@pytest.mark.parametrize(
    "rule",
    [
        'kind = "range"\nvalue = "to_amount(remark)"\nhigh = "to_line_number(bill_type)"',
        'kind = "query"\nquery = "SELECT * FROM {lines} WHERE to_amount(remark) > 111"',
    ],
    ids=["range", "query"],
)
def test_rules_can_parse_any_column_as_numeric(spark, tmp_path, rule_file, rule):
    lines = [
        line(remark=text, bill_type=" 111")
        for text in ("$1,200.50", "$12", "call back")
    ]
    rules_path = rule_file(
        f'standard_tests = false\n[[checks]]\nname = "own"\nthreshold = 0\n{rule}'
    )
    results_df = validate_client_rules(
        spark, write_tables(tmp_path / "in", claim_lines=lines), rules_path
    )
    assert results_df.first().error_count == 1


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("standard_test = false", "standard_test"),
        ("[thresholds]\nMisspelt_Check = 1", "Misspelt_Check"),
        (MEMBER_RULE.replace('"null"', '"nul"'), "Member_Present: kind"),
        (MEMBER_RULE + 'plan = "PlanA"', "Member_Present: .*plan"),
        (MEMBER_RULE.replace("threshold = 49.99", ""), "Member_Present: .*threshold"),
        (
            MEMBER_RULE.replace('"null"', '"lookup"') + 'code_list = "members"',
            "members",
        ),
    ],
    ids=["setting", "test name", "kind", "field", "missing field", "code list"],
)
def test_invalid_rule_file_raises_error_naming_the_entry(
    spark, odd_data, rule_file, text, complaint
):
    with pytest.raises(ValueError, match=complaint):
        load_suite(spark, odd_data, rule_file(text))
