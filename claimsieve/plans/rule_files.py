"""Load tests and profiled columns from a TOML file, so that rule changes do not require a release.

See ``rules/client_rules.toml`` for an example of every setting and check type.
"""

from __future__ import annotations

import tomllib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from claimsieve.operators import checks
from claimsieve.operators.checks import Check
from claimsieve.operators.lookups import CodeList
from claimsieve.operators.validation import validate
from claimsieve.plans import standard
from claimsieve.sources.inputs import open_table, read_claims, load_referenced_tables

CLIENT_RULES_PATH = str(Path(__file__).parent / "rules" / "client_rules.toml")

ALLOWED_SETTINGS = (
    "standard_tests",
    "thresholds",
    "checks",
    "profiled_columns",
    "model_name",
)

CHECK_TYPES = {
    "null": checks.NullCheck,
    "conditional": checks.ConditionalCheck,
    "lookup": checks.LookupCheck,
    "range": checks.RangeCheck,
    "predicate": checks.PredicateCheck,
    "gap": checks.GapCheck,
    "duplicate": checks.DuplicateCheck,
    "query": checks.QueryCheck,
}


@dataclass(frozen=True)
class Suite:
    """A run's checks and profiled columns, and the model name under which its results are logged."""

    checks: Sequence[Check]
    profiled_columns: Sequence[str]
    model_name: str


def load_suite(spark: SparkSession, source: str, rule_file: str | None = None) -> Suite:
    """Load a suite from a rule file, or return the standard suite if none is given.

    Unknown settings, check types, fields and test names raise an error, since a typo would silently disable a rule.
    """
    if rule_file is None:
        return Suite(
            standard.standard_tests(spark, source),
            standard.PROFILED_COLUMNS,
            standard.MODEL_NAME,
        )
    settings = tomllib.loads(
        Path(rule_file).read_text(encoding="utf-8"), parse_float=Decimal
    )
    _validate_names(settings, ALLOWED_SETTINGS, "settings")

    tests = (
        standard.standard_tests(spark, source)
        if settings.get("standard_tests", True)
        else []
    )
    tests += [
        _build_check(spark, source, config) for config in settings.get("checks", [])
    ]
    thresholds = settings.get("thresholds", {})
    _validate_names(
        thresholds, [test.name for test in tests], "tests under [thresholds]"
    )
    return Suite(
        [
            replace(test, threshold=thresholds.get(test.name, test.threshold))
            for test in tests
        ],
        settings.get("profiled_columns", standard.PROFILED_COLUMNS),
        settings.get("model_name", standard.MODEL_NAME),
    )


def validate_client_rules(
    spark: SparkSession, source: str, rule_file: str = CLIENT_RULES_PATH
) -> DataFrame:
    """Dry-run a rule file on every batch to preview its results without writing to the logs."""
    return validate(
        read_claims(spark, source), load_suite(spark, source, rule_file).checks
    )


def _build_check(spark: SparkSession, source: str, config: Mapping[str, Any]) -> Check:
    fields = dict(config)
    check_class = CHECK_TYPES.get(fields.pop("kind", None))
    if check_class is None:
        raise ValueError(
            f"{config.get('name')}: kind must be one of {', '.join(CHECK_TYPES)}"
        )
    try:
        if "code_list" in fields:
            fields["code_list"] = _build_code_list(spark, source, fields["code_list"])
        if check_class is checks.QueryCheck:
            fields["tables"] = load_referenced_tables(
                spark, source, fields.get("query", "")
            )
        return check_class(**fields)
    except TypeError as error:
        raise ValueError(f"{config.get('name')}: {error}") from error


def _build_code_list(
    spark: SparkSession, source: str, config: str | Mapping[str, Any]
) -> CodeList:
    if isinstance(config, str):
        _validate_names([config], standard.CODE_LISTS, "code list")
        return standard.code_list(spark, source, config)

    def load_custom_code_list(
        table: str, column: str, per: Sequence[str] = ()
    ) -> CodeList:
        return CodeList(
            open_table(spark, source, table, [column, *per]), column, per=per
        )

    return load_custom_code_list(**config)


def _validate_names(
    names: Iterable[str], allowed: Iterable[str], description: str
) -> None:
    if unknown := sorted(set(names) - set(allowed)):
        raise ValueError(f"unknown {description}: {', '.join(unknown)}")
