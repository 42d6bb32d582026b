"""Spark data quality checks, profiling and logging for medical claim lines."""

from claimsieve.functions.values import register_sql_functions, with_numbers
from claimsieve.operators.checks import (
    BatchCheck,
    Check,
    ConditionalCheck,
    DuplicateCheck,
    GapCheck,
    LineCheck,
    LookupCheck,
    NullCheck,
    PredicateCheck,
    QueryCheck,
    RangeCheck,
)
from claimsieve.operators.lookups import CodeList
from claimsieve.operators.profiling import profile
from claimsieve.operators.validation import failing_lines, validate
from claimsieve.plans.runner import Runner
from claimsieve.plans.standard import standard_tests
from claimsieve.session import build_session
from claimsieve.sources.inputs import read_claims
from claimsieve.sources.logs import Logs
from claimsieve.sources.tables import StoredTable

__all__ = [
    "BatchCheck",
    "Check",
    "CodeList",
    "ConditionalCheck",
    "DuplicateCheck",
    "GapCheck",
    "LineCheck",
    "Logs",
    "LookupCheck",
    "NullCheck",
    "PredicateCheck",
    "QueryCheck",
    "RangeCheck",
    "Runner",
    "StoredTable",
    "build_session",
    "failing_lines",
    "profile",
    "read_claims",
    "register_sql_functions",
    "standard_tests",
    "validate",
    "with_numbers",
]
