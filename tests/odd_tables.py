"""Generate small input tables with many edge-case values, duplicates and ties.

All data is synthetic, and many of the strings are deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from claimsieve.plans.standard import DIAGNOSIS_COLUMNS
from claimsieve.sources.schemas import DELIVERED_FIELDS_SCHEMA, DETAIL_COLUMNS

PLANS = ["OrvelaVT", "OrvelaVT", "TessmirNM", "orvelavt", "Plan 'Q'", ""]
PROCESSES = ["PRC00000001", *(f"P{number}" for number in range(7)), "P1 "]

AMOUNTS = [
    *["0", "0.00", "12.50", "12.5", "-12.50", "80", "5000", "5000.0001"] * 4,
    *[
        None,
        "",
        " ",
        "$",
        "$1,234.50",
        " 7 ",
        "\t7",
        "7\n",
        "(12.50)",
        "1e3",
        "NaN",
        ".",
        ".5",
        "25.",
        "+18",
        "--1",
    ],
    *[
        "0.00004",
        "0.00005",
        "-0.00005",
        "99999999999999.99995",
        "123456789012345",
        "１２",
        "1.2.3",
        "$ -3",
    ],
]
LINE_NUMBERS = [
    *["1", "2", "3", "4", "6"] * 5,
    *[
        None,
        "",
        " 2 ",
        "003",
        "+3",
        "-1",
        "-62",
        "-63",
        "1A",
        "1.0",
        "60",
        "61",
        "62",
        "63",
        "123",
        "124",
        "125",
    ],
    *["65535", "65536", "65538", "999999999", "-999999999", "1234567890", "2\n"],
]
STATUSES = [
    *["PAID", "P", "DENIED", "D", "REVERSED", "R"] * 3,
    None,
    "",
    "paid",
    "P ",
    " P",
    "d",
    "o'pen",
    "r ",
    "ſ",
]
DIAGNOSES = [
    *["E11.9", "E119", "I10", "J45", None] * 3,
    *[
        "",
        ".",
        "e11.9",
        "E11.9 ",
        " I10",
        "E118",
        "E1",
        "E1199",
        "1E19",
        "É119",
        "😀119",
        "J4",
        "ı10",
        "X" * 40,
    ],
]
LISTED_DIAGNOSES = ["E119", "E119", "E117", "I10", "j45", "J45 ", "A"]
SERVICES = [
    *["99213", "J3546"] * 5,
    None,
    "",
    "  99213-25",
    "j3546",
    "\t9921",
    "992",
    "992  X",
    "😀😀😀😀😀😀",
    "￮",
]
MEMBERS = [None, "", "M1", "M1", "M2", "M3", "M4", "m1", "M1 ", "000000000", "M" * 35]
DAYS = [
    None,
    date(1900, 1, 1),
    date(2099, 12, 31),
    *(date(2024, 12, 28) + timedelta(days) for days in range(6)),
]
DATES = [
    "2025-02-29",
    "2024-02-29",
    "2025-3-4",
    " 2025-03-04",
    "2025-03-04\n",
    "2025-03-04T00",
    "2025",
    "2025-13-01",
]
TEST_NAMES = {
    "DX1_DX5_NullCheck": "column_null_check",
    "ServiceCode_Lookup_Check": "reference_table_check",
    "DeniedClaims_ZeroPaidAmount_Check": "conditional_value_check",
    "Missing_ClaimLines_Check": "data_integrity_check",
    "Client_Specific_Duplicate_Check_OrvelaVT": "client_specific_check",
    "ColumnProfile_member_id": "column_profile",
    "Retired_Check": "column_null_check",
}
BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)


def generate_edge_case_tables(seed: int = 1, size: int = 900) -> dict[str, list[dict]]:
    """Return rows for every input table."""
    rng = random.Random(seed)
    lines = _add_duplicates(rng, [_random_claim_line(rng, size) for _ in range(size)])
    return {
        "claim_lines": lines + _generate_patterned_lines(random.Random(-seed), lines),
        "diagnosis_codes": [
            {"diagnosis_code_nodec": code} for code in LISTED_DIAGNOSES
        ],
        "service_codes": [
            {"service_code": code}
            for code in ("99213", "J3546", "J3546", "992 ", "00000")
        ],
        "member_roster": _add_duplicates(
            rng, [_random_enrolment(rng) for _ in range(50)]
        ),
        "worklist": [
            _random_worklist_entry(rng, entry_id)
            for entry_id in rng.sample(range(-20, 10**6), 60)
        ],
        "summary_log": _add_duplicates(
            rng, [_random_summary_row(rng) for _ in range(size)]
        ),
        "failure_detail": _add_duplicates(
            rng,
            [
                _random_detail_row(rng, rng.choice(lines), size)
                for _ in range(size // 3)
            ],
        ),
        "run_log": _add_duplicates(rng, [_run(rng) for _ in range(90)]),
        "declared_rules": [_random_rule(rng, rule_id) for rule_id in range(-3, 45)],
        "claim_file_lines": _add_duplicates(
            rng, [_random_file_line(rng, size) for _ in range(size // 3)]
        ),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_patterned_lines(rng: random.Random, lines: list[dict]) -> list[dict]:
    """Return cases that random sampling misses: resubmitted lines and a line of business with only zero payments."""
    resubmitted = [
        {
            **line,
            "process_id": rng.choice(PROCESSES),
            "loaded_at": _random_timestamp(rng),
        }
        for line in lines[:20] * 2
    ]
    unpaid = [
        {**line, "line_of_business": "Capitated", "service_paid_amount": "0"}
        for line in lines[-100:]
    ]
    return resubmitted + unpaid


def _random_batch(rng: random.Random) -> dict:
    return {"health_plan": rng.choice(PLANS), "process_id": rng.choice(PROCESSES)}


def _random_timestamp(rng: random.Random) -> datetime:
    step = rng.choice(
        [
            timedelta(minutes=30),
            timedelta(minutes=30),
            timedelta(hours=12),
            timedelta(days=11),
        ]
    )
    return (
        BASE_TIMESTAMP
        + step * rng.randint(-5, 5)
        + timedelta(microseconds=rng.choice([0, 0, 1, -1]))
    )


def _random_claim_line(rng: random.Random, size: int) -> dict:
    claim_numbers = [
        None,
        "",
        "0",
        "0",
        "0",
        "0",
        *(f"C{number}" for number in range(25)),
    ]
    batch = (
        {"health_plan": "OrvelaVT", "process_id": "PRC00000001"}
        if rng.random() < 0.3
        else _random_batch(rng)
    )
    return {
        "record_id": rng.randrange(-size, 3 * size),
        **batch,
        "claim_number": rng.choice(claim_numbers),
        "claim_line": rng.choice(LINE_NUMBERS),
        "member_id": rng.choice(MEMBERS),
        "dos_from": rng.choice(DAYS),
        "paid_date": rng.choice(DAYS[:5]),
        "claim_status": rng.choice(STATUSES),
        "line_of_business": rng.choice([None, "", "Exchange", "Medicaid"]),
        "service_code": rng.choice(SERVICES),
        **{
            name: rng.choice(AMOUNTS)
            for name in ("service_paid_amount", "allowed_amount", "submitted_amount")
        },
        **{name: rng.choice(DIAGNOSES) for name in DIAGNOSIS_COLUMNS[:2]},
        **{name: rng.choice([None] * 9 + ["I10"]) for name in DIAGNOSIS_COLUMNS[2:]},
        "place_of_service": rng.choice([None, "", "11", "22"]),
        "bill_type": rng.choice([None, "111"]),
        "replaces_claim_number": (
            rng.choice([*claim_numbers, "lost"]) if rng.random() < 0.15 else None
        ),
        "remark": rng.choice([None, "", "a|b\nc", "ü" * 200]),
        "loaded_at": _random_timestamp(rng),
    }


def _random_enrolment(rng: random.Random) -> dict:
    plan = rng.choice(PLANS[:4])
    members = MEMBERS if plan == "orvelavt" else MEMBERS[1:6]
    return {
        "member_id": rng.choice(members),
        "health_plan": plan,
        "enrolled_from": rng.choice(DAYS),
        "enrolled_to": rng.choice(DAYS),
    }


def _random_worklist_entry(rng: random.Random, entry_id: int) -> dict:
    return {
        "entry_id": entry_id,
        "health_plan": rng.choice([*PLANS, None]),
        "process_id": rng.choice([*PROCESSES, "no lines", None]),
        "is_active": rng.choice([1, 1, 1, 0, 2, None]),
    }


def _random_log_labels(rng: random.Random) -> dict:
    name = rng.choice(list(TEST_NAMES))
    model = rng.choice(["claims_source"] * 5 + ["claims_source_v1"])
    return {"model_name": model, "test_name": name, "test_category": TEST_NAMES[name]}


def _random_summary_row(rng: random.Random) -> dict:
    return {
        **_random_batch(rng),
        **_random_log_labels(rng),
        "total_count": rng.choice([0, 10, 10, 200]),
        "error_count": rng.choice([None, 0, 1, 2]),
        "threshold_percentage": rng.choice([None, Decimal(5), Decimal("0.25")]),
        "error_percentage": rng.choice(
            [None, *(Decimal(hundredths) / 100 for hundredths in range(0, 900, 75))]
        ),
        "result_status": rng.choice([None, "fail", "PASS", "PASS", "FAIL", "FAIL"]),
        "null_count": rng.choice([None, 3]),
    }


def _random_detail_row(rng: random.Random, line: dict, size: int) -> dict:
    detail_fields = {
        name: line[name] for name in ("health_plan", "process_id", *DETAIL_COLUMNS)
    }
    return {
        **detail_fields,
        **_random_log_labels(rng),
        **({"record_id": 10 * size} if rng.random() < 0.1 else {}),
    }


def _run(rng: random.Random) -> dict:
    start = _random_timestamp(rng)
    return {
        **_random_batch(rng),
        "run_start_time": start,
        "run_end_time": start
        + timedelta(seconds=rng.choice([-5, -0.5, 0, 0.999999, 1, 60, 61.5, 3600])),
        "profiling_status": rng.choice(["SUCCESS", "FAIL", "fail"]),
        "validation_status": rng.choice(["SUCCESS", "FAIL"]),
    }


def _random_rule(rng: random.Random, rule_id: int) -> dict:
    def sample_value(valid: list, invalid: list):
        return rng.choice(valid if rng.random() < 0.9 else invalid)

    categories = [
        "column_null_check",
        "reference_table_check",
        "client_specific_check",
        "conditional_value_check",
    ]
    column_lists = [
        "member_id",
        " claim_number , claim_line",
        "primary_diag_code,secondary_diag_code",
        "service_code",
    ]
    invalid_column_lists = [None, "", "remark,", "Member_id", "paid"]
    return {
        "rule_id": rule_id,
        "test_name": rng.choice([None, "Same name", "Same name", "a.b_7"]),
        "test_category": sample_value(categories, [None, "spelling_check"]),
        "health_plan": rng.choice([None, None, *PLANS, "Unknown"]),
        "column_list": sample_value(
            [*column_lists, "health_plan,dos_from,dos_from"], invalid_column_lists
        ),
        "lookup_table": sample_value(
            ["diagnosis_codes", "service_codes"], [None, "bill_types"]
        ),
        "match_column": sample_value(
            ["claim_status"], [None, "dos_from", " claim_status"]
        ),
        "match_values": sample_value(
            [["P", "PAID"], ["o'pen", None, "D", "D"], [""]], [None, [], [None]]
        ),
        "check_column": sample_value(
            ["service_paid_amount", "allowed_amount", "submitted_amount"],
            [None, "member_id"],
        ),
        "check_operator": sample_value(
            ["<", "<=", "=", "!=", ">=", ">"], [None, "=>", "<>"]
        ),
        "check_value": sample_value(
            [Decimal(0), Decimal("-12.5"), Decimal("0.0001")], [None]
        ),
        "threshold": sample_value(
            [Decimal(0), Decimal("12.5"), Decimal("33.335"), Decimal(-1)], [None]
        ),
    }


def _random_file_line(rng: random.Random, size: int) -> dict:
    fields = [
        str(value or "")
        for value in map(
            _random_claim_line(rng, size).get, DELIVERED_FIELDS_SCHEMA.names
        )
    ]
    if rng.random() < 0.3:
        fields[rng.choice([3, 4])] = rng.choice(DATES)
    text = "|".join(fields)
    file_number = rng.randrange(4)
    return {
        "file_name": f"file {file_number}.txt",
        "line_no": rng.randint(0, 20),
        "health_plan": PLANS[file_number],
        "process_id": f"F{file_number}",
        "raw_text": rng.choice(
            [text] * 12 + [None, "", text + "|", text[:20], "|" * 17, '"' + text]
        ),
        "received_at": BASE_TIMESTAMP + timedelta(days=rng.randrange(2)),
    }
