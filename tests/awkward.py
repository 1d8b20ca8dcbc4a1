"""Small test tables with a high share of edge cases. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta

from loangauge.sources.csv_lines import HEADER
from tests.support import make_monthly_row, loan, periods, posting, valuation

# No table has a row in September 2023.
MONTHS = [period for period in periods("2023-01", 18) if period != "2023-09"]

PRODUCTS = ["Home", "Home", "Personal", "Personal", "home ", "", None]
GEOGRAPHIES = [
    "Metro",
    "Metro",
    "Rural",
    "Tier1",
    "Tier2",
    "Métro",
    "ग्रामीण",
    "😀",
    'Plot "7",\r\nback\\lane ',
    "",
    None,
]
STATUSES = (
    ["Active"] * 8 + ["NPA"] * 4 + ["Closed", "Written-off", "npa", "Active ", "", None]
)
DPD_VALUES = [0] * 6 + [30, 30, 45, 60, 90, 91, 180, 360, 400, -1, None]
BALANCES = [100, 250.5, 500.5, 1000, 49.5, 0.18, 0.01, 0, -250.5, 98765.43, None]
PAYMENT_AMOUNTS = [10, 10, 10, 2.5, 0.01, 0, -2.5, None]
RATES = [12, 8.5, 19.99, 100, 100.01, 0, -2, -1200, None]
BOUNDARY_PERCENTAGES = [5, 5.01, 14.99, 15, 55, 70, 71, None]
RATIOS = [0.5, 0.125, 0.3333, 1, 1.2, 0.0001, 0, -0.05, None]
TENURES = [1, 6, 12, 240, 241, 270, 360, 2147483640, 0, -30, None]

# Due to DST in America/New_York, the first timestamp is nonexistent and the second is ambiguous.
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 6, 30, 23, 59, 59, 999_999),
]
TIME_OFFSETS = [
    timedelta(days=days, microseconds=micros)
    for days in (0, 60, -60)
    for micros in (0, 1, -1)
]

VALID_FIELDS = [
    "7",
    "1",
    "2024",
    "Home",
    "10.5",
    "9.25",
    "Active",
    "Retail",
    "Metro",
    "12",
    "0.31",
    "0",
]
EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        '"3"',
        '"a,b"',
        '"say ""no"""',
        'a"b',
        '"open',
        '"a"b',
        " 3",
        "3 ",
        "+3",
        "-3",
        "003",
        "3.",
        ".5",
    ),
    *(
        "1.234",
        "1e3",
        "٣",
        "3\n",
        "0",
        "13",
        "2147483648",
        "9223372036854775808",
        "9999999999999999.99",
    ),
    *("10000000000000000", "12.5%", "x,y"),
]


def generate_edge_case_tables(seed=7):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "loan_portfolio": _generate_loans(rng),
        "collections": _generate_postings(rng),
        "profit_loss": _generate_monthly_rows(
            rng,
            ("net_interest_income", "opex", "provisions", "pat", "net_margin"),
            PAYMENT_AMOUNTS,
        ),
        "risk_metrics": _generate_monthly_rows(
            rng,
            ("gnpa_pct", "nnpa_pct", "pcr_pct", "car_pct", "cost_of_funds"),
            BOUNDARY_PERCENTAGES,
        ),
        "loan_csv_lines": _generate_csv_lines(rng),
        "loan_tape": [
            _generate_loan(rng, loan_id, rng.choice(MONTHS))
            | {
                name: rng.choice(RATIOS)
                for name in ("outstanding_factor", "collection_ratio", "npa_cap")
            }
            for loan_id in range(400)
        ],
        **_generate_plans(rng),
        "loan_agreements": [
            make_monthly_row(
                rng.choice(MONTHS[:6]),
                loan_id=loan_id,
                tenure_months=rng.choice(TENURES),
            )
            for loan_id in range(3, 80)
        ],
        "collateral_valuations": _generate_valuations(rng),
    }


def _generate_loan(rng, loan_id, period):
    return loan(
        loan_id,
        period,
        rng.choice(BALANCES),
        rng.choice(STATUSES),
        rng.choice(DPD_VALUES),
        product_type=rng.choice(PRODUCTS),
        disbursed_amount=rng.choice(BALANCES),
        customer_segment=rng.choice(["Retail", "MSME", None]),
        geography=rng.choice(GEOGRAPHIES),
        interest_rate=rng.choice(RATES),
        emi_amount=rng.choice(PAYMENT_AMOUNTS),
        customer_id=rng.choice([1, loan_id, loan_id, None]),
        loaded_at=TIMESTAMPS[0],
    )


def _generate_loans(rng):
    rows = [
        _generate_loan(rng, loan_id, period) | {"loaded_at": loaded_at}
        for loan_id in range(-2, 70)
        for period in MONTHS[rng.randrange(14) : rng.choice([8, 12, 17, 17, 17])]
        for loaded_at in rng.sample(TIMESTAMPS, rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3]))
    ]
    null_or_zero_total_rows = [
        loan(100, "2022-08", None, disbursed_amount=None),
        loan(100, "2022-10", 50, "NPA", 90, geography="Rural"),
        loan(101, "2022-10", -50),
        loan(100, "2022-11", 0, "Written-off", disbursed_amount=0),
    ]
    return _add_duplicates(
        rng,
        rows + [row | {"loaded_at": TIMESTAMPS[0]} for row in null_or_zero_total_rows],
    )


def _generate_postings(rng):
    rows = [
        posting(
            loan_id,
            period,
            rng.choice(PAYMENT_AMOUNTS + [10] * 6),
            rng.choice(PAYMENT_AMOUNTS),
            collection_efficiency=rng.choice([0.5, None]),
            posted_at=rng.choice(TIMESTAMPS) + rng.choice(TIME_OFFSETS),
        )
        for loan_id in [*range(75), *[999] * 30]
        for period in [*MONTHS, "2024-07"]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]
    return _add_duplicates(
        rng, [*rows, posting(100, "2022-08", None, None, posted_at=TIMESTAMPS[0])]
    )


def _generate_valuations(rng):
    rows = [
        valuation(loan_id, asset_id, period, rng.choice(BALANCES))
        for loan_id in range(5, 80)
        for asset_id in range(rng.choice([0, 1, 1, 2, 25]))
        for period in rng.sample(periods("2021-11", 40), rng.choice([1, 2, 5]))
    ]
    return _add_duplicates(rng, rows)


def _generate_monthly_rows(rng, columns, choices):
    months = ["2022-07", "2022-08", "2022-10", *rng.sample(MONTHS, 14), "2024-08"]
    return [
        make_monthly_row(period, **{name: rng.choice(choices) for name in columns})
        for period in months
    ]


def _generate_csv_lines(rng):
    records = [
        ",".join([*VALID_FIELDS[:index], field, *VALID_FIELDS[index + 1 :]])
        for index in range(len(VALID_FIELDS))
        for field in EDGE_CASE_FIELDS
    ]
    edge_case_lines = [
        None,
        "",
        " ",
        HEADER,
        ",".join(VALID_FIELDS),
        ",".join(VALID_FIELDS),
        ",".join(VALID_FIELDS[1:]),
    ]
    files = {
        "large.csv": enumerate([HEADER, *records, *edge_case_lines], 1),
        "Large.csv": enumerate([HEADER.upper(), *edge_case_lines], 1),
        "small.csv": enumerate([HEADER, *edge_case_lines], 1),
        "header-only.csv": enumerate([HEADER], 1),
        "null-header.csv": enumerate([None, *edge_case_lines], 1),
        "no-first-line.csv": enumerate([HEADER, *edge_case_lines], 2),
    }
    lines = [
        {"file_name": name, "line_no": line_no, "raw_line": text}
        for name, numbered_lines in files.items()
        for line_no, text in numbered_lines
    ]
    rng.shuffle(lines)
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def _generate_plans(rng):
    def generate_ratios():
        return {
            name: rng.choice(RATIOS)
            for name in ("opex_ratio", "provision_ratio", "nnpa_ratio")
        }

    anchors = [
        make_monthly_row(
            period,
            unit_id=unit_id,
            gnpa_pct=rng.choice([3.2, 3.25, 0.01, 0, -1.11, None]),
        )
        for unit_id in range(1, 12)
        for period in rng.sample(periods("2021-01", 60), rng.choice([1, 2, 6]))
    ]
    volumes = [
        {
            "unit_id": unit_id,
            "product_type": rng.choice([*PRODUCTS, "Gold"]),
            "base_amount": rng.choice(BALANCES),
        }
        for unit_id in [1, 2, 3, 4] * 8
    ]
    return {
        "income_plans": [
            make_monthly_row(
                period, unit_id=unit_id, net_interest_income=rng.choice(BALANCES)
            )
            for unit_id in range(8)
            for period in MONTHS
        ],
        "plan_ratios": [
            {"unit_id": unit_id, "year": year, **generate_ratios()}
            for unit_id in range(1, 9)
            for year in (2022, 2023)
        ],
        "gnpa_anchors": _add_duplicates(
            rng, [*anchors, make_monthly_row("2023-01", unit_id=0, gnpa_pct=None)]
        ),
        "volume_plans": _add_duplicates(rng, volumes),
    }


def _add_duplicates(rng, rows):
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
