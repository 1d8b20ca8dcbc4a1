"""Schemas of the tables that the library reads and writes.

Loan and collection amounts are in lakhs, company and unit P&L amounts in crores; a crore is 100 lakhs.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
PERCENT = DecimalType(18, 2)
RATIO = DecimalType(9, 4)
TOTAL = DecimalType(38, 2)


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``, in the order given."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


LOAN_RECORDS = build_schema(
    loan_id=ID,
    month=INT,
    year=INT,
    product_type=TEXT,
    disbursed_amount=MONEY,
    outstanding_amount=MONEY,
    status=TEXT,
    customer_segment=TEXT,
    geography=TEXT,
    interest_rate=PERCENT,
    emi_amount=MONEY,
    dpd_bucket=INT,
)
LOAN_PORTFOLIO = build_schema(*LOAN_RECORDS, customer_id=ID, loaded_at=TIMESTAMP)

COLLECTION_RECORDS = build_schema(
    loan_id=ID,
    month=INT,
    year=INT,
    amount_due=MONEY,
    amount_collected=MONEY,
    collection_efficiency=RATIO,
)
COLLECTIONS = build_schema(*COLLECTION_RECORDS, posted_at=TIMESTAMP)

LOAN_AGREEMENTS = build_schema(loan_id=ID, month=INT, year=INT, tenure_months=INT)
COLLATERAL_VALUATIONS = build_schema(
    loan_id=ID,
    asset_id=ID,
    month=INT,
    year=INT,
    asset_type=TEXT,
    realisable_value=MONEY,
)

PROFIT_LOSS = build_schema(
    month=INT,
    year=INT,
    net_interest_income=MONEY,
    opex=MONEY,
    provisions=MONEY,
    pat=MONEY,
    net_margin=PERCENT,
)
RISK_METRICS = build_schema(
    month=INT,
    year=INT,
    gnpa_pct=PERCENT,
    nnpa_pct=PERCENT,
    pcr_pct=PERCENT,
    car_pct=PERCENT,
    cost_of_funds=PERCENT,
)

UNIT_PROFIT_LOSS = build_schema(
    unit_id=ID,
    month=INT,
    year=INT,
    net_interest_income=MONEY,
    opex=MONEY,
    provisions=MONEY,
    pbt=MONEY,
    tax=MONEY,
    pat=MONEY,
    net_margin=PERCENT,
)
UNIT_RISK_METRICS = build_schema(
    unit_id=ID, month=INT, year=INT, gnpa_pct=PERCENT, nnpa_pct=PERCENT
)

LOAN_CSV_LINES = build_schema(line_id=ID, file_name=TEXT, line_no=INT, raw_line=TEXT)

LOAN_TAPE = build_schema(
    loan_id=ID,
    month=INT,
    year=INT,
    product_type=TEXT,
    disbursed_amount=MONEY,
    status=TEXT,
    customer_segment=TEXT,
    geography=TEXT,
    interest_rate=PERCENT,
    dpd_bucket=INT,
    outstanding_factor=RATIO,
    collection_ratio=RATIO,
    npa_cap=RATIO,
)

INCOME_PLANS = build_schema(unit_id=ID, month=INT, year=INT, net_interest_income=MONEY)
PLAN_RATIOS = build_schema(
    unit_id=ID, year=INT, opex_ratio=RATIO, provision_ratio=RATIO, nnpa_ratio=RATIO
)
GNPA_ANCHORS = build_schema(unit_id=ID, month=INT, year=INT, gnpa_pct=PERCENT)
VOLUME_PLANS = build_schema(unit_id=ID, product_type=TEXT, base_amount=MONEY)
