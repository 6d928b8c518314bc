"""Declared table schemas, and the column names shared by the sales and cost sides."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SALES, COST = SIDES = ("sales", "cost")

ORG_KEY = ["company_id", "warehouse_base_id"]
ORG_DAY_KEY = [*ORG_KEY, "target_date"]
# Each side has at most one report per business key.
BUSINESS_KEY = [*ORG_DAY_KEY, "title_id"]

COMPANIES = "companies"
WAREHOUSES = "warehouse_bases"
TITLES = {side: f"{side}_account_titles" for side in SIDES}
REPORTS = {side: f"{side}_daily_reports" for side in SIDES}
ITEMS = {side: f"{side}_daily_report_items" for side in SIDES}
MASTER_TABLES = (COMPANIES, WAREHOUSES, *TITLES.values())
FACT_TABLES = (*REPORTS.values(), *ITEMS.values())
# In dependency order: each table comes after the tables it references.
LEDGER_TABLES = (*MASTER_TABLES, *FACT_TABLES)

POSTINGS = "ledger_postings"
UPLOADS = "report_uploads"
ITEM_CHANGES = "sales_item_changes"
USER_REPORTS = "user_daily_reports"
DOCUMENTS = "documents"

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
PRICE = DecimalType(9, 3)
AMOUNT = DecimalType(13, 3)

# Stored column name -> shared name that the library uses for both sides.
SHARED_COLUMN_NAMES = {
    REPORTS[SALES]: {"id": "report_id", "sales_account_title_id": "title_id"},
    REPORTS[COST]: {"id": "report_id", "cost_account_title_id": "title_id"},
    ITEMS[SALES]: {"id": "item_id", "sales_daily_report_id": "report_id"},
    ITEMS[COST]: {
        "id": "item_id",
        "cost_daily_report_id": "report_id",
        "cost_price": "price",
        "cost_amount": "amount",
    },
}


def stored_column_name(table: str, shared_name: str) -> str:
    """Return the stored name of a shared column in a report or item table."""
    shared_to_stored = {
        shared: stored for stored, shared in SHARED_COLUMN_NAMES[table].items()
    }
    return shared_to_stored.get(shared_name, shared_name)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _build_audited_schema(**column_types: DataType) -> StructType:
    return _build_schema(**column_types, created_at=TIME, updated_at=TIME)


def _to_stored_schema(table: str, shared_schema: StructType) -> StructType:
    return _build_schema(
        **{
            stored_column_name(table, field.name): field.dataType
            for field in shared_schema
        }
    )


MASTER_SCHEMA = _build_audited_schema(id=ID, code=TEXT, name=TEXT)
TITLE_SCHEMA = _build_audited_schema(id=ID, code=TEXT, name=TEXT, disabled=ByteType())
REPORT_SCHEMA = _build_audited_schema(
    report_id=ID, company_id=ID, warehouse_base_id=ID, target_date=DATE, title_id=ID
)
ITEM_SCHEMA = _build_audited_schema(
    item_id=ID, report_id=ID, size=TEXT, quantity=INT, price=PRICE, amount=AMOUNT
)

SCHEMAS = {
    COMPANIES: MASTER_SCHEMA,
    WAREHOUSES: MASTER_SCHEMA,
    **{table: TITLE_SCHEMA for table in TITLES.values()},
    **{table: _to_stored_schema(table, REPORT_SCHEMA) for table in REPORTS.values()},
    **{table: _to_stored_schema(table, ITEM_SCHEMA) for table in ITEMS.values()},
    POSTINGS: _build_schema(
        posting_id=ID,
        side=TEXT,
        company_id=ID,
        warehouse_base_id=ID,
        target_date=DATE,
        title_code=TEXT,
        size=TEXT,
        quantity=INT,
        unit_price=PRICE,
        amount=AMOUNT,
        posted_at=TIME,
        received_at=TIME,
    ),
    UPLOADS: _build_schema(
        upload_id=ID,
        batch_id=ID,
        side=TEXT,
        company_id=ID,
        warehouse_base_id=ID,
        target_date=TEXT,
        title_code=TEXT,
        entries=ArrayType(
            _build_schema(size=TEXT, quantity=TEXT, price=TEXT, amount=TEXT)
        ),
        received_at=TIME,
    ),
    ITEM_CHANGES: _build_schema(
        change_id=ID,
        item_id=ID,
        change_kind=TEXT,
        sales_daily_report_id=ID,
        size=TEXT,
        quantity=INT,
        price=PRICE,
        amount=AMOUNT,
        changed_at=TIME,
        received_at=TIME,
    ),
    USER_REPORTS: _build_schema(
        id=ID, target_date=DATE, user_id=ID, quantity=INT, amount=INT, created=TIME
    ),
    DOCUMENTS: _build_schema(doc_id=ID, text=TEXT),
}

# Length limits in characters.
MAX_CODE_LENGTH = 16
MAX_SIZE_LENGTH = 16
MAX_TEXT_LENGTHS = {
    COMPANIES: {"code": MAX_CODE_LENGTH, "name": 36},
    WAREHOUSES: {"code": MAX_CODE_LENGTH, "name": 36},
    **{table: {"code": MAX_CODE_LENGTH, "name": 32} for table in TITLES.values()},
    **{table: {"size": MAX_SIZE_LENGTH} for table in ITEMS.values()},
}
# The only nullable ledger column.
NULLABLE_COLUMN = "size"

# (table, foreign key column) -> referenced table.
FOREIGN_KEYS = {
    **{
        (table, column): parent
        for table in (*REPORTS.values(), POSTINGS, UPLOADS)
        for column, parent in (
            ("company_id", COMPANIES),
            ("warehouse_base_id", WAREHOUSES),
        )
    },
    **{(REPORTS[side], f"{side}_account_title_id"): TITLES[side] for side in SIDES},
    **{(ITEMS[side], f"{side}_daily_report_id"): REPORTS[side] for side in SIDES},
    (ITEM_CHANGES, "sales_daily_report_id"): REPORTS[SALES],
}
