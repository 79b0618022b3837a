"""Warehouse table schemas, star schema dimensions and the order document schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]

MONEY_TYPE = "decimal(12,2)"
RATING_TYPE = "decimal(3,2)"

# The customer id shared by all anonymous buyers, and the id prefix for load-test orders.
WALK_IN_CUSTOMER = "CU-WALKIN"
LOAD_TEST_PREFIX = "ORD-SCALE-"

# Default source names for audit records; jobs can override them.
SOURCE_DATABASE = "landing"
SOURCE_COLLECTION = "orders_raw"

SOURCE = "order_docs"
LANDING = "landing_orders"
LANDING_UNKEYED = "landing_unkeyed"
BATCH_RUNS = "batch_runs"
BRONZE = "bronze_orders"
SILVER = "silver_orders"
REJECTED = "silver_rejected"
FACTS = "fact_sales"
CHECK_RESULTS = "check_results"
JOB_AUDIT = "job_audit"
DEAD_LETTERS = "dead_letters"


@dataclass(frozen=True)
class Field:
    """An order field, with its path in the source document and its data type in the warehouse."""

    path: str
    type: str = "string"
    required: bool = False


ORDER_FIELDS = {
    "order_id": Field("order_id", required=True),
    "sold_at": Field("sold_at", "timestamp", required=True),
    "quantity": Field("quantity", "int", required=True),
    "price": Field("price", MONEY_TYPE, required=True),
    "discount": Field("discount", MONEY_TYPE, required=True),
    "tax": Field("tax", MONEY_TYPE, required=True),
    "customer_id": Field("customer.customer_id", required=True),
    "customer_name": Field("customer.customer_name", required=True),
    "customer_phone_number": Field("customer.phone_number"),
    "customer_email": Field("customer.email"),
    "customer_membership": Field("customer.membership"),
    "product_id": Field("product.product_id", required=True),
    "product_name": Field("product.product_name", required=True),
    "product_category": Field("product.product_category"),
    "product_brand": Field("product.product_brand"),
    "quantity_in_stock": Field("product.quantity_in_stock", "int"),
    "retailer_id": Field("retailer.retailer_id", required=True),
    "retailer_name": Field("retailer.retailer_name", required=True),
    "retailer_phone_number": Field("retailer.phone_number"),
    "retailer_email": Field("retailer.email"),
    "retailer_rating": Field("retailer.rating", RATING_TYPE),
    "street": Field("address.street", required=True),
    "commune_ward": Field("address.commune_ward", required=True),
    "province_city": Field("address.province_city", required=True),
    "payment_type": Field("payment.payment_type", required=True),
    "method_provider": Field("payment.method_provider", required=True),
}
ORDER_COLUMNS = {name: spec.type for name, spec in ORDER_FIELDS.items()}
ORDER_SECTIONS = ("customer", "product", "retailer", "address", "payment")
REQUIRED_STRING_FIELDS = tuple(
    name
    for name, spec in ORDER_FIELDS.items()
    if spec.required and spec.type == "string"
)
AMOUNT_FIELDS = ("price", "discount", "tax")
MEASURE_FIELDS = ("quantity", *AMOUNT_FIELDS)


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension. ``attributes`` maps dimension columns to their source order columns."""

    name: str
    natural_key: tuple[str, ...]
    attributes: Columns = field(default_factory=dict)

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def has_surrogate(self) -> bool:
        """Whether the key is a surrogate key. False for the date dimension, whose key is derived from the date."""
        return self.key not in self.natural_key


CUSTOMER = Dimension(
    "customer",
    ("customer_id",),
    {
        "customer_name": "customer_name",
        "phone_number": "customer_phone_number",
        "email": "customer_email",
        "membership": "customer_membership",
    },
)
PRODUCT = Dimension(
    "product",
    ("product_id",),
    {
        name: name
        for name in (
            "product_name",
            "product_category",
            "product_brand",
            "quantity_in_stock",
        )
    },
)
RETAILER = Dimension(
    "retailer",
    ("retailer_id",),
    {
        "retailer_name": "retailer_name",
        "phone_number": "retailer_phone_number",
        "email": "retailer_email",
        "rating": "retailer_rating",
    },
)
DATE = Dimension(
    "date",
    ("date_key",),
    {name: name for name in ("full_date", "cal_day", "cal_month", "cal_year")},
)
ADDRESS = Dimension("address", ("street", "commune_ward", "province_city"))
PAYMENT = Dimension("payment", ("payment_type", "method_provider"))
DIMENSIONS = (CUSTOMER, PRODUCT, RETAILER, DATE, ADDRESS, PAYMENT)

# LAYER_TABLES retain the rows of every batch. CORE_TABLES are the tables expected in a folder of plain files.
LAYER_TABLES = {BRONZE, SILVER, REJECTED}
CORE_TABLES = (
    SOURCE,
    BATCH_RUNS,
    BRONZE,
    SILVER,
    REJECTED,
    FACTS,
    *(dimension.table for dimension in DIMENSIONS),
)

FACT_COLUMNS = {
    "order_id": "string",
    "customer_key": "bigint",
    "retailer_key": "bigint",
    "product_key": "bigint",
    "quantity": "int",
    "price": MONEY_TYPE,
    "discount": MONEY_TYPE,
    "tax": MONEY_TYPE,
    "date_key": "bigint",
    "address_key": "bigint",
    "payment_key": "bigint",
    "loaded_at": "timestamp",
}
LINEAGE_COLUMNS = {"batch_id": "string", "silver_id": "bigint"}

DOCUMENT_COLUMNS = {
    "doc_seq": "bigint",
    "mongo_id": "string",
    "written_at": "timestamp",
    "shard_key": "string",
    "payload": "string",
}

TABLES: dict[str, Columns] = {
    SOURCE: DOCUMENT_COLUMNS,
    LANDING: {"order_id": "string", **DOCUMENT_COLUMNS},
    LANDING_UNKEYED: DOCUMENT_COLUMNS,
    BATCH_RUNS: {
        "batch_id": "string",
        "job_name": "string",
        "source_database": "string",
        "source_collection": "string",
        "started_at": "timestamp",
        "bronze_completed_at": "timestamp",
        "silver_completed_at": "timestamp",
        "gold_completed_at": "timestamp",
        "finished_at": "timestamp",
        "status": "string",
        "error_message": "string",
        "extracted_count": "bigint",
        "silver_accepted_count": "bigint",
        "silver_rejected_count": "bigint",
        "gold_loaded_count": "bigint",
    },
    BRONZE: {
        "bronze_id": "bigint",
        "batch_id": "string",
        "mongo_id": "string",
        "source_collection": "string",
        "payload": "string",
        "payload_hash": "string",
        "extracted_at": "timestamp",
        "doc_seq": "bigint",
    },
    SILVER: {
        "silver_id": "bigint",
        "bronze_id": "bigint",
        "batch_id": "string",
        "mongo_id": "string",
        "payload_hash": "string",
        **ORDER_COLUMNS,
        "cleaned_at": "timestamp",
    },
    REJECTED: {
        "rejected_id": "bigint",
        "bronze_id": "bigint",
        "batch_id": "string",
        "mongo_id": "string",
        "order_id": "string",
        "reject_reason": "string",
        "rejected_at": "timestamp",
    },
    CUSTOMER.table: {
        "customer_key": "bigint",
        "customer_id": "string",
        "customer_name": "string",
        "phone_number": "string",
        "email": "string",
        "membership": "string",
    },
    PRODUCT.table: {
        "product_key": "bigint",
        "product_id": "string",
        "product_name": "string",
        "product_category": "string",
        "product_brand": "string",
        "quantity_in_stock": "int",
    },
    RETAILER.table: {
        "retailer_key": "bigint",
        "retailer_id": "string",
        "retailer_name": "string",
        "phone_number": "string",
        "email": "string",
        "rating": RATING_TYPE,
    },
    DATE.table: {
        "date_key": "bigint",
        "full_date": "date",
        "cal_day": "smallint",
        "cal_month": "smallint",
        "cal_year": "int",
    },
    ADDRESS.table: {
        "address_key": "bigint",
        "street": "string",
        "commune_ward": "string",
        "province_city": "string",
    },
    PAYMENT.table: {
        "payment_key": "bigint",
        "payment_type": "string",
        "method_provider": "string",
    },
    FACTS: {**FACT_COLUMNS, **LINEAGE_COLUMNS},
    CHECK_RESULTS: {
        "check_id": "bigint",
        "batch_id": "string",
        "layer": "string",
        "check_name": "string",
        "status": "string",
        "severity": "string",
        "checked_count": "bigint",
        "failed_count": "bigint",
        "details": "string",
        "created_at": "timestamp",
    },
    JOB_AUDIT: {
        "job_id": "bigint",
        "job_name": "string",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "status": "string",
        "records_processed": "bigint",
        "error_count": "bigint",
    },
    DEAD_LETTERS: {
        "error_id": "bigint",
        "job_id": "bigint",
        "source_system": "string",
        "doc_seq": "bigint",
        "stage": "string",
        "failed_field": "string",
        "record_data": "string",
        "error_message": "string",
        "error_time": "timestamp",
    },
}


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
