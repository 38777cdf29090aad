"""Schemas for all source and warehouse tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
UNIT_AMOUNT = DecimalType(10, 2)
ORDER_AMOUNT = DecimalType(14, 2)
TOTAL_AMOUNT = DecimalType(38, 2)
MONEY = DecimalType(19, 4)
TOTAL_MONEY = DecimalType(38, 4)

DIMENSIONS = ("country", "region", "branch", "product", "category", "channel")


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the base schemas' fields followed by the given nullable columns."""
    new_fields = [
        StructField(name, data_type) for name, data_type in column_types.items()
    ]
    return StructType(
        [field for schema in base_schemas for field in schema] + new_fields
    )


def dimension(name: str) -> StructType:
    """Build the schema of a gold dimension table."""
    return columns(
        **{f"{name}_key": STRING, f"{name}_code": INT, f"{name}_name": STRING}
    )


# File metadata and bronze layer

OBJECT_INVENTORY = columns(
    object_path=STRING, last_modified=TIMESTAMP, content_bytes=BINARY
)
FILES = columns(root=STRING, path=STRING, size=BIGINT, modified_at=TIMESTAMP)
FILE_LOG = columns(
    source_filename=STRING,
    bronze_path=STRING,
    file_size_bytes=BIGINT,
    checksum_sha256=STRING,
    status=STRING,
    error_message=STRING,
    ingested_at=TIMESTAMP,
    source_modified_at=TIMESTAMP,
)
LOADED_FILES = columns(
    source_file=STRING,
    delivered_at=TIMESTAMP,
    size=BIGINT,
    path=STRING,
    ingested_at=TIMESTAMP,
    problem=STRING,
    line_count=BIGINT,
    bronze_batch=INT,
)
BRONZE = columns(
    source_file=STRING, ingested_at=TIMESTAMP, line_number=BIGINT, raw_line=STRING
)

# Silver layer

ORDER = columns(
    order_id=STRING,
    order_date=DATE,
    ship_date=DATE,
    country_raw=STRING,
    region_raw=STRING,
    item_type_raw=STRING,
    sales_channel=STRING,
    branch_raw=STRING,
    category_raw=STRING,
    units_sold=INT,
    unit_price=UNIT_AMOUNT,
    unit_cost=UNIT_AMOUNT,
)
SILVER = columns(ORDER, source_file=STRING, loaded_at=TIMESTAMP)
LIVE_ORDERS = columns(ORDER, BRONZE)
REJECTS = columns(
    source_file=STRING,
    line_number=BIGINT,
    raw_data=STRING,
    rejection_reason=STRING,
    rejected_at=TIMESTAMP,
)
REJECT_HISTORY = columns(columns(reject_id=BIGINT), REJECTS)
WATERMARKS = columns(source_name=STRING, watermark=DATE, updated_at=TIMESTAMP)
LOAD_LOG = columns(
    loaded_at=TIMESTAMP,
    source_name=STRING,
    new_records=BIGINT,
    old_mark=DATE,
    new_mark=DATE,
)
FEED_LOADS = columns(
    source_name=STRING,
    old_mark=DATE,
    new_mark=DATE,
    batch_rows=BIGINT,
    late_rows=BIGINT,
    failing_rows=BIGINT,
    status=STRING,
)
REPLAY_LOG = columns(
    load_day=DATE,
    mark_before=DATE,
    mark_after=DATE,
    rejected=BIGINT,
    late=BIGINT,
    inserted=BIGINT,
    updated=BIGINT,
)

# Master data and gold layer

MASTER_LIST = columns(member_code=INT, member_name=STRING)
MASTER_MEMBERS = columns(columns(list_name=STRING), MASTER_LIST)
SALE = columns(
    order_id=STRING,
    order_date=DATE,
    ship_date=DATE,
    **{f"{name}_key": STRING for name in DIMENSIONS},
    units_sold=INT,
    unit_price=UNIT_AMOUNT,
    unit_cost=UNIT_AMOUNT,
    total_revenue=ORDER_AMOUNT,
    total_cost=ORDER_AMOUNT,
)
FACT = columns(SALE, loaded_at=TIMESTAMP, source_file=STRING)
DASHBOARD_ROLLUP = columns(
    order_month=DATE,
    country=STRING,
    product=STRING,
    channel=STRING,
    order_count=BIGINT,
    units_sold=BIGINT,
    total_revenue=TOTAL_AMOUNT,
    total_cost=TOTAL_AMOUNT,
)
MONTHLY_TOTALS = columns(
    order_month=DATE,
    sales_channel=STRING,
    order_count=BIGINT,
    priced_orders=BIGINT,
    units_sold=BIGINT,
    total_revenue=TOTAL_AMOUNT,
)
MONTHLY_REVENUE = columns(
    order_month=DATE,
    channel=STRING,
    order_count=BIGINT,
    units_sold=BIGINT,
    total_revenue=TOTAL_AMOUNT,
)

# Observability

TASK_RUNS = columns(
    run_id=STRING,
    dag_run_id=STRING,
    source_name=STRING,
    task_id=STRING,
    status=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    error_message=STRING,
    records_processed=BIGINT,
)
TEST_RESULTS = columns(
    test_name=STRING,
    status=STRING,
    failure_count=BIGINT,
    details=STRING,
    snapshot_at=TIMESTAMP,
)
ROW_COUNTS = columns(
    snapshot_at=TIMESTAMP, layer=STRING, table_name=STRING, row_count=BIGINT
)
FEED_ROW_COUNTS = columns(
    snapshot_at=TIMESTAMP,
    source_name=STRING,
    layer=STRING,
    table_name=STRING,
    row_count=BIGINT,
)
FRESHNESS = columns(
    measured_at=TIMESTAMP,
    source_name=STRING,
    last_source_file_ts=TIMESTAMP,
    gold_layer_updated_at=TIMESTAMP,
    freshness_lag_hours=DOUBLE,
    is_stale=BOOLEAN,
)
LINE_OUTCOMES = columns(
    source_name=STRING, ingest_day=DATE, outcome=STRING, line_count=BIGINT
)
ALERTS = columns(
    raised_at=TIMESTAMP,
    alert_kind=STRING,
    source_name=STRING,
    waiting_files=BIGINT,
    waiting_since=TIMESTAMP,
    lag_hours=DOUBLE,
    message=STRING,
)
FAILED_ATTEMPTS = columns(
    dag_run_id=STRING, task_id=STRING, started_at=TIMESTAMP, seen_at=TIMESTAMP
)
FAILURE_ALERTS = columns(
    dag_run_id=STRING,
    task_id=STRING,
    failed_attempts=BIGINT,
    first_attempt_at=TIMESTAMP,
    last_attempt_at=TIMESTAMP,
)

# Legacy system extracts

EXTRACT_LINES = columns(file_path=STRING, line_number=BIGINT, raw_line=STRING)
EXTRACT = columns(
    region=INT,
    country=INT,
    item_type=INT,
    sales_channel=INT,
    order_date=DATE,
    order_id=BIGINT,
    ship_date=DATE,
    units_sold=INT,
    unit_price=UNIT_AMOUNT,
    unit_cost=UNIT_AMOUNT,
)
EXTRACT_RAW = columns(**dict.fromkeys(EXTRACT.names, STRING))
BAD_LINES = columns(
    file_path=STRING,
    line_number=BIGINT,
    error_kind=STRING,
    field_number=INT,
    raw_line=STRING,
)

# Web sales cube

ORDER_LINES = columns(
    order_number=STRING,
    line_number=BIGINT,
    product_key=BIGINT,
    customer_key=BIGINT,
    territory_key=BIGINT,
    promotion_key=BIGINT,
    currency_key=BIGINT,
    order_date=DATE,
    due_date=DATE,
    ship_date=DATE,
    revision_number=INT,
    order_quantity=INT,
    unit_price=MONEY,
    extended_amount=MONEY,
    discount_pct=DOUBLE,
    discount_amount=DOUBLE,
    standard_cost=MONEY,
    total_product_cost=MONEY,
    sales_amount=MONEY,
    tax_amount=MONEY,
    freight=MONEY,
    tracking_number=STRING,
    customer_po_number=STRING,
)
ORDER_REASONS = columns(order_number=STRING, line_number=BIGINT, reason_key=BIGINT)
CUSTOMERS = columns(
    customer_key=BIGINT,
    customer_code=STRING,
    first_name=STRING,
    last_name=STRING,
    email_address=STRING,
    birth_date=DATE,
    marital_status=STRING,
    gender=STRING,
    yearly_income=MONEY,
    total_children=INT,
    education=STRING,
    occupation=STRING,
    house_owner_flag=STRING,
    cars_owned=INT,
    commute_distance=STRING,
    address_line=STRING,
)
PRODUCTS = columns(
    product_key=BIGINT,
    product_code=STRING,
    english_name=STRING,
    spanish_name=STRING,
    french_name=STRING,
    color=STRING,
    product_line=STRING,
    standard_cost=MONEY,
    list_price=MONEY,
    description=STRING,
)
TERRITORIES = columns(
    territory_key=BIGINT,
    territory_region=STRING,
    territory_country=STRING,
    territory_group=STRING,
)
