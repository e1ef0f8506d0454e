"""Column names and schema definitions for the marketplace tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDER_ID = "order_id"
PURCHASE_TIME = "order_purchase_timestamp"
DELIVERY_TIME = "order_delivered_customer_date"
CATEGORY = "product_category_name_english"
DURATION = "delivery_time_days"
LABEL = "is_long_delivery"

# Ingestion metadata columns. They track arrival order and are never part of the record itself.
BATCH_NO = "batch_no"
ROW_ID = "row_id"
ARRIVAL_ORDER = (BATCH_NO, ROW_ID)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()
TEXT_ARRAY = ArrayType(TEXT)


def struct_of(**fields: DataType) -> StructType:
    """Build a StructType with the given nullable fields, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SHOP_EXPORT_SCHEMAS = {
    "shop_orders": struct_of(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        order_approved_at=TIME,
        order_delivered_carrier_date=TIME,
        order_delivered_customer_date=TIME,
        order_estimated_delivery_date=TIME,
    ),
    "order_items": struct_of(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
    "order_payments": struct_of(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=DOUBLE,
    ),
    "shop_customers": struct_of(customer_id=TEXT, customer_state=TEXT),
    "sellers": struct_of(seller_id=TEXT, seller_state=TEXT),
    "products": struct_of(product_id=TEXT, product_category_name=TEXT),
    "category_translation": struct_of(
        product_category_name=TEXT, product_category_name_english=TEXT
    ),
}

_FEATURE_TYPES = dict(
    customer_state=TEXT,
    seller_state=TEXT,
    product_category_name_english=TEXT,
    items_count=LONG,
    price_sum=DOUBLE,
    freight_value_sum=DOUBLE,
    payments_count=LONG,
    payment_value_sum=DOUBLE,
    payment_type_main=TEXT,
    payment_installments_max=INT,
    same_state_flag=INT,
    purchase_month=INT,
    purchase_dayofweek=INT,
    purchase_hour=INT,
    is_weekend=INT,
)

ORDER_RECORD = struct_of(
    order_id=TEXT,
    customer_id=TEXT,
    order_status=TEXT,
    order_purchase_timestamp=TIME,
    **_FEATURE_TYPES,
    delivery_time_days=DOUBLE,
    is_long_delivery=INT,
)

ORDER_FEED = StructType([*struct_of(row_id=LONG, batch_no=INT), *ORDER_RECORD])

SCORING_REQUESTS = struct_of(
    request_id=LONG,
    order_id=TEXT,
    order_purchase_timestamp=TEXT,
    **_FEATURE_TYPES,
    order_note=TEXT,
)

# Types for the columns an order CSV may contain. Counts are doubles because imputed values can be fractional.
ORDER_FILE = struct_of(
    request_id=LONG,
    row_id=LONG,
    batch_no=INT,
    **{
        field.name: (
            DOUBLE if isinstance(field.dataType, NumericType) else field.dataType
        )
        for field in ORDER_RECORD
    },
)

METRICS_SCHEMA = struct_of(accuracy=DOUBLE, precision=DOUBLE, recall=DOUBLE, f1=DOUBLE)

MODEL_BUNDLE = struct_of(
    fills=ArrayType(struct_of(column_name=TEXT, fill_number=DOUBLE, fill_text=TEXT)),
    features=ArrayType(
        struct_of(
            feature_name=TEXT, column_name=TEXT, category=TEXT, coefficient=DOUBLE
        )
    ),
    intercept=DOUBLE,
    nodes=ArrayType(
        struct_of(
            node_no=INT,
            feature_name=TEXT,
            threshold=DOUBLE,
            left_no=INT,
            right_no=INT,
            weight_0=DOUBLE,
            weight_1=DOUBLE,
        )
    ),
)

MODEL_REGISTRY = struct_of(
    entry_id=LONG,
    deployment=TEXT,
    model_version=TEXT,
    batch_id=TEXT,
    model_type=TEXT,
    model_params=TEXT,
    validation_metrics=METRICS_SCHEMA,
    training_metrics=METRICS_SCHEMA,
    created_at=TIME,
    bundle=MODEL_BUNDLE,
)

HISTORY_LOG = struct_of(line_id=LONG, deployment=TEXT, log_name=TEXT, line_text=TEXT)

FOLD_RESULTS = struct_of(
    search_id=LONG,
    candidate_no=INT,
    model_type=TEXT,
    model_params=TEXT,
    fold_no=INT,
    true_pos=LONG,
    false_pos=LONG,
    false_neg=LONG,
    true_neg=LONG,
)

TABLE_SCHEMAS = {
    **SHOP_EXPORT_SCHEMAS,
    "order_feed": ORDER_FEED,
    "scoring_requests": SCORING_REQUESTS,
    "model_registry": MODEL_REGISTRY,
    "history_log": HISTORY_LOG,
    "fold_results": FOLD_RESULTS,
}
