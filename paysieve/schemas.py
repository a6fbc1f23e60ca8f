"""Schemas for the input datasets, the history store and the search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(20, 2)
MONEY_TOTAL = DecimalType(38, 2)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``columns``."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select the columns of ``target_schema`` by name and cast them to its types."""
    return df.selectExpr(
        *[
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in target_schema
        ]
    )


def empty_dataframe(spark: SparkSession, target_schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    null_row_df = spark.range(1).selectExpr(
        *[f"NULL AS `{name}`" for name in target_schema.names]
    )
    return conform_to_schema(null_row_df, target_schema).limit(0)


PAYMENT = schema(
    transaction_id=STRING,
    user_id=INT,
    amount=DOUBLE,
    currency=STRING,
    timestamp=LONG,
    location=STRING,
    merchant_id=INT,
)
PAYMENT_CONTENT = [name for name in PAYMENT.names if name != "transaction_id"]

MESSAGE = schema(msg_offset=LONG, broker_time=TIMESTAMP, value=BINARY)
RECORD = schema(schema(arrival_no=LONG, received_at=TIMESTAMP), PAYMENT)

REJECTED_MESSAGE = schema(MESSAGE, transaction_id=STRING, reason=STRING)
REJECTED_RECORD = schema(RECORD, reason=STRING)

HISTORY = schema(
    transaction_id=STRING,
    user_id=INT,
    amount=MONEY,
    currency=STRING,
    timestamp=LONG,
    datetime=TIMESTAMP,
    location=STRING,
    merchant_id=INT,
    is_suspicious_rule=BOOLEAN,
    created_at=TIMESTAMP,
)
# History constraints: non-nullable columns and maximum string lengths in code points.
HISTORY_REQUIRED = ("transaction_id", "user_id", "amount", "currency", "timestamp")
HISTORY_MAX_LENGTHS = {"transaction_id": 255, "currency": 10, "location": 255}

INDEX = schema(
    transaction_id=STRING,
    user_id=LONG,
    amount=FLOAT,
    currency=STRING,
    timestamp=LONG,
    location=STRING,
    merchant_id=LONG,
    at_timestamp=TIMESTAMP,
    datetime=TIMESTAMP,
    is_suspicious_rule=BOOLEAN,
    indexed_at=TIMESTAMP,
)

DELIVERY = schema(
    attempt_id=LONG,
    sent_at=TIMESTAMP,
    transaction_id=STRING,
    status_code=INT,
    error_text=STRING,
)
REVIEW = schema(
    review_id=LONG, transaction_id=STRING, reviewed_at=TIMESTAMP, is_fraud=BOOLEAN
)
THRESHOLD_SETTING = schema(
    setting_id=LONG, currency=STRING, valid_from=TIMESTAMP, threshold=DOUBLE
)
