"""Column definitions: required raw columns, clean columns and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Source columns every raw split must carry, with the type families they may use.
# "integer": any integral type; "text": string; "time": string or timestamp;
# "numeric": any numeric type; "boolean": boolean.
REQUIRED_COLUMNS: dict[str, str] = {
    "_ingest_seq": "integer",
    "transaction_id": "text",
    "account_id": "text",
    "customer_id": "text",
    "timestamp": "time",
    "amount_ngn": "numeric",
    "balance_before_ngn": "numeric",
    "balance_after_ngn": "numeric",
    "transaction_type": "text",
    "channel": "text",
    "status": "text",
    "merchant_name": "text",
    "merchant_category_code": "text",
    "location_lga": "text",
    "location_state": "text",
    "device_id": "text",
    "fraud_flag": "boolean",
}

MONEY_COLUMNS = ("amount_ngn", "balance_before_ngn", "balance_after_ngn")
CATEGORY_COLUMNS = ("transaction_type", "channel", "status", "location_state")
DERIVED_COLUMNS = (
    "transaction_date",
    "tx_year",
    "tx_quarter",
    "tx_month",
    "tx_hour",
    "day_of_week",
    "is_weekend",
    "balance_integrity_ok",
)


def type_is_usable(family: str, dtype: T.DataType) -> bool:
    """Whether a column of ``dtype`` can serve a required column of ``family``."""
    if family == "integer":
        return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if family == "text":
        return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))
    if family == "time":
        return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType, T.TimestampType,
                                  T.TimestampNTZType))
    if family == "numeric":
        return isinstance(dtype, T.NumericType)
    if family == "boolean":
        return isinstance(dtype, T.BooleanType)
    raise ValueError(f"unknown type family {family!r}")


# Warehouse tables: column name -> SQL type, in table order. VARCHAR widths and
# DECIMAL(14,2) money are the warehouse's declared types.
WAREHOUSE_DDL: dict[str, list[tuple[str, str]]] = {
    "dim_customer": [("customer_id", "VARCHAR(30)")],
    "dim_account": [("account_id", "VARCHAR(30)"), ("customer_id", "VARCHAR(30)")],
    "dim_merchant": [
        ("merchant_id", "INT"),
        ("merchant_name", "VARCHAR(100)"),
        ("merchant_category_code", "VARCHAR(10)"),
    ],
    "dim_location": [
        ("location_id", "INT"),
        ("location_lga", "VARCHAR(50)"),
        ("location_state", "VARCHAR(50)"),
    ],
    "fact_transactions": [
        ("transaction_id", "VARCHAR(50)"),
        ("account_id", "VARCHAR(30)"),
        ("merchant_id", "INT"),
        ("location_id", "INT"),
        ("timestamp", "TIMESTAMP_NTZ"),
        ("transaction_date", "DATE"),
        ("amount_ngn", "DECIMAL(14,2)"),
        ("balance_before_ngn", "DECIMAL(14,2)"),
        ("balance_after_ngn", "DECIMAL(14,2)"),
        ("transaction_type", "VARCHAR(10)"),
        ("channel", "VARCHAR(10)"),
        ("status", "VARCHAR(10)"),
        ("device_id", "VARCHAR(50)"),
        ("fraud_flag", "BOOLEAN"),
        ("tx_year", "INT"),
        ("tx_quarter", "INT"),
        ("tx_month", "INT"),
        ("tx_hour", "INT"),
        ("day_of_week", "INT"),
        ("is_weekend", "BOOLEAN"),
        ("balance_integrity_ok", "BOOLEAN"),
    ],
}

# Parents before children: the order tables are created and loaded in.
WAREHOUSE_TABLES = ("dim_customer", "dim_account", "dim_merchant", "dim_location",
                    "fact_transactions")

PRIMARY_KEYS = {
    "dim_customer": "customer_id",
    "dim_account": "account_id",
    "dim_merchant": "merchant_id",
    "dim_location": "location_id",
    "fact_transactions": "transaction_id",
}

NATURAL_KEYS = {
    "dim_merchant": ("merchant_name", "merchant_category_code"),
    "dim_location": ("location_lga", "location_state"),
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("fact_transactions", "account_id", "dim_account", "account_id"),
    ("fact_transactions", "merchant_id", "dim_merchant", "merchant_id"),
    ("fact_transactions", "location_id", "dim_location", "location_id"),
    ("dim_account", "customer_id", "dim_customer", "customer_id"),
)


def varchar_widths() -> dict[tuple[str, str], int]:
    """(table, column) -> declared character width for every VARCHAR column."""
    out = {}
    for table, cols in WAREHOUSE_DDL.items():
        for name, sql_type in cols:
            if sql_type.startswith("VARCHAR("):
                out[(table, name)] = int(sql_type[len("VARCHAR("):-1])
    return out


def spark_type(sql_type: str) -> T.DataType:
    """Spark type used to hold a warehouse column in Parquet."""
    if sql_type.startswith("VARCHAR"):
        return T.StringType()
    return {
        "INT": T.IntegerType(),
        "TIMESTAMP_NTZ": T.TimestampNTZType(),
        "DATE": T.DateType(),
        "DECIMAL(14,2)": T.DecimalType(14, 2),
        "BOOLEAN": T.BooleanType(),
    }[sql_type]


def warehouse_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in WAREHOUSE_DDL[table]])
