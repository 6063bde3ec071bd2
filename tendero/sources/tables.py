"""Reading the shop tables with declared schemas and checking required columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns every order-line input must carry (names are case-sensitive).
ORDER_LINE_COLUMNS = (
    "customer_id",
    "order_id",
    "order_date",
    "product_id",
    "product_name",
    "category",
    "price",
    "quantity",
    "total_amount",
    "place",
    "email",
)

# Columns every review input must carry.
REVIEW_COLUMNS = ("customer_id", "order_id", "review_text", "rating", "sentiment")

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("place", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("rating", T.LongType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

CUSTOMER_ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("place", T.StringType()),
        T.StructField("signup_at", T.TimestampNTZType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("marketing_opt_in", T.BooleanType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("active", T.BooleanType()),
    ]
)

DISTRICTS_SCHEMA = T.StructType(
    [
        T.StructField("place", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("delivery_days", T.IntegerType()),
        T.StructField("population", T.LongType()),
    ]
)

UPLOAD_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "customer_accounts": CUSTOMER_ACCOUNTS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "districts": DISTRICTS_SCHEMA,
    "upload_files": UPLOAD_FILES_SCHEMA,
}

REQUIRED = {"order_lines": ORDER_LINE_COLUMNS, "reviews": REVIEW_COLUMNS}


class InputValidationError(ValueError):
    """Raised when an input table lacks required columns; ``missing`` maps table to names."""

    def __init__(self, missing: dict[str, list[str]]):
        self.missing = missing
        parts = [f"{table}: {', '.join(cols)}" for table, cols in missing.items() if cols]
        super().__init__("required columns are missing -- " + "; ".join(parts))


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    schema: T.StructType | None = None,
    **options: str,
) -> DataFrame:
    """Load a table from a splittable file source (Parquet, CSV, JSON, ORC).

    With a schema, Parquet columns are read by name, so the declared types are
    checked against the file and columns are pruned at the scan. CSV is read
    with a header row. Unreadable input raises the reader's error.
    """
    reader = spark.read.format(format)
    if format == "csv":
        reader = (
            reader.option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
        )
        if schema is None:
            reader = reader.option("inferSchema", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None and format != "parquet":
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None and format == "parquet":
        present = set(df.columns)
        df = df.select(
            *[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields if f.name in present],
            *[c for c in df.columns if c not in {f.name for f in schema.fields}],
        )
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the shop tables from ``data_dir`` with its declared schema."""
    return load_table(spark, table_path(data_dir, name), "parquet", SCHEMAS.get(name))


def missing_columns(df: DataFrame, required: tuple[str, ...] | list[str]) -> list[str]:
    """Required names absent from ``df`` (exact, case-sensitive), sorted ascending."""
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def validate_inputs(order_lines: DataFrame, reviews: DataFrame) -> None:
    """Check both inputs' required columns; raise naming the missing columns of both.

    Runs no Spark job: it only compares schema names.
    """
    missing = {
        "order_lines": missing_columns(order_lines, ORDER_LINE_COLUMNS),
        "reviews": missing_columns(reviews, REVIEW_COLUMNS),
    }
    if any(missing.values()):
        raise InputValidationError(missing)
