"""Declared schemas of the raw and clean invoice tables, and required-column checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw invoice lines as exported by the order system (loaded_at is optional metadata).
RAW_TYPES: dict[str, T.DataType] = {
    "row_id": T.LongType(),
    "InvoiceNo": T.StringType(),
    "StockCode": T.StringType(),
    "Description": T.StringType(),
    "Quantity": T.DoubleType(),
    "InvoiceDate": T.StringType(),
    "UnitPrice": T.DoubleType(),
    "CustomerID": T.DoubleType(),
    "Country": T.StringType(),
}
RAW_REQUIRED = list(RAW_TYPES)

CLEAN_COLUMNS = [
    "row_id", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
    "UnitPrice", "CustomerID", "Country", "InvoiceYear", "InvoiceMonth", "InvoiceDay",
    "InvoiceHour", "InvoiceWeekday", "TotalPrice",
]

CLEAN_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.DoubleType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
    T.StructField("InvoiceYear", T.IntegerType()),
    T.StructField("InvoiceMonth", T.IntegerType()),
    T.StructField("InvoiceDay", T.IntegerType()),
    T.StructField("InvoiceHour", T.IntegerType()),
    T.StructField("InvoiceWeekday", T.StringType()),
    T.StructField("TotalPrice", T.DoubleType()),
])


class MissingColumnsError(ValueError):
    """Raised when an input table lacks columns a job needs."""


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing required column(s): {', '.join(missing)}")


def conform_raw(df: DataFrame) -> DataFrame:
    """Check the raw columns and cast them to the declared types.

    InvoiceDate may arrive as text or as a timestamp; a timestamp is kept (cleaning accepts
    both). Extra columns pass through unchanged, after the declared ones.
    """
    require_columns(df, RAW_REQUIRED, "raw invoice lines")
    cols = []
    for name, dtype in RAW_TYPES.items():
        field = df.schema[name].dataType
        if name == "InvoiceDate" and isinstance(field, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.col(name).cast(T.TimestampNTZType()).alias(name))
        elif field == dtype:
            cols.append(F.col(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    extra = [F.col(c) for c in df.columns if c not in RAW_TYPES]
    return df.select(*cols, *extra)
