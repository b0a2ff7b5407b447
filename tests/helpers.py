import math

import duckdb
import pandas as pd

RAW_DDL = ("row_id bigint, InvoiceNo string, StockCode string, Description string, Quantity double, "
           "InvoiceDate string, UnitPrice double, CustomerID double, Country string")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows(seq):
    out = [tuple(norm(x) for x in r) for r in seq]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(data_dir: str, tables=("invoice_lines", "workbook_files", "run_reports")):
    con = duckdb.connect()
    for t in tables:
        con.sql(f"create view {t} as select * from '{data_dir}/{t}.parquet'")
    return con
