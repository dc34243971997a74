"""Order-insensitive comparison of Spark results with reference SQL in DuckDB."""

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["txn_raw", "txn_csv_lines", "txn_messages", "txn_scored", "txn_labels", "risk_models"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v, places: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows(pdf: pd.DataFrame, places: int = 9) -> list:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted((tuple(norm(x, places) for x in r) for r in pdf.itertuples(index=False)), key=repr)


def assert_same(spark_df, sql: str, data_dir: str, places: int = 9):
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows(got, places), rows(want, places)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:3]
