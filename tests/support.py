import math
import os

import duckdb

FEEDS = ("displays", "impressions", "reviews", "review_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _coarse(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.6g}")
    if isinstance(v, (list, tuple)):
        return tuple(_coarse(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(_coarse(x))) for x in row)


def _close(x, y, rel):
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, digits=9):
    """Order-insensitive comparison; doubles agree to a relative 10**-digits."""
    rel = 10.0 ** (-digits)
    a = sorted((tuple(r) for r in actual), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)), f"{x} != {y}"


def check_against_sql(spark_df, folder, sql, digits=9):
    assert_same_rows(rows_of(spark_df), duck(folder, sql), digits)
