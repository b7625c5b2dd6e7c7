"""Compare a Spark result with a DuckDB statement over the same Parquet
tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from starhouse.sources.tables import RAW_TABLES


def duck_connection(folder: str, tables=(*RAW_TABLES, "landing_lines")) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def rows_of_spark(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


_SPARK_TYPE_OF_DUCK = {
    "BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DATE": "date", "TIMESTAMP": "timestamp_ntz",
    "DOUBLE": "double", "BOOLEAN": "boolean",
}


def rows_of_duck(con, sql: str, digits: int = 9) -> tuple[list[str], list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    types = [_SPARK_TYPE_OF_DUCK.get(str(d[1]), str(d[1])) for d in rel.description]
    return cols, types, Counter(tuple(_norm(v, digits) for v in row) for row in rel.fetchall())


def assert_same(df, con, sql: str, digits: int = 9) -> None:
    """Assert equal column names, equal column types and equal row multisets."""
    cols, types, expected = rows_of_duck(con, sql, digits)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert spark_types == types, f"types {spark_types} != {types}"
    got = rows_of_spark(df, digits)
    if got != expected:
        missing = list((expected - got).elements())[:5]
        extra = list((got - expected).elements())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(expected.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
