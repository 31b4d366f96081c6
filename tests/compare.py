"""Comparing a Spark DataFrame with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLE_NAMES = ("ads_views", "product_views", "advertisers", "published_recs", "published_reruns", "advertiser_periods")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(value):
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return value
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        # Naive values are local time of this process (how PySpark returns them).
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def norm_row(row, json_at: set[int]) -> tuple:
    return tuple(norm(json.loads(v)) if i in json_at and v is not None else norm(v) for i, v in enumerate(row))


def assert_matches(df: DataFrame, folder: str, sql: str, check_names: bool = True, json_cols=("doc",)) -> int:
    """Assert the DataFrame holds exactly the rows the SQL returns (any order).

    Columns named in ``json_cols`` hold JSON text and compare as parsed JSON.
    """
    cols, expected = duck_rows(folder, sql)
    if check_names:
        assert df.columns == cols, f"columns {df.columns} != {cols}"
    json_at = {i for i, c in enumerate(df.columns) if c in json_cols}
    got = Counter(norm_row(r, json_at) for r in df.collect())
    want = Counter(norm_row(r, json_at) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
    return sum(want.values())


def spark_rows(df: DataFrame) -> list[tuple]:
    """The DataFrame's rows, normalised for comparison."""
    return [norm_row(r, set()) for r in df.collect()]
