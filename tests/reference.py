"""Comparing a job's result with its DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from tidemark.plans import reference_sql

TABLES = ["document_links", "content_versions", "version_payloads", "sync_state", "contacts", "contact_export"]


def duckdb_rows(tables_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    cursor = con.execute(reference_sql(name))
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(row) for row in df.collect()]


def compare(spark_result, reference) -> list[str]:
    """Differences between two (columns, rows) results; empty when equal as multisets."""
    s_cols, s_rows = spark_result
    r_cols, r_rows = reference
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in r_cols]:
        problems.append(f"columns differ: {s_cols} vs {r_cols}")
        return problems
    left = Counter(tuple(_norm(v) for v in row) for row in s_rows)
    right = Counter(tuple(_norm(v) for v in row) for row in r_rows)
    if left != right:
        only_left = list((left - right).elements())[:3]
        only_right = list((right - left).elements())[:3]
        problems.append(
            f"rows differ: {sum(left.values())} vs {sum(right.values())}; "
            f"only in job: {only_left}; only in reference: {only_right}"
        )
    return problems
