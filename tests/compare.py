"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

import folio

SQL_DIR = Path(folio.__file__).resolve().parent / "plans" / "sql"
TABLES = ("book_reviews", "review_jsonl", "stop_word_lines", "prepared_reviews", "documents", "pages")


def normalize(value, digits: int = 6):
    """A hashable, comparable form of a cell: floats rounded, lists as tuples, UTC times."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, digits)) for k, v in value.items()))
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(records, digits: int = 6) -> Counter:
    return Counter(tuple(normalize(v, digits) for v in r) for r in records)


def duckdb_rows(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return _project(con.sql(sql), columns)


def _project(rel, columns):
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def assert_same(spark_df, folder: str, name: str, digits: int = 6) -> None:
    """Spark's rows equal the expected SQL's rows, as multisets."""
    columns = spark_df.columns
    ours = rows_of([tuple(r) for r in spark_df.collect()], digits)
    theirs = rows_of(duckdb_rows(folder, expected_sql(name), columns), digits)
    missing = theirs - ours
    extra = ours - theirs
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
