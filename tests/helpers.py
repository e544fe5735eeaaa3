"""Helpers to build small inputs and compare results."""

import datetime
from decimal import Decimal

import duckdb

from parkledger.schema import VISIT_LINES_SCHEMA, VISITS_TABLE_SCHEMA


def lines_frame(spark, text: str, file_name: str = "landing/test.csv"):
    """A visit_lines frame from CSV text, one row per physical line."""
    rows = [(file_name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, VISIT_LINES_SCHEMA)


def ts(text: str) -> datetime.datetime:
    """A UTC instant as a naive datetime (the session runs in UTC)."""
    return datetime.datetime.fromisoformat(text)


def visits_frame(spark, rows):
    """A visits frame from tuples in visits-table column order."""
    return spark.createDataFrame(rows, VISITS_TABLE_SCHEMA)


def normalise(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(rows):
    """Rows as sorted tuples, ignoring order; timestamps in naive UTC."""
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str):
    """Run a plain SQL statement over the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for table in ("sites", "visits", "visit_updates", "visit_lines"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return rows_of(con.sql(sql).fetchall())


def as_dict(df, key="site_id", value="total"):
    return {r[key]: r[value] for r in df.collect()}


def money(text: str) -> Decimal:
    return Decimal(text)
