"""Comparison helpers shared by the tests."""

import math

import duckdb


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def _order_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def canonical(rows):
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=_order_key)


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for table in ("stock_export", "group_sheet", "min_stock", "supplier_offers"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    result = con.execute(sql)
    return [c[0] for c in result.description], result.fetchall()
