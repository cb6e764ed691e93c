"""Compares jobs with DuckDB SQL over the same tables."""

import os
from collections import Counter

import duckdb


def rows_of_sql(sql, folder):
    """The rows of ``sql``, with every Parquet file of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return Counter(con.execute(sql).fetchall())


def rows_of_job(df):
    return Counter(tuple(r) for r in df.collect())
