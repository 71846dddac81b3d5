"""Helpers that compare a Spark result with a DuckDB statement over the same tables.

The Spark result is written to Parquet and both sides are compared inside
DuckDB as multisets (``EXCEPT ALL`` both ways), with doubles rounded to 6
places, so large results are checked without pulling rows into Python.
"""

from __future__ import annotations

import os
import tempfile

import duckdb

from markbook.sources.schemas import TABLE_NAMES


def _connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = _connect(tables_dir)
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def _rounded(con, table: str) -> str:
    cols = con.execute(f"DESCRIBE {table}").fetchall()
    out = []
    for name, dtype, *_ in cols:
        q = '"' + name.replace('"', '""') + '"'
        if dtype in ("DOUBLE", "FLOAT") or dtype.startswith("DECIMAL"):
            out.append(f"round(CAST({q} AS DOUBLE), 6) AS {q}")
        else:
            out.append(q)
    return f"SELECT {', '.join(out)} FROM {table}"


def assert_same_rows(spark_df, tables_dir: str, sql: str, *, columns: bool = True) -> int:
    """Assert the DataFrame holds exactly the statement's rows; return the row count."""
    out = tempfile.mkdtemp(prefix="markbook-compare-") + "/result"
    spark_df.write.parquet(out)
    con = _connect(tables_dir)
    con.execute(f"CREATE TEMP TABLE want AS {sql}")
    con.execute(f"CREATE TEMP TABLE got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    want_cols = [r[0] for r in con.execute("DESCRIBE want").fetchall()]
    if columns:
        assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    got_q, want_q = _rounded(con, "got"), _rounded(con, "want")
    extra = con.execute(f"({got_q}) EXCEPT ALL ({want_q})").fetchall()
    missing = con.execute(f"({want_q}) EXCEPT ALL ({got_q})").fetchall()
    n = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    if extra or missing:
        raise AssertionError(f"{len(extra)} unexpected rows, e.g. {extra[:3]}; "
                             f"{len(missing)} missing rows, e.g. {missing[:3]}")
    return n
