"""Compare a Spark result with plain SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(f"{source_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.copy()
    for c in pdf.columns:
        s = pdf[c]
        if str(s.dtype).startswith("float") and ((s.dropna() % 1) == 0).all():
            s = s.astype("Int64")
        pdf[c] = s.astype(object).where(s.notna(), None).astype(str)
    return pdf.sort_values(list(pdf.columns)).reset_index(drop=True)


def spark_rows(df: DataFrame) -> pd.DataFrame:
    """Collect with timestamps as epoch microseconds (years past 9999 survive), dates as days."""
    as_number = {"timestamp": F.unix_micros, "date": F.unix_date}
    cols = [
        as_number[f.dataType.typeName()](f.name).alias(f.name)
        if f.dataType.typeName() in as_number else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols).toPandas()


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> pd.DataFrame:
    rel = con.sql(sql)
    types = dict(zip(rel.columns, (str(t) for t in rel.types)))

    def number(c: str) -> str:
        if types[c].startswith("TIMESTAMP"):
            return f'epoch_us("{c}") AS "{c}"'
        if types[c] == "DATE":
            return "datediff('day', DATE '1970-01-01', \"%s\") AS \"%s\"" % (c, c)
        return f'"{c}"'

    proj = [number(c) for c in columns]
    return con.sql(f"SELECT {', '.join(proj)} FROM ({sql})").df()


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert equal multisets of rows; returns the row count."""
    got = spark_rows(df)
    want = sql_rows(con, sql, list(got.columns))
    a, b = _normalise(got), _normalise(want)
    assert len(a) == len(b), f"{len(a)} rows, SQL gives {len(b)}"
    diff = a.merge(b, how="outer", indicator=True)
    bad = diff[diff["_merge"] != "both"]
    assert bad.empty and a.equals(b), bad.head(10).to_string()
    return len(a)
