"""Order-insensitive comparison of a Spark result with a DuckDB query."""

import collections
import math

import duckdb

TABLES = ("feed_pages", "media_catalogue", "raw_files", "index_snapshot", "index_refusals")


def normalise(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if hasattr(v, "asDict"):
        return normalise(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, normalise(x)) for k, x in sorted(v.items()))
    return v


def duckdb_rows(sql, data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, [tuple(normalise(x) for x in r) for r in rel.fetchall()]


def assert_same(df, sql, data_dir):
    cols, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(normalise(r[c]) for c in df.columns) for r in df.collect()]
    missing = collections.Counter(expected) - collections.Counter(got)
    extra = collections.Counter(got) - collections.Counter(expected)
    assert not missing and not extra, (list(missing.elements())[:3], list(extra.elements())[:3])
