"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["sheet_cells", "release_manifest", "published_budgets", "published_payees", "ministries",
          "ministry_aliases", "spelling_repairs", "column_aliases"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, (Decimal,)):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "replace") and hasattr(v, "tzinfo") and not isinstance(v, str):
        return v.replace(tzinfo=None)
    return v


def rows_of(records, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in records), key=repr)


def assert_same(spark_df, data_dir, sql):
    cols, expected = duck(data_dir, sql)
    got = rows_of([r.asDict() for r in spark_df.select(*cols).collect()], cols)
    want = rows_of([dict(zip(cols, r)) for r in expected], cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
