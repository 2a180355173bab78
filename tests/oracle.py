"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel, abs_tol) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, sql: str, base_dir: str, keys: list[str] | None = None,
                   rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    scols = spark_df.columns
    srows = [tuple(r) for r in spark_df.collect()]
    dcols, drows = duck_rows(sql, base_dir)
    assert dcols == scols, (dcols, scols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    idx = [scols.index(k) for k in keys] if keys else list(range(len(scols)))

    def key(r):
        return tuple((v is None, str(_norm(v))) for v in (r[i] for i in idx))

    for s, d in zip(sorted(srows, key=key), sorted(drows, key=key)):
        for name, a, b in zip(scols, s, d):
            assert _close(a, b, rel, abs_tol), (name, s, d)
