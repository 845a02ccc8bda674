"""Test helpers: compare a Spark DataFrame with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import duckdb
import numpy as np

INPUT_TABLES = ("listing_snapshots", "listing_files", "tract_shapes", "tract_income",
                "snapshot_manifest")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every input table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "isoformat"):
        text = str(v)[:19]
        return text[:10] if len(text) == 10 or text.endswith("00:00:00") else text
    return v


def _coarse(v):
    """Sort key of a normalised value: floats rounded to six significant digits."""
    if isinstance(v, float) and math.isfinite(v):
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return (type(v).__name__, v if v is not None else "")


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def assert_same_rows(sdf, root: str, sql: str, *, ordered: bool = False) -> None:
    """The DataFrame holds exactly the rows of the reference SQL (as a multiset).

    Doubles compare with a relative tolerance of 1e-9; columns must agree by name
    and position.
    """
    got_rows = sdf.collect()
    names, want_rows = duckdb_rows(root, sql)
    assert list(sdf.columns) == names, (list(sdf.columns), names)
    g, w = normalized(got_rows), normalized(want_rows)
    if not ordered:
        g = sorted(g, key=lambda r: repr(_coarse(r)))
        w = sorted(w, key=lambda r: repr(_coarse(r)))
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ, e.g. got {bad[0][0]} want {bad[0][1]}"
