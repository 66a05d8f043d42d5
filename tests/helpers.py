"""Small helpers shared by the tests: brute-force closures and DuckDB runs."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import deque

import duckdb


def bfs_distances(edges):
    """Shortest hop counts of every reachable pair, by breadth-first search per vertex."""
    adj = {}
    for s, d in set(edges):
        adj.setdefault(s, set()).add(d)
    out = {}
    for start in adj:
        seen = {}
        queue = deque((n, 1) for n in adj[start])
        while queue:
            node, h = queue.popleft()
            if node in seen:
                continue
            seen[node] = h
            for nxt in adj.get(node, ()):
                if nxt not in seen:
                    queue.append((nxt, h + 1))
        for node, h in seen.items():
            out[(start, node)] = h
    return out


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def as_multiset(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_matches_sql(df, tables_dir: str, sql: str):
    cols, expected = duck_rows(tables_dir, sql)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert as_multiset(got) == as_multiset(expected)
