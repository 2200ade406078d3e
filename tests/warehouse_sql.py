"""Reference SQL over the feed tables, for comparison with Spark's results."""

from __future__ import annotations

import duckdb

from starloom.schemas import FEED_TABLES


def duck_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw feed tables as views under their names."""
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples, floats rounded, for order-insensitive comparison."""
    out = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
