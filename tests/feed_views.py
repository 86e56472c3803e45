"""The feeds of a folder as DuckDB views."""

from __future__ import annotations

FEEDS = ("circuits", "constructors", "drivers", "races", "results", "lap_times", "pit_stops", "qualifying", "status")


def duckdb_for(source_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con
