"""Run a statement over given tables and compare rows."""

import duckdb
import pandas as pd


def sql_rows(statement: str, **tables) -> list[tuple]:
    """Rows of a statement over Spark frames or Parquet files, registered under their names."""
    con = duckdb.connect()
    for name, table in tables.items():
        if isinstance(table, str):
            con.execute(f"create view {name} as select * from read_parquet('{table}')")
        else:
            con.register(name, table.toArrow())
    return con.execute(statement).fetchall()


def rows(found) -> list[tuple]:
    found = found.collect() if hasattr(found, "collect") else found
    return sorted((tuple(r) for r in found), key=lambda r: tuple((x is not None, x if not pd.isna(x) else 0) for x in r))
