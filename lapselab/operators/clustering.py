"""Deal rows out by key before they are grouped."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PART = 500_000


def clustered(rows: DataFrame, *keys: str, rows_per_part: int | None = None) -> DataFrame:
    """The rows with equal ``keys`` together, in parts of about ``rows_per_part`` (ROWS_PER_PART) rows.

    Groups and windows over these keys and more then need no further shuffle.  Grouping rows
    as they are read keeps those of a whole file in memory where few of them are alike; here a
    task holds one part, however large the files are.
    """
    parts = -(-rows.count() // (rows_per_part or ROWS_PER_PART))
    return rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism), *keys)
