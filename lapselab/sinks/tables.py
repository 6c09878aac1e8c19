"""Write a result as a table and read it back for the next step."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table.

    Reading back under the frame's own schema keeps types exact (partition
    columns included) and cuts the lineage for later steps.
    """
    if partition_by:
        df = clustered_for_write(df, partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def clustered_for_write(df: DataFrame, partition_by: list[str], then: list[str] | None = None) -> DataFrame:
    """Range-partitions rows on the partition columns (then ``then``) before a partitioned write.

    Each task then holds a contiguous slice of partition values, so it writes into
    one or two partition folders instead of all of them, while a large partition
    value still spreads over several tasks.
    """
    extra = [c for c in (then or []) if c in df.columns]
    return df.repartitionByRange(*partition_by, *extra)
