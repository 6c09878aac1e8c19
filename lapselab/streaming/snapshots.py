"""Incremental intake of monthly snapshot deliveries into the clean panel.

Each micro-batch is stored once under its batch id (raw rows partitioned by
period, quarantine apart).  The panel months the batch touches are then
rebuilt from the stored raw rows of those months only, so a re-delivered row
raises ``copies`` and keeps the earliest ``loaded_at`` instead of adding a
row, and a batch replayed after a restart overwrites its own folders: the
panel always equals one intake run over every delivered row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapselab.plans.intake import PANEL_SCHEMA, merge_copies, unusable_reason
from lapselab.sinks.tables import clustered_for_write
from lapselab.sources.schemas import POLICY_SNAPSHOTS


class SnapshotStreamIntake:
    def __init__(self, spark: SparkSession, landing: str, out_dir: str, checkpoint: str):
        self.spark = spark
        self.landing = landing
        self.raw = os.path.join(out_dir, "raw")
        self.panel = os.path.join(out_dir, "panel")
        self.quarantine = os.path.join(out_dir, "quarantine")
        self.checkpoint = checkpoint

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", unusable_reason(batch))
        tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            os.path.join(self.quarantine, f"batch_id={batch_id}")
        )
        usable = tagged.where(F.col("reason").isNull()).drop("reason").withColumn("batch_id", F.lit(batch_id))
        (clustered_for_write(usable, ["period"], ["policy_id"]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("period", "batch_id").parquet(self.raw))
        months = [r[0] for r in usable.select("period").distinct().collect()]
        if not months:
            return
        stored = self.spark.read.parquet(self.raw).where(F.col("period").isin(months)).drop("batch_id")
        rebuilt = merge_copies(stored.select(*POLICY_SNAPSHOTS.names)).select(*PANEL_SCHEMA.names)
        (clustered_for_write(rebuilt, ["period"], ["policy_id"]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(self.panel))

    def start(self, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
        stream = (
            self.spark.readStream.schema(POLICY_SNAPSHOTS)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(self.landing)
        )
        writer = stream.writeStream.foreachBatch(self._apply).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def read_panel(self) -> DataFrame:
        return self.spark.read.schema(PANEL_SCHEMA).parquet(self.panel).select(*PANEL_SCHEMA.names)

    def read_quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine)
