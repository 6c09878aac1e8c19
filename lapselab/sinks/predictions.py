"""The prediction table: scores by run month, one month replaced at a time."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.sinks.tables import write_table
from lapselab.sinks.versions import VersionedTable
from lapselab.sources.schemas import PRIOR_SCORES

COLUMNS = [f.name for f in PRIOR_SCORES.fields]


class PredictionTable(VersionedTable):
    """Long-form scores (event_date, scored_at, keys, model_version, target, score).

    Each run publishes a new version in which its month is replaced: an empty batch clears
    the month, and reruns leave the rows unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, PRIOR_SCORES, "event_date")

    def create_from(self, rows: DataFrame) -> None:
        self.publish(rows)

    def replace_month(self, month: dt.date, batch: DataFrame) -> int:
        """Replace month ``month`` with ``batch``; rows of other months are rejected.

        Returns the number of rejected rows, which are kept beside the table until the
        month is replaced again.
        """
        staged = write_table(batch.select(*COLUMNS), os.path.join(self.path, "staging", uuid.uuid4().hex))
        in_month = F.col("event_date").eqNullSafe(F.lit(month))
        rejected = write_table(staged.where(~in_month), os.path.join(self.path, "rejected", month.isoformat())).count()
        self.publish(staged.where(in_month), [month])
        return rejected
