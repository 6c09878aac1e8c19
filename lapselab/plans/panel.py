"""The shared intermediate frames of the label, cohort and feature jobs."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselab.config import DEFAULT, ChurnConfig
from lapselab.functions.dates import timestamp_literal
from lapselab.operators import eligibility, renewals
from lapselab.session import new_workspace
from lapselab.sinks.tables import write_table
from lapselab.sources.tables import Tables


class Panel:
    """Snapshots of one data folder and the frames derived from them.

    ``loaded_before`` restricts the snapshots to rows loaded before that moment,
    reproducing what a past run saw.  Frames are built lazily and shared, so a job
    that needs several of them plans the common part once.  With ``store_histories``
    the histories are stored when first used, for jobs that take labels and cohorts from them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cfg: ChurnConfig = DEFAULT,
        loaded_before: dt.datetime | None = None,
        store_histories: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.cfg = cfg
        self.tables = Tables(spark, root)
        self.loaded_before = loaded_before
        self.store_histories = store_histories

    @cached_property
    def snapshots(self) -> DataFrame:
        snaps = self.tables.policy_snapshots
        if self.loaded_before is not None:
            snaps = snaps.where(F.col("loaded_at") < timestamp_literal(self.loaded_before))
        return snaps

    @cached_property
    def products(self) -> DataFrame:
        return self.tables.products

    @cached_property
    def eligible(self) -> DataFrame:
        return eligibility.eligible_snapshots(self.snapshots, self.products, self.cfg)

    @cached_property
    def months(self) -> DataFrame:
        return renewals.policy_months(self.eligible)

    @cached_property
    def calendar(self) -> DataFrame:
        return renewals.renewal_calendar(self.months, self.cfg)

    @cached_property
    def histories(self) -> DataFrame:
        found = renewals.snapshot_histories(self.eligible, self.cfg)
        return write_table(found, new_workspace(self.spark, "histories")) if self.store_histories else found

    def labels_long(self, run_month: dt.date | None) -> DataFrame:
        return renewals.labels_long(self.histories, run_month, self.cfg)

    def labels(self, run_month: dt.date) -> DataFrame:
        return renewals.labels_wide(self.labels_long(run_month), self.cfg)

    def cohort(self, run_month: dt.date, run_time: dt.datetime) -> DataFrame:
        return renewals.scoring_cohort(self.histories, run_month, run_time, self.cfg)
