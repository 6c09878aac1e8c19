"""Key merges into tables by month; only the touched months are read and written."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselab.sinks.tables import write_table
from lapselab.sinks.versions import VersionedTable


class MonthPartitionedTable(VersionedTable):
    """A table whose merges publish all touched months at once.

    The number of touched months is bounded by the calendar.
    """

    def overwrite(self, df: DataFrame) -> None:
        self.publish(df)

    def merge(
        self,
        upserts: DataFrame,
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
        deletes: DataFrame | None = None,
        keys: list[str] | None = None,
    ) -> list:
        """Publish ``resolve(current_rows, new_rows)`` of the touched months; returns these.

        ``deletes`` (rows carrying ``keys`` and the month column) are removed,
        keys matching NULL to NULL.
        """
        staging = os.path.join(self.path, "staging", uuid.uuid4().hex)
        staged = write_table(upserts.select(*self.schema.names), staging)
        touched = staged.select(self.month_col)
        if deletes is not None:
            gone = write_table(deletes.select(*keys, self.month_col), f"{staging}-deletes")
            touched = touched.unionByName(gone.select(self.month_col))
        months = [r[0] for r in touched.distinct().collect()]
        if not months:
            return []
        current = self.read(months=months)
        if deletes is not None:
            current = current.join(gone, [current[k].eqNullSafe(gone[k]) for k in keys], "left_anti")
        self.publish(resolve(current, staged), months)
        return months


def newest_wins(keys: list[str], version_col: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Resolver: per key, the row with the greatest ``version_col`` (old or new)."""

    def resolve(current: DataFrame, new: DataFrame) -> DataFrame:
        both = current.unionByName(new)
        cols = [c for c in both.columns if c not in keys]
        best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version_col))
        return both.groupBy(*keys).agg(best.alias("r")).select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])

    return resolve


def new_rows_win(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Resolver: a new row replaces the stored row with the same key (NULL equal to NULL)."""

    def resolve(current: DataFrame, new: DataFrame) -> DataFrame:
        kept = current.join(new.select(*keys), [current[k].eqNullSafe(new[k]) for k in keys], "left_anti")
        return kept.unionByName(new)

    return resolve
