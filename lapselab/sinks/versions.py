"""Tables by month that are published in versions: readers see whole versions only."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapselab.session import path_exists
from lapselab.sinks.tables import clustered_for_write

FOLDER = "month__"  # the column that names a month's folder; month_col itself stays in the files
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without a month


class VersionedTable:
    """A Parquet table by ``month_col`` whose every published version stays readable.

    Rows are written into folders of their own and never changed.  A small file per version,
    moved into place once all rows are written, names the folders of each month, so months
    that did not change are shared with earlier versions.  A run that stops before that
    leaves the newest version as it was.  One run writes at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, month_col: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.month_col = month_col

    def _files(self, *names: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, *names))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self, folder: str) -> list[str]:
        files, path = self._files(folder)
        return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []

    def versions(self) -> list[int]:
        """Numbers of all published versions, from 1."""
        return sorted(int(n.removesuffix(".json")) for n in self._names("versions") if n.endswith(".json"))

    def exists(self) -> bool:
        return bool(self.versions())

    def months(self, version: int | None = None) -> dict[str, str]:
        """Folder of each month in a version, by default the newest."""
        version = version or max(self.versions(), default=None)
        if version is None:
            return {}
        file = os.path.join(self.path, "versions", f"{version}.json")
        return json.loads(self.spark.read.text(file, wholetext=True).first()[0])

    def read(self, version: int | None = None, months: list[dt.date | None] | None = None) -> DataFrame:
        """The rows of a version, by default the newest; of some months only if these are given."""
        held = self.months(version)
        chosen = held if months is None else {str(m or NO_MONTH) for m in months} & held.keys()
        folders = [os.path.join(self.path, held[m]) for m in sorted(chosen)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def write(self, rows: DataFrame) -> dict[str, str]:
        """Store rows beside the table, out of readers' sight; returns the folder of each month."""
        part = os.path.join("rows", uuid.uuid4().hex)
        marked = rows.select(*self.schema.names).withColumn(FOLDER, F.col(self.month_col))
        clustered_for_write(marked, [FOLDER]).write.partitionBy(FOLDER).parquet(os.path.join(self.path, part))
        found = [n for n in self._names(part) if n.startswith(f"{FOLDER}=")]
        return {n.removeprefix(f"{FOLDER}="): os.path.join(part, n) for n in found}

    def publish(self, rows: DataFrame, months: list[dt.date | None] | None = None) -> int:
        """Publish a version in which ``rows`` replace the given months, or the whole table.

        A given month without rows is gone from the new version.  Returns its number.
        """
        written = self.write(rows)
        replaced = None if months is None else {str(m or NO_MONTH) for m in months}
        if replaced is not None and not written.keys() <= replaced:
            raise ValueError(f"rows of other months: {sorted(written.keys() - replaced)}")
        kept = {} if replaced is None else {m: f for m, f in self.months().items() if m not in replaced}
        version = max(self.versions(), default=0) + 1
        files, draft = self._files("drafts", uuid.uuid4().hex)
        _, place = self._files("versions", f"{version}.json")
        out = files.create(draft)
        out.write(bytearray(json.dumps(kept | written).encode()))
        out.close()
        files.mkdirs(place.getParent())
        if path_exists(self.spark, place.toString()) or not files.rename(draft, place):
            raise RuntimeError(f"version {version} of {self.path} was published by another run")
        return version
