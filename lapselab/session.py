"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job expects: adaptive execution (coalescing, skew joins) and a
# zone-free calendar.  Shuffle parallelism is left to the cluster's settings.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply_job_conf(spark: SparkSession) -> SparkSession:
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    Only a local session (tests, a laptop) may run without one: it gets a folder
    under ``spark.local.dir`` or the system temp folder, registered as its
    checkpoint folder.  On a cluster a machine-local folder would be lost with its
    executor, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        base = os.path.join(sc.getConf().get("spark.local.dir", tempfile.gettempdir()), "lapselab-checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return os.path.join(shared_dir(spark), "lapselab", f"{purpose}-{uuid.uuid4().hex[:12]}")


def lasting_folder(spark: SparkSession, root: str, purpose: str) -> str:
    """Where a job keeps its results for the tables under ``root``: the same folder in every run."""
    return os.path.join(shared_dir(spark), "lapselab", purpose, hashlib.sha1(root.encode()).hexdigest()[:12])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def files_fingerprint(spark: SparkSession, paths: list[str]) -> tuple[int, ...]:
    """Number of files under ``paths``, and sums over each one's path, size and change time.

    Only the file listing is read, by Spark's tasks, however deep a folder is partitioned.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    mark = F.xxhash64("path", "length", "modificationTime")
    found = files.agg(F.count(F.lit(1)), F.bit_xor(mark), F.coalesce(F.sum("length"), F.lit(0))).first()
    return tuple(found)
