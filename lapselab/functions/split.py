"""Repeatable hash split of label rows into TRAIN, VALIDATE and TEST."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_key(event_date: Column, *keys: Column) -> Column:
    """``yyyy-MM-dd|key1|key2``; NULL when any part is NULL (``concat``, not ``concat_ws``)."""
    parts: list[Column] = [F.date_format(event_date, "yyyy-MM-dd")]
    for k in keys:
        parts += [F.lit("|"), k]
    return F.concat(*parts)


def hash_bucket(key: Column, buckets: int = 10) -> Column:
    """First 15 hex digits of the MD5 digest, read as an integer, modulo ``buckets``."""
    h = F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")
    return (h % F.lit(buckets)).cast("int")


def split_name(bucket: Column) -> Column:
    """Bucket 9 is TEST, 8 is VALIDATE, everything else (NULL included) is TRAIN."""
    return (
        F.when(bucket == 9, F.lit("TEST"))
        .when(bucket == 8, F.lit("VALIDATE"))
        .otherwise(F.lit("TRAIN"))
    )
