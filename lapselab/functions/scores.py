"""Score cutoffs, bands and missing-value tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def threshold_label(score: Column, cutoff: float = 0.5) -> Column:
    """1 when the score is strictly above the cutoff, else 0; NULL and NaN give 0."""
    return F.when(score.isNotNull() & ~F.isnan(score) & (score > F.lit(cutoff)), 1).otherwise(0).cast("long")


def score_band(score: Column, bands: int = 10) -> Column:
    """floor(score * bands), with the top score 1.0 kept in the last band."""
    return F.least(F.floor(score * bands), F.lit(bands - 1)).cast("int")


def is_missing(c: Column, numeric: bool) -> Column:
    """NULL, or NaN for doubles."""
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)
