"""The fixed cleaning rules of enriched rows: district default and text, zero-filled totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapselab.config import DEFAULT, ChurnConfig
from lapselab.functions.text import clean_text


def zero_fill_columns(columns: list[str], cfg: ChurnConfig = DEFAULT) -> list[str]:
    """Columns filled with 0: those with the prefix, plus the named measures present."""
    named = [c for c in cfg.zero_fill_names if c in columns]
    return [c for c in columns if c.startswith(cfg.zero_fill_prefix)] + [c for c in named if not c.startswith(cfg.zero_fill_prefix)]


def clean_district(c: Column, cfg: ChurnConfig = DEFAULT) -> Column:
    return clean_text(F.coalesce(c, F.lit(cfg.district_default)))


def zero_fill(c: Column) -> Column:
    """NULL and NaN become 0."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def clean_wide(df: DataFrame, cfg: ChurnConfig = DEFAULT, district: str = "district") -> DataFrame:
    """Applies the rules to one-column-per-feature rows in a single projection.

    The district column is required; zero-filled measures are skipped when absent.
    """
    if district not in df.columns:
        raise ValueError(f"cleaning needs a {district!r} column")
    fill = set(zero_fill_columns(df.columns, cfg))
    out = []
    for c in df.columns:
        if c == district:
            out.append(clean_district(F.col(c), cfg).alias(c))
        elif c in fill:
            out.append(zero_fill(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
