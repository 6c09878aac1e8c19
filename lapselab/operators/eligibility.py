"""Holder rows of renewal-family products, tagged with their family."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapselab.config import DEFAULT, ChurnConfig

# The product catalog is a small dimension.  Up to this many family codes it is
# inlined into the plan as a literal IN-list (pushed down to the Parquet scan) and
# a literal map; a larger catalog is joined instead.
MAX_INLINE_CODES = 5000


def family_catalog(products: DataFrame) -> DataFrame:
    """(product_code, family) for the codes that belong to a renewal family."""
    return products.where(F.col("family").isNotNull()).select("product_code", "family")


def inline_catalog(products: DataFrame) -> dict[str, str] | None:
    """The family catalog as a dict, or None when it is too large to inline.

    At most ``MAX_INLINE_CODES + 1`` rows reach the driver, whatever the table size.
    """
    rows = family_catalog(products).limit(MAX_INLINE_CODES + 1).collect()
    if len(rows) > MAX_INLINE_CODES:
        return None
    return {r["product_code"]: r["family"] for r in rows}


def family_of(code: Column, catalog: dict[str, str]) -> Column:
    """Literal lookup of a product code's family (NULL when not in the catalog)."""
    if not catalog:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in sorted(catalog.items()):
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), code)


def in_catalog(code: Column, catalog: dict[str, str]) -> Column:
    return code.isin(sorted(catalog)) if catalog else F.lit(False)


def eligible_snapshots(snapshots: DataFrame, products: DataFrame, cfg: ChurnConfig = DEFAULT) -> DataFrame:
    """Holder rows whose code exactly matches a family code; repeats stay repeated.

    Columns: period, customer_id, policy_id, start_date, product_code, family.
    """
    cols = ["period", "customer_id", "policy_id", "start_date", "product_code"]
    holders = snapshots.where(F.col("member_type") == F.lit(cfg.holder_code))
    catalog = inline_catalog(products)
    if catalog is not None:
        return holders.where(in_catalog(F.col("product_code"), catalog)).select(
            *cols, family_of(F.col("product_code"), catalog).alias("family")
        )
    return holders.select(*cols).join(family_catalog(products), "product_code").select(*cols, "family")
