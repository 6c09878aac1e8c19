"""Associations between the features of one table: numbers, texts, and both."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapselab.operators.profiling import long_strings

PAIR = "feature_a string, feature_b string, measure string, rows bigint, value double"


def pair_associations(
    rows: DataFrame, numeric: list[str], strings: list[str], pairs: list[tuple[str, str]] | None = None
) -> DataFrame:
    """feature_a, feature_b, measure, rows and value of the given pairs, or of all.

    Two numbers have their Pearson correlation, a text and a number the correlation ratio,
    two texts the uncertainty coefficient in each direction.  Missing and infinite numbers
    are left out pair by pair; a missing text is a category.  The value is NULL where one
    of the numbers, or the text that is explained, does not vary.
    """
    if pairs is not None:
        named = {n for pair in pairs for n in pair}
        if unknown := sorted(named.difference(numeric, strings)):
            raise ValueError(f"unknown features: {', '.join(unknown)}")
        numeric, strings = [n for n in numeric if n in named], [n for n in strings if n in named]
    finite = [F.when(F.abs(F.col(n)) < float("inf"), F.col(n).cast("double")).alias(n) for n in numeric]
    rows = rows.select(*finite, *strings)
    parts = []
    if len(numeric) > 1:
        parts.append(_correlations(rows, numeric))
    if numeric and strings:
        parts.append(_correlation_ratios(rows, numeric, strings))
    if len(strings) > 1:
        parts.append(_uncertainty(rows, strings))
    out = rows.sparkSession.createDataFrame([], PAIR)
    for part in parts:
        out = out.unionByName(part)
    if pairs is None:
        return out
    wanted = ["\n".join(sorted(p)) for p in pairs]
    return out.where(F.array_join(F.array_sort(F.array("feature_a", "feature_b")), "\n").isin(wanted))


def _correlations(rows: DataFrame, numeric: list[str]) -> DataFrame:
    """Correlations of all pairs of numbers in two passes: means of each pair, then moments around them.

    Each task reduces its rows to one matrix per statistic, so the output does not grow with the input.
    """
    k = len(numeric)
    a, b = np.triu_indices(k, 1)
    values = rows.select(numeric)

    def matrix(batch: pd.DataFrame) -> np.ndarray:
        return batch.to_numpy(float, na_value=np.nan)

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = np.zeros((k, k)), np.zeros((k, k))
        low, high = np.full((k, k), np.nan), np.full((k, k), np.nan)
        for batch in batches:
            x = matrix(batch)
            there = ~np.isnan(x)
            n += there.T.astype(float) @ there
            total += np.where(there, x, 0).T @ there
            for j in range(k):
                both = x[there[:, j]]
                if len(both):
                    low[:, j] = np.fmin(low[:, j], np.fmin.reduce(both))
                    high[:, j] = np.fmax(high[:, j], np.fmax.reduce(both))
        i, j = np.indices((k, k)).reshape(2, -1)
        found = {"i": i, "j": j, "n": n.ravel().astype(int), "total": total.ravel()}
        yield pd.DataFrame(found | {"low": low.ravel(), "high": high.ravel()})

    real = {c: F.when(~F.isnan(c), F.col(c)) for c in ("low", "high")}
    sums = values.mapInPandas(first, "i int, j int, n long, total double, low double, high double").groupBy("i", "j")
    sums = sums.agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.min(real["low"]).alias("low"), F.max(real["high"]).alias("high"))
    met = sums.toPandas()  # one row for each pair of features
    shape = {c: np.full((k, k), np.nan) for c in ("n", "total", "low", "high")}
    for c, m in shape.items():
        m[met["i"], met["j"]] = met[c]
    count = np.nan_to_num(shape["n"])
    centre = np.nan_to_num(shape["total"] / np.maximum(count, 1))  # mean of i where j is there
    varies = shape["low"] < shape["high"]

    def second(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cross, square = np.zeros((k, k)), np.zeros((k, k))
        for batch in batches:
            x = matrix(batch)
            for i in range(k):
                some = x[~np.isnan(x[:, i])]
                own, other = some[:, i : i + 1] - centre[i], some - centre[:, i]
                cross[i] += np.nansum(own * other, axis=0)
                square[i] += np.where(np.isnan(other), 0, own**2).sum(axis=0)
        yield pd.DataFrame({"p": np.arange(len(a)), "xy": cross[a, b], "xx": square[a, b], "yy": square[b, a]})

    moments = values.mapInPandas(second, "p int, xy double, xx double, yy double").groupBy("p").agg(
        F.sum("xy").alias("xy"), F.sum("xx").alias("xx"), F.sum("yy").alias("yy")
    )
    names = pd.DataFrame({
        "p": np.arange(len(a)), "feature_a": np.array(numeric, object)[a], "feature_b": np.array(numeric, object)[b],
        "rows": count[a, b].astype(int), "varies": varies[a, b] & varies[b, a],
    })
    listed = rows.sparkSession.createDataFrame(names, "p int, feature_a string, feature_b string, rows bigint, varies boolean")
    value = F.when(F.col("varies"), F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy")))
    return listed.join(moments, "p", "left").select(
        "feature_a", "feature_b", F.lit("pearson").alias("measure"), "rows", value.alias("value")
    )


def _correlation_ratios(rows: DataFrame, numeric: list[str], strings: list[str]) -> DataFrame:
    """Root of the share of each number's variance that lies between the categories of each text."""
    whole = rows.agg(*[F.struct(F.count(n).alias("n"), F.avg(n).alias("mean"), F.var_pop(n).alias("var"),
                                (F.min(n) < F.max(n)).alias("varies")).alias(n) for n in numeric])
    whole = whole.unpivot([], numeric, "feature_b", "all").select("feature_b", "all.*")
    by_text = rows.select(F.explode(_texts(strings)).alias("t"), *numeric).groupBy("t.feature", "t.v").agg(
        *[F.struct(F.count(n).alias("k"), F.avg(n).alias("m")).alias(n) for n in numeric]
    )
    groups = by_text.unpivot(["feature"], numeric, "feature_b", "g").select(F.col("feature").alias("feature_a"), "feature_b", "g.*")
    between = groups.join(F.broadcast(whole), "feature_b").groupBy("feature_a", "feature_b").agg(
        F.sum(F.col("k") * (F.col("m") - F.col("mean")) ** 2).alias("ss")
    )
    # Every pair has a row, also without any input.
    listed = whole.select(F.explode(F.array(*map(F.lit, strings))).alias("feature_a"), "*")
    ratio = F.when(F.col("varies"), F.sqrt(F.least(F.try_divide("ss", F.col("n") * F.col("var")), F.lit(1.0))))
    return listed.join(between, ["feature_a", "feature_b"], "left").select(
        "feature_a", "feature_b", F.lit("correlation_ratio").alias("measure"), F.col("n").alias("rows"), ratio.alias("value")
    )


def _texts(strings: list[str]) -> Column:
    return F.array(*[F.struct(F.lit(s).alias("feature"), F.col(s).alias("v")) for s in strings])


def _uncertainty(rows: DataFrame, strings: list[str]) -> DataFrame:
    """Share of one text's entropy that another one explains, in both directions."""

    def surprise(count: str) -> Column:
        return F.sum(F.col(count) * F.log(count))

    single = long_strings(rows, strings).groupBy("column", "v").agg(F.count(F.lit(1)).alias("k"))
    single = single.groupBy("column").agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("kinds"), surprise("k").alias("s"))
    pairs = F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y"))
        for i, a in enumerate(strings) for b in strings[i + 1 :]
    ])
    joint = rows.select(F.explode(pairs).alias("p")).groupBy("p").agg(F.count(F.lit(1)).alias("k"))
    joint = joint.groupBy("p.a", "p.b").agg(surprise("k").alias("joint"))
    both = joint.unionByName(joint.select(F.col("b").alias("a"), F.col("a").alias("b"), "joint"))
    names = [(a, b) for a in strings for b in strings if a != b]
    listed = rows.sparkSession.createDataFrame(names, "feature_a string, feature_b string")
    of_a = single.select(F.col("column").alias("feature_a"), F.col("s").alias("s_a"))
    of_b = single.select(F.col("column").alias("feature_b"), F.col("s").alias("s_b"), "n", "kinds")
    both = both.select(F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), "joint")
    # With s = sum of k * log(k), an entropy is log(n) - s / n.
    n = F.col("n")
    shared = F.log(n) - (F.col("s_a") + F.col("s_b") - F.col("joint")) / n
    value = F.when(F.col("kinds") > 1, shared / (F.log(n) - F.col("s_b") / n))
    return listed.join(both, ["feature_a", "feature_b"], "left").join(of_a, "feature_a", "left").join(of_b, "feature_b", "left").select(
        "feature_a", "feature_b", F.lit("uncertainty").alias("measure"), F.coalesce(n, F.lit(0)).alias("rows"), value.alias("value")
    )
