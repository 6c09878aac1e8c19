"""Column profiles, distributions, split comparisons, target rates and associations.

Features are unpivoted into a long (column, value) frame, numbers and strings
separately, and each statistic is one grouped aggregation over it, so a wide
input costs a fixed number of jobs rather than one job per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapselab.functions.scores import is_missing
from lapselab.operators.metrics import running_total

BINS = 10
TOP = 10
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
PROFILE = [
    "column", "kind", "rows", "missing", "distinct", "zeros", "min", "max", "mean", "stddev", *QUARTILES, "skewness", "kurtosis",
]


def long_numeric(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(keep, cols, "column", "v")


def long_strings(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    return df.select(*keep, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(keep, cols, "column", "v")


def profile_columns(df: DataFrame, numeric: list[str], strings: list[str], exact: bool = True) -> DataFrame:
    """One row per column: counts, missing, distinct and, for numbers, moments and quartiles.

    exact=False uses HyperLogLog++ distinct counts and approximate quartiles with
    rank error below 1/10,000 of the column's count.  Exact quartiles come from
    running counts of each column's distinct values, spread over many tasks; the
    approximate form keeps fixed-size sketches per column and needs no shuffle of values.
    """
    if not strings:
        return _numeric_profile(df, numeric, exact)
    if not numeric:
        return _string_profile(df, strings, exact)
    return _numeric_profile(df, numeric, exact).unionByName(_string_profile(df, strings, exact))


def _numeric_profile(df: DataFrame, numeric: list[str], exact: bool) -> DataFrame:
    nums = long_numeric(df, numeric)
    ok = ~is_missing(F.col("v"), True)
    val = F.when(ok, F.col("v"))
    approx = F.percentile_approx(val, [0.25, 0.5, 0.75], 10000)
    ranks = [F.approx_count_distinct(val, 0.01).alias("distinct"), *[approx[i].alias(q) for i, q in enumerate(QUARTILES)]]
    num_prof = nums.groupBy("column").agg(
        F.lit("double").alias("kind"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~ok).alias("missing"),
        F.count_if(ok & (F.col("v") == 0)).alias("zeros"),
        F.min(val).alias("min"),
        F.max(val).alias("max"),
        F.avg(val).alias("mean"),
        F.stddev_samp(val).alias("stddev"),
        F.skewness(val).alias("skewness"),
        F.kurtosis(val).alias("kurtosis"),
        *([] if exact else ranks),
    )
    if exact:
        num_prof = num_prof.join(_exact_ranks(nums.where(ok)), "column", "left").fillna(0, ["distinct"])
    return num_prof.select(*PROFILE)


def _exact_ranks(values: DataFrame) -> DataFrame:
    """Per column the number of distinct values and the quartiles: the first value that a quarter, a half ... reach."""
    counts = values.groupBy("column", "v").agg(F.count(F.lit(1)).alias("n"))
    reached = running_total(counts, ["column"], [F.col("v").asc()], F.col("n"), "reached")
    total = values.groupBy("column").agg(F.count(F.lit(1)).alias("total"))
    return reached.join(total, "column").groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct"),
        *[F.min(F.when(F.col("reached") >= share * F.col("total"), F.col("v"))).alias(q) for q, share in QUARTILES.items()],
    )


def _string_profile(df: DataFrame, strings: list[str], exact: bool) -> DataFrame:
    strs = long_strings(df, strings)
    sval = F.col("v")
    return strs.groupBy("column").agg(
        F.lit("string").alias("kind"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(sval.isNull()).alias("missing"),
        (F.count_distinct(sval) if exact else F.approx_count_distinct(sval, 0.01)).alias("distinct"),
        *[F.lit(None).cast(t).alias(n) for n, t in [
            ("zeros", "bigint"), ("min", "double"), ("max", "double"), ("mean", "double"), ("stddev", "double"),
            ("p25", "double"), ("p50", "double"), ("p75", "double"), ("skewness", "double"), ("kurtosis", "double")]],
    )


def numeric_ranges(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, lo, hi) over non-missing values."""
    nums = long_numeric(df, cols)
    val = F.when(~is_missing(F.col("v"), True), F.col("v"))
    return nums.groupBy("column").agg(F.min(val).alias("lo"), F.max(val).alias("hi"))


def bin_index(v: Column, lo: Column, hi: Column, bins: int = BINS) -> Column:
    """floor(bins * (v - lo) / (hi - lo)) clamped to [0, bins - 1]; bin 0 for a constant column."""
    raw = F.floor(F.lit(bins) * (v - lo) / (hi - lo))
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))).cast("int")


def top_values(df: DataFrame, cols: list[str], n: int = TOP) -> DataFrame:
    """(column, value, rows, position): the n most frequent non-NULL values, ties by value."""
    counts = long_strings(df, cols).where(F.col("v").isNotNull()).groupBy("column", "v").agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("v").asc())
    return counts.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)


def distributions(df: DataFrame, numeric: list[str], strings: list[str]) -> DataFrame:
    """Top-10 values of string columns and 10 equal-width bins of numeric columns."""
    tops = top_values(df, strings).select(
        "column", F.lit("top").alias("item"), F.col("position").cast("int").alias("position"),
        F.col("v").alias("value"), F.lit(None).cast("double").alias("bin_low"),
        F.lit(None).cast("double").alias("bin_high"), "rows",
    )
    ranges = numeric_ranges(df, numeric).where(F.col("lo").isNotNull())
    nums = long_numeric(df, numeric).where(~is_missing(F.col("v"), True)).join(F.broadcast(ranges), "column")
    counts = nums.groupBy("column", bin_index(F.col("v"), F.col("lo"), F.col("hi")).alias("position")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # Every bin of a column is listed, empty ones with 0 rows; a constant column has bin 0 only.
    slots = ranges.select(
        "column", "lo", "hi",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(BINS - 1)))).alias("position"),
    )
    binned = slots.join(counts, ["column", "position"], "left").withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long"))
    width = (F.col("hi") - F.col("lo")) / BINS
    bins = binned.select(
        "column", F.lit("bin").alias("item"), "position", F.lit(None).cast("string").alias("value"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("position") * width).alias("bin_low"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(
            F.when(F.col("position") == BINS - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("position") + 1) * width)
        ).alias("bin_high"),
        "rows",
    )
    return tops.unionByName(bins)


def bucketed(baseline: DataFrame, rows: DataFrame, numeric: list[str], strings: list[str], keep: list[str]) -> DataFrame:
    """Long (keep..., column, bucket) rows of ``rows`` on buckets defined by ``baseline``.

    Numbers: 'bin_0'..'bin_9' over the baseline range; strings: the baseline's
    10 most frequent values and '(other)'; '(missing)' for missing values.  The
    per-column bucket definitions are small (one row per column or top value)
    and are broadcast.
    """
    ranges = numeric_ranges(baseline, numeric)
    nums = long_numeric(rows, numeric, keep).join(F.broadcast(ranges), "column", "left")
    nb = F.when(is_missing(F.col("v"), True), F.lit("(missing)")).otherwise(
        F.concat(F.lit("bin_"), bin_index(F.col("v"), F.col("lo"), F.col("hi")).cast("string"))
    )
    tops = top_values(baseline, strings).select("column", F.col("v").alias("top"))
    strs = long_strings(rows, strings, keep).alias("s").join(
        F.broadcast(tops.withColumnRenamed("column", "tcol")),
        (F.col("s.column") == F.col("tcol")) & (F.col("s.v") == F.col("top")),
        "left",
    )
    sb = F.when(F.col("v").isNull(), F.lit("(missing)")).when(F.col("top").isNotNull(), F.col("v")).otherwise(F.lit("(other)"))
    return nums.select(*keep, "column", nb.alias("bucket")).unionByName(strs.select(*keep, "column", sb.alias("bucket")))


def compare(baseline: DataFrame, other: DataFrame, numeric: list[str], strings: list[str]) -> DataFrame:
    """(column, bucket, train_share, test_share) on buckets defined by ``baseline``."""
    both = bucketed(baseline, baseline.withColumn("__side", F.lit("a")), numeric, strings, ["__side"]).unionByName(
        bucketed(baseline, other.withColumn("__side", F.lit("b")), numeric, strings, ["__side"])
    )
    counts = both.groupBy("column", "bucket").agg(
        F.count_if(F.col("__side") == "a").alias("a"), F.count_if(F.col("__side") == "b").alias("b")
    )
    na, nb = baseline.count(), other.count()
    return counts.select(
        "column", "bucket",
        (F.col("a") / F.lit(na) if na else F.lit(0.0)).cast("double").alias("train_share"),
        (F.col("b") / F.lit(nb) if nb else F.lit(0.0)).cast("double").alias("test_share"),
    )


def target_rates(rows: DataFrame, numeric: list[str], strings: list[str], target: str) -> DataFrame:
    """(column, bucket, rows, churn_rate) on buckets defined by the same rows."""
    long = bucketed(rows, rows, numeric, strings, [target])
    return long.groupBy("column", "bucket").agg(F.count(F.lit(1)).alias("rows"), F.avg(target).alias("churn_rate"))


def associations(rows: DataFrame, numeric: list[str], strings: list[str], target: str) -> DataFrame:
    """Pearson correlation for numbers (non-missing rows), correlation ratio for strings.

    One row per feature; the value is NULL for a feature without values or with a single one.
    """
    y = F.col(target).cast("double")
    there = ~is_missing(F.col("v"), True)
    x, known_y = F.when(there, F.col("v")), F.when(there, y)
    spread = F.stddev_pop(x) * F.stddev_pop(known_y)
    pearson = long_numeric(rows, numeric, [target]).groupBy(F.col("column").alias("feature")).agg(
        F.lit("pearson").alias("measure"),
        F.when(F.count(x) >= 2, F.try_divide(F.covar_pop(x, known_y), spread)).alias("value"),
    )
    strs = long_strings(rows, strings, [target])
    per_cat = strs.groupBy("column", "v").agg(F.count(F.lit(1)).alias("k"), F.avg(y).alias("m"))
    overall = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mu"), F.var_pop(y).alias("var")).collect()[0]
    n, mu, var = overall["n"], overall["mu"], overall["var"]
    total_ss = (var or 0.0) * n
    between = per_cat.groupBy(F.col("column").alias("feature")).agg(
        F.sum(F.col("k") * (F.col("m") - F.lit(mu)) ** 2).alias("ss")
    )
    ratio = F.sqrt(F.col("ss") / F.lit(total_ss)) if (total_ss and n >= 2) else F.lit(None).cast("double")
    cr = between.select("feature", F.lit("correlation_ratio").alias("measure"), ratio.alias("value"))
    return pearson.unionByName(cr)


def psi(expected: DataFrame, actual: DataFrame, numeric: list[str], strings: list[str], floor: float = 0.0001) -> DataFrame:
    """Population stability index per feature on buckets defined by ``expected``."""
    shares = compare(expected, actual, numeric, strings)
    e = F.greatest(F.col("train_share"), F.lit(floor))
    a = F.greatest(F.col("test_share"), F.lit(floor))
    return shares.groupBy(F.col("column").alias("feature")).agg(F.sum((a - e) * F.log(a / e)).alias("psi"))
