"""Profiles of the encoded survey table: histograms, balance, correlations, summaries.

All profiles take a wide table with the 18 named double columns. Each one is a
single aggregation pass (map-side combined, so only one small partial row per
task is shuffled); histograms take one more pass after the column ranges are
known. Nothing collects rows to the driver: only the seven (min, max) pairs
of the histogram columns come back, as they fix the bin edges.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiolens.session import checkpointed
from cardiolens.schema import CATEGORICAL_FEATURES, FEATURES, FIELDS, HISTOGRAM_BINS, LABEL

HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType(), False),
        T.StructField("bin", T.IntegerType(), False),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("count", T.LongType(), False),
    ]
)


def _stack(pairs: Sequence[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """An array of (name, value) structs to ``inline`` into long form (an unpivot)."""
    return F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs])


def bin_edges(lo: float | None, hi: float | None, bins: int) -> list[float | None]:
    """Edge i = lo + (hi - lo) * i / bins, in doubles, for i = 0..bins."""
    if lo is None or hi is None:
        return [None] * (bins + 1)
    return [lo + (hi - lo) * i / bins for i in range(bins + 1)]


def bin_index(value: Column, edges: list[float], closed: str = "right") -> Column:
    """0-based bin of a value: the number of interior edges strictly below it.

    With ``closed="left"`` edges equal to the value count too. When all values
    are equal (lo == hi) every value goes to bin 0.
    """
    interior = edges[1:-1]
    if not interior or edges[0] == edges[-1]:
        return F.lit(0)
    if closed == "right":
        terms = [F.when(value > F.lit(e), 1).otherwise(0) for e in interior]
    elif closed == "left":
        terms = [F.when(value >= F.lit(e), 1).otherwise(0) for e in interior]
    else:
        raise ValueError("closed must be 'right' or 'left'")
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def histograms(
    df: DataFrame,
    bins: Mapping[str, int] = HISTOGRAM_BINS,
    closed: str = "right",
    ranges: Mapping[str, tuple[float | None, float | None]] | None = None,
) -> DataFrame:
    """Equal-width histograms of several columns in one long table.

    Rows (feature, bin, lower, upper, count) for every bin of every column, empty
    bins included; counts of one column sum to its non-null values. ``ranges``
    (column -> (min, max)) may come from an aggregation the caller already ran;
    otherwise one pass finds them.
    """
    spark = df.sparkSession
    names = list(bins)
    if ranges is None:
        found = df.agg(*[x for n in names for x in (F.min(n), F.max(n))]).first()
        ranges = {n: (found[2 * i], found[2 * i + 1]) for i, n in enumerate(names)}
    edges = {n: bin_edges(ranges[n][0], ranges[n][1], bins[n]) for n in names}
    grid = [
        (n, b, edges[n][b], edges[n][b + 1], 0)
        for n in names
        for b in range(bins[n])
    ]
    grid_df = spark.createDataFrame(grid, HISTOGRAM_SCHEMA).drop("count")
    pairs = [(n, F.when(F.col(n).isNotNull(), bin_index(F.col(n), edges[n], closed))) for n in names]
    counts = (
        df.select(F.inline(_stack(pairs, "feature", "bin")))
        .where(F.col("bin").isNotNull())
        .groupBy("feature", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # The grid has one row per bin (sum of bin counts, a few dozen): broadcasting it is bounded.
    return (
        F.broadcast(grid_df)
        .join(counts, ["feature", "bin"], "left")
        .select("feature", F.col("bin").cast("int"), "lower", "upper",
                F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    )


def histogram(df: DataFrame, feature: str, bins: int, closed: str = "right") -> DataFrame:
    """One column's histogram: (feature, bin, lower, upper, count)."""
    return histograms(df, {feature: bins}, closed)


def class_balance_of_counts(spark, rows: int, yes: int) -> DataFrame:
    """The class balance table from counts already aggregated: ('Yes', yes) and ('No', rows - yes)."""
    return spark.createDataFrame([("Yes", int(yes)), ("No", int(rows) - int(yes))], "class string, count bigint")


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows ('Yes', positives) and ('No', all minus positives); both always present."""
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1.0).alias("yes"))
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("Yes").alias("class"), F.col("yes").alias("count")),
                F.struct(F.lit("No").alias("class"), (F.col("n") - F.col("yes")).alias("count")),
            )
        )
    )


def pearson_matrix(
    df: DataFrame,
    columns: Sequence[str],
    means: Mapping[str, float | None] | None = None,
    materialize: bool = True,
) -> list[list[float | None]]:
    """Pearson correlations of the columns over rows where all are non-null (null where undefined).

    Two passes: the column means (one aggregation), then MLlib's correlation
    over the mean-centred vectors, which sums outer products in one tree
    aggregation (one k x k buffer per task, not one aggregate per pair).
    Centring first keeps the one-pass covariance accurate however large the
    values. Only the k x k matrix reaches the driver. A correlation is null
    when either column is constant or there are fewer than two rows.

    ``means`` (over the complete rows, with the row count under ``"_n"``) may
    come from an aggregation the caller already ran, saving the first pass.
    ``materialize=False`` skips saving the input first, for input that is
    already a stored table.
    """
    k = len(columns)
    values = complete_rows(df, columns, materialize)
    if means is None:
        means = values.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in columns]).first()
    if means is None or (means["_n"] or 0) < 2:
        return [[None] * k for _ in range(k)]
    centred = values.select(*[(F.col(c) - F.lit(float(means[c]))).alias(c) for c in columns])
    vectors = VectorAssembler(inputCols=list(columns), outputCol="_v").transform(centred).select("_v")
    corr = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
    matrix: list[list[float | None]] = [[None] * k for _ in range(k)]
    for i in range(k):
        for j in range(k):
            v = float(corr[i][j])
            matrix[i][j] = v if math.isfinite(v) else None
    return matrix


def complete_rows(df: DataFrame, columns: Sequence[str], materialize: bool = True) -> DataFrame:
    """The columns as doubles, over rows where none is null.

    With ``materialize`` the rows are saved once (they feed two passes). The
    completeness flag is filtered after saving: a filter on a parsed input
    would be pushed below the parse and repeat it inside the predicate.
    """
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    flagged = df.select(*[F.col(c).cast("double").alias(c) for c in columns], complete.alias("_ok"))
    if materialize:
        flagged = checkpointed(flagged)
    return flagged.where(F.col("_ok")).drop("_ok")


_CORRELATION_SCHEMA = T.StructType(
    [
        T.StructField("a", T.StringType(), False),
        T.StructField("b", T.StringType(), False),
        T.StructField("correlation", T.DoubleType()),
    ]
)


def label_correlations(df: DataFrame, label: str = LABEL, features: Sequence[str] = FEATURES) -> DataFrame:
    """(feature, position, correlation) of the label with each feature, in field order.

    One aggregation over the rows where every column is present. The
    correlation is population covariance over the product of population
    deviations (the same value as the sample form); null when either deviation
    is 0 or there are fewer than two rows.
    """
    columns = [label, *features]
    complete = F.forall(F.array(*[F.col(c).isNotNull() for c in columns]), lambda x: x)
    rows = df.select(F.when(complete, F.struct(*[F.col(c).cast("double").alias(c) for c in columns])).alias("r"))
    value = {c: F.col("r").getField(c) for c in columns}
    totals = rows.agg(*[F.stddev_pop(value[c]).alias(c) for c in columns], *[F.covar_pop(value[label], value[f]).alias(f"{f}__with") for f in features])
    spread = lambda f: F.col(label) * F.col(f)
    out = [F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"), F.when(spread(f) > 0, F.col(f"{f}__with") / spread(f)).alias("correlation")) for i, f in enumerate(features, 1)]
    return totals.select(F.inline(F.array(*out)))


def correlation_matrix(df: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """(a, b, correlation) for every pair with a before b in column order."""
    m = pearson_matrix(df, columns)
    rows = [(a, b, m[i][j]) for i, a in enumerate(columns) for j, b in enumerate(columns) if i < j]
    return df.sparkSession.createDataFrame(rows, _CORRELATION_SCHEMA)


def numeric_summary(df: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """Per column: count, min, max, mean, sample stddev (null below 2 values), zeros."""
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.count_if(F.col(c) == 0.0).alias(f"{c}__zeros"),
        ]
    agg = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(i).alias("position"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__stddev")).alias("stddev"),
                F.col(f"{c}__zeros").alias("zeros"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return agg.select(F.inline(rows))


def label_rate_by_answer(
    df: DataFrame, label: str = LABEL, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """(feature, code, points, positives, rate) for every code present in each category column."""
    pairs = [(f, F.col(f)) for f in features]
    long = df.select(F.col(label).alias("_label"), F.inline(_stack(pairs, "feature", "code")))
    return (
        long.where(F.col("code").isNotNull())
        .groupBy("feature", "code")
        .agg(F.count(F.lit(1)).alias("points"), F.count_if(F.col("_label") == 1.0).alias("positives"))
        .withColumn("rate", F.col("positives") / F.col("points"))
    )


def label_rate_cube(rows: DataFrame, label: str = LABEL, features: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Label rates by site, month and answer with every subtotal, from one pass over the rows.

    rows: site_id, month (may be null), the label and the features. by_site,
    by_month and by_answer tell whether a row stands for one value or for all of
    them, which keeps rows of an unknown month apart from rows over all months.
    Each row is counted once per answer and once for itself; everything after
    that first aggregation works on its small result.
    """
    whole = F.struct(F.lit(None).cast("string").alias("feature"), F.lit(None).cast("double").alias("code"))
    answers = F.array(whole, *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("code")) for f in features])
    cells = rows.select("site_id", "month", F.col(label).alias("_label"), F.inline(answers)).groupBy("site_id", "month", "feature", "code")
    cells = cells.agg(F.count("*").alias("n"), F.count_if(F.col("_label") == 1.0).alias("y"))
    answer = ["feature", "code"]
    kinds = [[F.col(c) for c in [*own, *answer]] for own in (["site_id", "month"], ["site_id"], ["month"], [])]
    totals = cells.groupingSets(kinds, "site_id", "month", *answer).agg(
        (F.grouping("site_id") == 0).alias("by_site"), (F.grouping("month") == 0).alias("by_month"), F.sum("n").alias("lines"), F.sum("y").alias("yes")
    )
    return totals.select("by_site", "by_month", F.col("feature").isNotNull().alias("by_answer"), "site_id", "month", *answer, "lines", "yes", (F.col("yes") / F.col("lines")).alias("rate"))


def duplicate_groups(df: DataFrame, columns: Sequence[str] = FIELDS, id_col: str = "id") -> DataFrame:
    """Groups of two or more rows equal in every column: first_id, points, ids, label."""
    return (
        df.groupBy(*columns)
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.min(id_col).alias("first_id"),
            F.sort_array(F.collect_list(id_col)).alias("ids"),
        )
        .where(F.col("points") >= 2)
        .select("first_id", "points", "ids", F.col(columns[0]).alias("label"))
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    qs: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """(feature, q, value) from one streaming-sketch pass; rank error at most n / accuracy."""
    agg = df.agg(*[F.percentile_approx(c, list(qs), accuracy).alias(c) for c in columns])
    rows = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.lit(float(q)).alias("q"), F.get(F.col(c), i).alias("value"))
          for c in columns for i, q in enumerate(qs)]
    )
    return agg.select(F.inline(rows))


def feature_moments(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """(feature, position, count, mean, stddev) with sample deviation (null below 2 rows)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_samp(f).alias(f"{f}__sd")]
    agg = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.lit(i + 1).alias("position"),
                F.col("_n").alias("count"),
                F.col(f"{f}__mean").alias("mean"),
                F.when(F.col("_n") >= 2, F.col(f"{f}__sd")).alias("stddev"),
            )
            for i, f in enumerate(features)
        ]
    )
    return agg.select(F.inline(rows))
