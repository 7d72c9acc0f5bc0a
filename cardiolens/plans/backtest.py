"""The logistic model tested month by month on what was known at the time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.functions.timeutil import utc_month
from cardiolens.operators.encoding import with_codes_and_errors
from cardiolens.operators.evaluation import area_under_roc_by
from cardiolens.operators.logistic import fit_logistic, score_logistic
from cardiolens.schema import FEATURES, FIELDS, LABEL
from cardiolens.session import checkpointed
from cardiolens.sources.codebook import Codebook


def answer_states(answers: DataFrame, codebook: Codebook) -> DataFrame:
    """When each answer version was a respondent's current one: joined, since and until (months), usable, label, features.

    A version is current from its arrival until a greater one arrives; one that
    arrives after a greater one never is. joined is the month of the respondent's
    first arrival; until is null for the last state. States that begin and end in
    one month are left out, as no month's end sees them.
    """
    coded = with_codes_and_errors(answers, codebook, keep=["response_id", "version", "received_at"])
    usable = reduce(Column.__and__, [F.col(f).isNotNull() for f in FIELDS], F.col("error_reason").isNull())
    rows = coded.select("response_id", "version", "received_at", usable.alias("usable"), F.col(LABEL).alias("label"), F.array(*FEATURES).alias("features"))
    arrivals = Window.partitionBy("response_id").orderBy("received_at", "version")
    greatest = F.max("version").over(arrivals.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.select("*", greatest.alias("greatest"), F.min("received_at").over(Window.partitionBy("response_id")).alias("first"))
    rows = rows.where("greatest is null or version > greatest").withColumn("next", F.lead("received_at").over(arrivals))
    months = [utc_month(F.col(c)).alias(name) for c, name in (("first", "joined"), ("received_at", "since"), ("next", "until"))]
    return rows.select(*months, "usable", "label", "features").where("until is null or until > since")


def backtest_by_month(answers: DataFrame, codebook: Codebook) -> DataFrame:
    """Per month with new respondents: a model fitted on all answers known before it, tried on them.

    Result: month, train_rows, test_rows, positives, expected_positives (the sum of
    their probabilities) and auc. The last two are null where the known answers
    don't hold both classes, auc also where the new ones hold one. The driver
    loops over calendar months only; each fit runs on the cluster.
    """
    spark = answers.sparkSession
    states = checkpointed(answer_states(answers, codebook).where("usable"))
    new = states.where("joined = since")
    months = new.groupBy(F.col("since").alias("month")).agg(F.count("*").alias("test_rows"), F.count_if(F.col("label") == 1).alias("positives")).collect()
    rows, scored = [], []
    for month, test_rows, positives in months:
        known = states.where((F.col("since") < F.lit(month)) & (F.col("until").isNull() | (F.col("until") >= F.lit(month))))
        train_rows, cases = known.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
        rows.append((month, train_rows, test_rows, positives))
        if 0 < cases < train_rows:
            found = score_logistic(fit_logistic(known), new.where(F.col("since") == F.lit(month)))
            scored.append(found.select(F.col("since").alias("month"), "label", "probability"))
    table = spark.createDataFrame(rows, "month date, train_rows long, test_rows long, positives long")
    every = checkpointed(reduce(DataFrame.union, scored, spark.createDataFrame([], "month date, label double, probability double")))
    expected = every.groupBy("month").agg(F.sum("probability").alias("expected_positives"))
    areas = area_under_roc_by(every, ["month"]).select("month", "auc")
    return table.join(expected, "month", "left").join(areas, "month", "left")
