"""Missing answers filled from a respondent's earlier versions or from comparable respondents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolens.operators.encoding import with_codes_and_errors
from cardiolens.operators.evaluation import cumulative_below
from cardiolens.schema import FEATURES, FIELDS, LABEL, NUMBER_FIELDS
from cardiolens.session import checkpointed
from cardiolens.sources.codebook import Codebook

EVERYONE = "everyone"


def _cell(age: Column, sex: Column) -> Column:
    return F.when(age.isNotNull() & sex.isNotNull(), F.concat_ws("/", age, sex))


def typical_codes(complete: DataFrame) -> DataFrame:
    """(cell, codes): per age and sex, and for everyone, a map from each feature to its typical code.

    Typical is the lower median of a measured answer and the most frequent code
    of any other, the smallest on ties. Codes are counted first, so a cell's size
    doesn't matter, and no cell's values are sorted in one task.
    """
    codes = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("code")) for f in FEATURES])
    cells = complete.select(F.explode(F.array(_cell(F.col("age"), F.col("sex")), F.lit(EVERYONE))).alias("cell"), codes.alias("codes"))
    counts = checkpointed(cells.select("cell", F.inline("codes")).groupBy("cell", "feature", "code").agg(F.count("*").alias("n")))
    measured = F.col("feature").isin(*NUMBER_FIELDS)
    key = ["cell", "feature"]
    frequent = counts.where(~measured).groupBy(*key).agg(F.max_by("code", F.struct("n", -F.col("code"))).alias("code"))
    totals = counts.where(measured).groupBy(*key).agg(F.sum("n").alias("total"))
    running = cumulative_below(counts.where(measured), "code", ["n"], by=key).join(totals, key)
    median = running.where(2 * (F.col("n_below") + F.col("n")) >= F.col("total")).groupBy(*key).agg(F.min("code").alias("code"))
    return frequent.union(median).groupBy("cell").agg(F.map_from_entries(F.collect_list(F.struct("feature", "code"))).alias("codes"))


def fill_missing_answers(answers: DataFrame, codebook: Codebook) -> DataFrame:
    """Every respondent's latest answers with the missing features filled in, and how.

    A missing feature takes the code of the respondent's latest earlier version
    that has one; failing that, the typical code of complete respondents of the
    same age and sex, or of all complete ones. Respondents whose latest answers
    fail encoding are left out. Result: response_id, version, the 18 codes, and
    carried and typical, the features filled in the first and in the second way.
    A feature stays null, and is in neither list, where no respondent is complete.
    """
    coded = with_codes_and_errors(answers, codebook, keep=["response_id", "version"])
    known = [F.max_by(f, F.when(F.col(f).isNotNull(), F.col("version"))).alias(f"known_{f}") for f in FEATURES]
    state = coded.groupBy("response_id").agg(F.max_by(F.struct("version", *FIELDS, "error_reason"), "version").alias("latest"), *known)
    state = checkpointed(state.where("latest.error_reason is null").select("response_id", "latest.*", *[f"known_{f}" for f in FEATURES]).drop("error_reason"))

    typical = checkpointed(typical_codes(state.where(reduce(Column.__and__, [F.col(f).isNotNull() for f in FEATURES]))))
    everyone = typical.where(F.col("cell") == EVERYONE).first()
    fallback = everyone["codes"] if everyone else {}

    joined = state.withColumn("cell", _cell(F.col("known_age"), F.col("known_sex"))).join(typical, "cell", "left")
    filled = [F.coalesce(f"known_{f}", F.try_element_at("codes", F.lit(f)), F.lit(fallback.get(f)).cast("double")).alias(f) for f in FEATURES]
    named = lambda test: F.array_compact(F.array(*[F.when(test(f), F.lit(f)) for f in FEATURES]))
    carried = named(lambda f: F.col(f).isNull() & F.col(f"known_{f}").isNotNull())
    guessed = named(lambda f: F.col(f"known_{f}").isNull() & F.lit(f in fallback))
    return joined.select("response_id", "version", LABEL, *filled, carried.alias("carried"), guessed.alias("typical"))
