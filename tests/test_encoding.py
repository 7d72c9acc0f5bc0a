"""Codebook encoding of answer text, with odd inputs built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardiolens.functions.numbers import is_bad_number, parse_decimal
from cardiolens.operators.encoding import code_of, encode_columns, error_of
from cardiolens.sources.codebook import Codebook


def _one_column(spark, name, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id long, {name} string")


def test_flags_match_exactly(spark):
    values = ["Yes", "No", "yes", "Yes ", "Ｙｅｓ", "Ye​s", None, ""]
    df = _one_column(spark, "smoking", values)
    got = dict(encode_columns(df, Codebook.default(), ["smoking"], keep=["id"]).collect())
    assert [got[i] for i in range(len(values))] == [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, None, 0.0]


def test_sex_male_only(spark):
    df = _one_column(spark, "sex", ["Male", "Female", "male", "M", "Unknown", None])
    got = dict(encode_columns(df, Codebook.default(), ["sex"], keep=["id"]).collect())
    assert [got[i] for i in range(6)] == [1.0, 0.0, 0.0, 0.0, 0.0, None]


def test_ordered_and_nominal_categories(spark):
    book = Codebook.default()
    age = _one_column(spark, "age", ["18-24", "80 or older", "80+", "18-24 ", None])
    assert [r[1] for r in encode_columns(age, book, ["age"], keep=["id"]).orderBy("id").collect()] == [
        1.0, 13.0, 0.0, 0.0, None,
    ]
    race = _one_column(spark, "race", ["White", "Other", "Multiracial", "Hispanic"])
    assert [r[1] for r in encode_columns(race, book, ["race"], keep=["id"]).orderBy("id").collect()] == [
        1.0, 6.0, 0.0, 5.0,
    ]
    health = _one_column(spark, "generalHealth", ["Excellent", "Very good", "Very Good", "Poor"])
    assert [r[1] for r in encode_columns(health, book, ["generalHealth"], keep=["id"]).orderBy("id").collect()] == [
        1.0, 2.0, 0.0, 5.0,
    ]


def test_diabetic_unknown_is_an_error(spark):
    coding = Codebook.default().by_name("diabetic")
    values = ["No", "No, borderline diabetes", "Yes", "Yes (during pregnancy)", "Maybe", None]
    df = _one_column(spark, "diabetic", values)
    rows = df.select("id", code_of(coding, F.col("diabetic")).alias("c"), error_of(coding, F.col("diabetic")).alias("e"))
    got = {r.id: (r.c, r.e) for r in rows.collect()}
    assert [got[i] for i in range(6)] == [
        (0.0, False), (0.0, False), (1.0, False), (1.0, False), (None, True), (None, False),
    ]


def test_decimal_forms(spark):
    texts = [" 24.1", "1e1", "-1.0", "+.5", "27.5kg", "N/A", "", "abc", "２４", "3.", "1e", None, "24.1 "]
    df = _one_column(spark, "bmi", texts)
    rows = df.select("id", parse_decimal(F.col("bmi")).alias("v"), is_bad_number(F.col("bmi")).alias("bad"))
    got = {r.id: (r.v, r.bad) for r in rows.collect()}
    assert [got[i] for i in range(len(texts))] == [
        (24.1, False), (10.0, False), (-1.0, False), (0.5, False),
        (None, True), (None, True), (None, True), (None, True), (None, True), (None, True), (None, True),
        (None, False), (None, True),
    ]


def test_points_are_parsed_once_a_line(spark):
    from cardiolens.sources.encoded_text import read_points

    # Made-up lines: one valid point, one with a word, one empty.
    lines = [(1, "1.0, " + ", ".join(["2.5"] * 17)), (2, "0.0, " + ", ".join(["x"] * 17)), (3, "")]
    points = read_points(spark.createDataFrame(lines, "point_id long, line string"))
    assert [tuple(r) for r in points.collect()] == [(1, 1.0, [2.5] * 17)]
    assert points._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
