"""The survey record: field names, their order and the profiling presets.

A landed survey line carries 18 answers in a fixed order. The first is the
label (heart disease), the other 17 are the features the classifiers use.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 answers in line order; position i of a line is FIELDS[i].
FIELDS: tuple[str, ...] = (
    "heartDisease",
    "bmi",
    "smoking",
    "alcohol",
    "stroke",
    "physicalHealth",
    "mentalHealth",
    "diffWalking",
    "sex",
    "age",
    "race",
    "diabetic",
    "activity",
    "generalHealth",
    "sleep",
    "asthma",
    "kidneyDisease",
    "skinCancer",
)

LABEL: str = FIELDS[0]
FEATURES: tuple[str, ...] = FIELDS[1:]

# Measured answers, written as decimal numbers.
NUMBER_FIELDS: tuple[str, ...] = ("bmi", "physicalHealth", "mentalHealth", "sleep")

# Yes/no answers coded 1.0 for "Yes".
FLAG_FIELDS: tuple[str, ...] = (
    "heartDisease",
    "smoking",
    "alcohol",
    "stroke",
    "diffWalking",
    "activity",
    "asthma",
    "kidneyDisease",
    "skinCancer",
)

# Features whose codes name a category rather than a quantity.
CATEGORICAL_FEATURES: tuple[str, ...] = (
    "smoking",
    "alcohol",
    "stroke",
    "diffWalking",
    "sex",
    "age",
    "race",
    "diabetic",
    "activity",
    "generalHealth",
    "asthma",
    "kidneyDisease",
    "skinCancer",
)

# Equal-width histogram bin counts drawn by the profiling job, per column.
HISTOGRAM_BINS: dict[str, int] = {
    "bmi": 30,
    "physicalHealth": 10,
    "mentalHealth": 10,
    "sleep": 20,
    "age": 13,
    "race": 6,
    "generalHealth": 5,
}

# Answer text to code for the survey's category columns, used when no codebook
# table is given. A None answer is the column's fallback: the code any other
# answer gets; a None code there means an unknown answer is an error.
DEFAULT_CODEBOOK: tuple[tuple[str, str | None, float | None], ...] = (
    ("heartDisease", "Yes", 1.0),
    ("heartDisease", None, 0.0),
    ("smoking", "Yes", 1.0),
    ("smoking", None, 0.0),
    ("alcohol", "Yes", 1.0),
    ("alcohol", None, 0.0),
    ("stroke", "Yes", 1.0),
    ("stroke", None, 0.0),
    ("diffWalking", "Yes", 1.0),
    ("diffWalking", None, 0.0),
    ("sex", "Male", 1.0),
    ("sex", None, 0.0),
    ("age", "18-24", 1.0),
    ("age", "25-29", 2.0),
    ("age", "30-34", 3.0),
    ("age", "35-39", 4.0),
    ("age", "40-44", 5.0),
    ("age", "45-49", 6.0),
    ("age", "50-54", 7.0),
    ("age", "55-59", 8.0),
    ("age", "60-64", 9.0),
    ("age", "65-69", 10.0),
    ("age", "70-74", 11.0),
    ("age", "75-79", 12.0),
    ("age", "80 or older", 13.0),
    ("age", None, 0.0),
    ("race", "White", 1.0),
    ("race", "Black", 2.0),
    ("race", "American Indian/Alaskan Native", 3.0),
    ("race", "Asian", 4.0),
    ("race", "Hispanic", 5.0),
    ("race", "Other", 6.0),
    ("race", None, 0.0),
    ("diabetic", "No, borderline diabetes", 0.0),
    ("diabetic", "No", 0.0),
    ("diabetic", "Yes", 1.0),
    ("diabetic", "Yes (during pregnancy)", 1.0),
    ("diabetic", None, None),
    ("activity", "Yes", 1.0),
    ("activity", None, 0.0),
    ("generalHealth", "Excellent", 1.0),
    ("generalHealth", "Very good", 2.0),
    ("generalHealth", "Good", 3.0),
    ("generalHealth", "Fair", 4.0),
    ("generalHealth", "Poor", 5.0),
    ("generalHealth", None, 0.0),
    ("asthma", "Yes", 1.0),
    ("asthma", None, 0.0),
    ("kidneyDisease", "Yes", 1.0),
    ("kidneyDisease", None, 0.0),
    ("skinCancer", "Yes", 1.0),
    ("skinCancer", None, 0.0),
)

ENCODED_SCHEMA = T.StructType([T.StructField(name, T.DoubleType()) for name in FIELDS])

CODEBOOK_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("raw_value", T.StringType()),
        T.StructField("code", T.DoubleType()),
    ]
)
