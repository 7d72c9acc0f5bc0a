"""Landed survey lines: re-delivery, header, quoting and field-count rules on made-up lines."""

from __future__ import annotations

import datetime as dt

from cardiolens.operators import ingest
from cardiolens.plans.prepare import encoded_text
from cardiolens.schema import FIELDS
from cardiolens.sources.codebook import Codebook
from cardiolens.sources.survey_lines import drop_redelivered_lines, read_survey_lines

GOOD = "No,27.5,Yes,No,No,0.0,3.0,No,Male,18-24,White,No,Yes,Good,7.0,No,No,No"
HEADER = ("heartDisease,bmi,smoking,alcohol,stroke,physicalHealth,mentalHealth,diffWalking,sex,age,race,"
          "diabetic,activity,generalHealth,sleep,asthma,kidneyDisease,skinCancer")
QUOTED = 'Yes,31.0,No,No,No,1.0,2.0,No,Female,60-64,Black,"No, borderline diabetes",Yes,Fair,6.0,No,No,No'
LINE_SCHEMA = "line_id long, batch_id long, site_id long, line_no long, collected_at timestamp_ntz, received_at timestamp_ntz, line string"
MANIFEST_SCHEMA = "batch_id long, site_id long, file_name string, uploaded_at timestamp_ntz, header boolean, quoted boolean, declared_rows long"

T0 = dt.datetime(2026, 3, 1, 8)
T1 = dt.datetime(2026, 3, 5, 8)


def _lines(spark, rows):
    return spark.createDataFrame([(i + 1, b, 3001, n, T0, t, text) for i, (b, n, t, text) in enumerate(rows)], LINE_SCHEMA)


def _manifest(spark):
    return spark.createDataFrame(
        [(10, 3001, "a", T0, True, False, 3), (11, 3001, "b", T0, False, True, 2)], MANIFEST_SCHEMA
    )


def test_header_quotes_trailing_commas_and_redelivery(spark):
    rows = [
        (10, 1, T0, HEADER),
        (10, 2, T0, GOOD + ",,,"),
        (10, 3, T0, GOOD[:-3] + ","),          # empty last field: dropped after trailing commas go
        (10, 4, T0, QUOTED),                   # unquoted file: the quoted comma splits, 19 fields
        (11, 1, T0, QUOTED),                   # quoted file: one field keeps its comma
        (11, 2, T0, QUOTED[:60]),              # truncated inside quotes: the rest is one field
        (11, 1, T1, QUOTED),                   # a later copy of batch 11 line 1
        (12, 1, T0, GOOD + "\r"),              # unlisted file: unquoted, no header; \r stays
    ]
    parsed = {r.id: r for r in read_survey_lines(_lines(spark, rows), _manifest(spark)).collect()}
    assert sorted(parsed) == [2, 5, 8]
    assert parsed[5].diabetic == "No, borderline diabetes"
    assert parsed[8].skinCancer == "No\r"

    classified = ingest.classify_lines(_lines(spark, rows), _manifest(spark), Codebook.default())
    rejected = {r.id: (r.field_count, r.reason) for r in ingest.rejected_lines(classified).collect()}
    # "No\r" is not a listed answer, so it takes the flag's fallback code and the line is accepted.
    assert rejected == {3: (17, "field_count"), 4: (19, "field_count"), 6: (12, "field_count")}


def test_redelivered_copies_keep_first_landing(spark):
    rows = [(10, 1, T0, GOOD), (10, 1, T1, GOOD), (10, 2, T0, GOOD)]
    kept = drop_redelivered_lines(_lines(spark, rows)).collect()
    assert sorted(r.line_id for r in kept) == [1, 3]


def test_encoded_text_round_trips(spark):
    codes = [1.0, 27.46, 0.0, 10.0, -1.0, 1e-7, 123456789.125] + [float(i) for i in range(11)]
    schema = "id long, " + ", ".join(f"{c} double" for c in FIELDS)
    line = encoded_text(spark.createDataFrame([(1, *codes)], schema)).collect()[0]
    assert [float(x) for x in line.line.split(",")] == codes
    assert line.line.startswith("1.0, 27.46, 0.0, 10.0, -1.0, ")


def test_control_characters_in_quoted_lines_stay(spark):
    text = QUOTED.replace("Female", "Fe\u0001male")
    rows = read_survey_lines(_lines(spark, [(11, 1, T0, text)]), _manifest(spark)).collect()
    assert [(r["sex"], r["diabetic"]) for r in rows] == [("Fe\u0001male", "No, borderline diabetes")]


def test_a_header_that_never_landed_is_not_counted(spark):
    from cardiolens.operators.monitoring import manifest_reconciliation

    landed = lambda numbers: manifest_reconciliation(_lines(spark, [(10, n, T0, GOOD) for n in numbers]), _manifest(spark)).where("batch_id = 10").first()
    assert (landed([2, 3])["landed_lines"], landed([2, 3])["status"]) == (2, "short")
    assert (landed([1, 2, 3, 4])["landed_lines"], landed([1, 2, 3, 4])["status"]) == (3, "ok")
