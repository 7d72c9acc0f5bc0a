"""Raw files in and out: upload files become landed lines, interchange text round-trips."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cardiolens.operators.ingest import accepted_rows, classify_lines
from cardiolens.plans.prepare import write_encoded_text
from cardiolens.schema import FIELDS
from cardiolens.sources.codebook import Codebook
from cardiolens.sources.encoded_text import read_encoded
from cardiolens.sources.text_files import land_text_files, read_interchange_files

GOOD = "No,27.5,Yes,No,No,0.0,3.0,No,Male,18-24,White,No,Yes,Good,7.0,No,No,No"
MANIFEST_SCHEMA = "batch_id long, site_id long, file_name string, uploaded_at timestamp_ntz, header boolean, quoted boolean, declared_rows long"


def test_upload_files_become_landed_lines(spark):
    root = tempfile.mkdtemp(prefix="uploads-")
    folder = os.path.join(root, "uploads", "site-3007", "2026-02-01")
    os.makedirs(folder)
    header = ",".join(FIELDS)
    # Made-up upload files: one with a header line and a trailing \r, one empty, one without a final newline.
    with open(os.path.join(folder, "batch-41.csv"), "w", newline="") as f:
        f.write(f"{header}\n{GOOD}\r\n{GOOD},,\n")
    with open(os.path.join(folder, "batch-42.csv"), "w", newline="") as f:
        f.write("")
    with open(os.path.join(folder, "batch-43.csv"), "w", newline="") as f:
        f.write(GOOD)
    lines = land_text_files(spark, os.path.join(root, "uploads", "*", "*", "*.csv"))
    got = sorted((r.batch_id, r.site_id, r.line_no, r.line) for r in lines.collect())
    assert got == [
        (41, 3007, 1, header), (41, 3007, 2, GOOD + "\r"), (41, 3007, 3, GOOD + ",,"), (43, 3007, 1, GOOD),
    ]
    assert lines.select("line_id").distinct().count() == 4
    manifest = spark.createDataFrame([(41, 3007, "x", None, True, False, 2)], MANIFEST_SCHEMA)
    encoded = accepted_rows(classify_lines(lines, manifest, Codebook.default())).collect()
    assert len(encoded) == 3


def test_interchange_text_round_trips(spark):
    rows = [(i, *[float(i % 2)] + [float(i) + j / 4 for j in range(17)]) for i in range(1, 40)]
    schema = "id long, " + ", ".join(f"{c} double" for c in FIELDS)
    encoded = spark.createDataFrame(rows, schema).repartition(3)
    out = os.path.join(tempfile.mkdtemp(prefix="interchange-"), "encoded_text")
    write_encoded_text(encoded, out)
    parts = read_interchange_files(spark, out)
    assert parts.where(~F.col("part_name").startswith("part-")).count() == 0
    back = read_encoded(parts).drop("id")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r[1:]) for r in rows)
