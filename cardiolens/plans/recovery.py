"""Repair of quarantined survey lines that one answer's own comma had split.

In files without quotes, the answer "No, borderline diabetes" splits in two and
its line is rejected for having 19 fields. The job puts such answers together
again, encodes the lines and moves them to the encoded table.

It works on a folder written by ``prepare.save_lines`` (``encoded`` and
``rejected``) and only appends: first the rows to ``encoded``, then their ids to
``recovered``, which takes them out of the quarantine. Rows that are already in
either place aren't added again, so the job may be stopped at any point and run
any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.operators.encoding import with_codes_and_errors
from cardiolens.schema import FIELDS
from cardiolens.session import read_if_there, stored
from cardiolens.sources.codebook import Codebook
from cardiolens.sources.survey_lines import field_columns, split_fields

ANSWER = "No, borderline diabetes"
FIELD = FIELDS.index("diabetic")


class BorderlineRecovery:
    def __init__(self, spark: SparkSession, root: str, codebook: Codebook):
        self.spark, self.root, self.codebook = spark, root.rstrip("/"), codebook

    def repaired(self, lines: DataFrame, manifest: DataFrame) -> DataFrame:
        """id, batch_id and codes of the quarantined lines that hold the split answer and encode without an error."""
        split_lines = self.quarantine().where((F.col("reason") == "field_count") & (F.col("field_count") == len(FIELDS) + 1))
        found = lines.join(split_lines.select(F.col("id").alias("line_id")), "line_id", "left_semi")
        found = found.join(manifest.select("batch_id", "quoted"), "batch_id", "left")
        found = found.select("line_id", "batch_id", split_fields(F.col("line"), F.col("quoted")).alias("fields"))
        answer = F.concat(F.get("fields", F.lit(FIELD)), F.lit(","), F.get("fields", F.lit(FIELD + 1)))
        found = found.where(answer.isin(ANSWER, f'"{ANSWER}"'))
        whole = F.concat(F.slice("fields", 1, FIELD), F.array(F.lit(ANSWER)), F.slice("fields", FIELD + 3, len(FIELDS)))
        encoded = with_codes_and_errors(found.withColumn("fields", whole), self.codebook, field_columns(), keep=["line_id", "batch_id"])
        return encoded.where("error_reason is null").select(F.col("line_id").alias("id"), "batch_id", *FIELDS)

    def quarantine(self) -> DataFrame:
        """The rejected lines that haven't been recovered."""
        rejected = self.spark.read.parquet(f"{self.root}/rejected")
        done = read_if_there(self.spark, f"{self.root}/recovered", "id long")
        return rejected if done is None else rejected.join(done, "id", "left_anti")

    def run(self, lines: DataFrame, manifest: DataFrame) -> None:
        found = stored(self.repaired(lines, manifest), "recovered-lines")
        self.append_rows(found)
        self.release(found)

    def append_rows(self, found: DataFrame) -> None:
        there = self.encoded().select("id")
        found.join(there, "id", "left_anti").write.mode("append").parquet(f"{self.root}/encoded")

    def release(self, found: DataFrame) -> None:
        found.select("id").write.mode("append").parquet(f"{self.root}/recovered")

    def encoded(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/encoded")

    def recovered(self) -> DataFrame:
        """All rows that this job has added to the encoded table."""
        return self.encoded().join(self.spark.read.schema("id long").parquet(f"{self.root}/recovered"), "id", "left_semi")
