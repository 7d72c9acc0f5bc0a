"""Restartable batch ingest of landed survey lines into an encoded table.

Each run reads only lines received after the high-water mark committed by the
previous runs, less a margin for lines that land with an earlier time than
others (a pushed-down filter on ``received_at``), classifies and
encodes them by the usual rules, and appends the accepted rows whose
(batch_id, line_no) is not yet in the target. Only after the append is the
run's mark (the greatest received_at it read) committed.

A run stopped before its commit is simply run again: it reads the same lines,
the key check drops what the first attempt already appended, and its
quarantine folder is rewritten. The key check reads only the target rows of
the files touched by the run.

Layout under ``root``: ``encoded`` (the target; id, batch_id, line_no and the
18 codes), ``quarantine/run=<n>`` and ``commits/part=<n>`` (one row: the mark as timestamp text, which
compares exactly in the column's own type).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.operators.ingest import classify_lines, rejected_lines
from cardiolens.schema import FIELDS
from cardiolens.session import read_if_there, stored
from cardiolens.sources.codebook import Codebook


class IncrementalIngest:
    def __init__(self, spark: SparkSession, root: str, codebook: DataFrame | Codebook, margin_hours: int = 24):
        self.margin = F.expr(f"INTERVAL {int(margin_hours)} HOURS")
        self.spark = spark
        self.root = root.rstrip("/")
        self.codebook = codebook if isinstance(codebook, Codebook) else Codebook.from_table(codebook)

    def _read(self, name: str) -> DataFrame | None:
        return read_if_there(self.spark, f"{self.root}/{name}")

    def committed(self) -> tuple[int, object]:
        """(runs committed, high-water mark or None)."""
        commits = self._read("commits")
        if commits is None:
            return 0, None
        row = commits.agg(F.max("run").alias("run"), F.max("high_water").alias("hw")).first()
        return int(row["run"] or 0), row["hw"]

    def run(self, lines: DataFrame, manifest: DataFrame, until=None) -> int:
        """Ingest lines received after the mark (and up to ``until``, a timestamp text); returns the run number."""
        done, mark = self.committed()
        run = done + 1
        kind = lines.schema["received_at"].dataType
        new = lines
        if mark is not None:
            new = new.where(F.col("received_at") >= F.lit(mark).cast(kind) - self.margin)
        # The new mark is fixed before anything is read, so lines that land meanwhile belong to the next run.
        high = until or new.agg(F.max("received_at").cast("string").alias("hw")).first()["hw"] or mark
        if high is not None:
            new = new.where(F.col("received_at") <= F.lit(high).cast(kind))
        classified = stored(classify_lines(new, manifest, self.codebook), "classified-lines")
        accepted = classified.where(F.col("status") == "accepted").select(
            F.col("line_id").alias("id"), "batch_id", "line_no", *FIELDS
        )
        target = self._read("encoded")
        if target is not None:
            touched = new.select("batch_id").distinct()
            existing = target.select("batch_id", "line_no").join(touched, "batch_id", "left_semi")
            accepted = accepted.join(existing, ["batch_id", "line_no"], "left_anti")
        accepted.write.mode("append").parquet(f"{self.root}/encoded")
        rejected = rejected_lines(classified)
        earlier = self._read("quarantine")
        if earlier is not None:  # a bad line delivered again is already there
            rejected = rejected.join(earlier.where(F.col("run") < run).select("batch_id", "line_no"), ["batch_id", "line_no"], "left_anti")
        rejected.write.mode("overwrite").parquet(f"{self.root}/quarantine/run={run}")
        if high is not None:
            self.spark.createDataFrame([(run, high)], "run int, high_water string").write.mode(
                "overwrite"
            ).parquet(f"{self.root}/commits/part={run}")
        return run

    def table(self) -> DataFrame:
        """The target: id, batch_id and the 18 codes."""
        target = self._read("encoded")
        if target is None:
            raise ValueError("nothing has been ingested yet")
        return target.select("id", "batch_id", *FIELDS)


def ingest_in_steps(
    spark: SparkSession,
    lines: DataFrame,
    manifest: DataFrame,
    codebook: DataFrame | Codebook,
    root: str,
    steps: int = 4,
) -> DataFrame:
    """Ingest all lines in ``steps`` runs cut at arrival-time quantiles; returns the target."""
    job = IncrementalIngest(spark, root, codebook)
    qs = [i / steps for i in range(1, steps)]
    cuts = []
    if qs:
        quantiles = F.percentile_approx("received_at", qs, 10_000)
        cuts = lines.agg(F.transform(quantiles, lambda t: t.cast("string"))).first()[0] or []
    for cut in cuts:
        job.run(lines, manifest, until=cut)
    job.run(lines, manifest)
    return job.table()
