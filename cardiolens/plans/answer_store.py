"""An encoded answer table keyed by respondent, kept current by merging batches.

Layout under ``root``:

* ``log/batch=<id>`` - per merged batch, the newest version of every
  respondent in it: response_id, version, valid and the 18 codes (null codes
  when the version failed encoding);
* ``quarantine/batch=<id>`` - the failing versions of that batch with the
  first failing column and value.

The current table is read by taking, per response_id, the row with the
greatest version over the whole log (merge-on-read) and keeping it only if it
is valid. Hence an older version arriving late never replaces a newer one, a
respondent whose newest version fails disappears even if an older version
encoded, and merging the same batch again (same id) rewrites the same folder
and changes nothing. A merge writes only its own batch, so its cost grows
with the batch, not with the table; ``compact`` folds the log into one
snapshot when reads get slow.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.operators.answers import encode_answers, encoding_errors
from cardiolens.schema import FIELDS
from cardiolens.session import read_if_there
from cardiolens.sources.codebook import Codebook
from cardiolens.sources.tables import distinct_answers, latest_by_key


class AnswerStore:
    def __init__(self, spark: SparkSession, root: str, codebook: Codebook):
        self.spark = spark
        self.root = root.rstrip("/")
        self.codebook = codebook

    def merge(self, batch: DataFrame, batch_id: str | None = None) -> str:
        """Merge one batch of delivered answer sets; returns the batch id used."""
        batch_id = batch_id or uuid.uuid4().hex
        encoded = encode_answers(distinct_answers(batch), self.codebook).withColumn(
            "valid", F.col("error_reason").isNull()
        )
        newest = latest_by_key(
            encoded.select("response_id", "version", "valid", *FIELDS), "response_id", "version"
        )
        newest.write.mode("overwrite").parquet(f"{self.root}/log/batch={batch_id}")
        encoding_errors(encoded).write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
        return batch_id

    def _log(self) -> DataFrame:
        """Batches not yet folded into a snapshot, and the last snapshot."""
        log = self.spark.read.option("basePath", f"{self.root}/log").parquet(f"{self.root}/log")
        folded = read_if_there(self.spark, f"{self.root}/folded")
        if folded is not None:
            done = [r[0] for r in folded.select("name").distinct().collect()]
            log = log.where(~F.col("batch").cast("string").isin(done))
        return log

    def current(self) -> DataFrame:
        """One row per respondent whose newest version encodes: response_id, version and the 18 codes."""
        newest = latest_by_key(self._log().drop("batch"), "response_id", "version")
        return newest.where(F.col("valid")).select("response_id", "version", *FIELDS)

    def compact(self) -> str:
        """Fold the log into one snapshot; returns its id. Reads skip the folded batches, whose folders are left for the caller."""
        log = self._log()
        done = log.select(F.col("batch").cast("string").alias("name")).distinct().collect()
        batch_id = f"compacted-{uuid.uuid4().hex}"
        latest_by_key(log.drop("batch"), "response_id", "version").write.mode("overwrite").parquet(f"{self.root}/log/batch={batch_id}")
        self.spark.createDataFrame(done, "name string").write.parquet(f"{self.root}/folded/by={batch_id}")
        return batch_id
