"""The preparation job: land, validate, encode, save, then profile the saved table.

Outputs under ``out_dir`` (every write replaces its folder, so a re-run over
the same input gives the same files):

* ``encoded`` - Parquet: id (= line_id), batch_id and the 18 codes;
* ``encoded_text`` - the comma-and-space interchange text the classifiers read;
* ``rejected`` - quarantine of dropped and failing lines with the reason;
* ``hist_<column>`` - the seven histogram presets;
* ``class_balance`` and ``label_correlations``.

The line classification (the only shuffle) runs once and is persisted for the
two writes that need it; the profiles read the saved Parquet table instead of
re-running the ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.operators import profiling
from cardiolens.operators.ingest import accepted_rows, classify_lines, rejected_lines
from cardiolens.schema import FIELDS, HISTOGRAM_BINS
from cardiolens.session import stored
from cardiolens.sources.codebook import Codebook

HIST_OUTPUTS = {
    "bmi": "hist_bmi",
    "physicalHealth": "hist_physical_health",
    "mentalHealth": "hist_mental_health",
    "sleep": "hist_sleep",
    "age": "hist_age",
    "race": "hist_race",
    "generalHealth": "hist_general_health",
}


def encoded_text(encoded: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, line): the 18 codes in field order, each as Spark's shortest round-trip decimal, joined by ', '.

    A row without one of its codes is an error, as the others would move up.
    """
    first, *rest = [F.col(f).cast("string") for f in FIELDS]
    line = F.concat(first, *[part for code in rest for part in (F.lit(", "), code)])
    missing = F.raise_error(F.lit("a row lacks a code and can't be written as numeric text"))
    return encoded.select(F.col(id_col).alias("id"), F.coalesce(line, missing).alias("line"))


def write_encoded_text(encoded: DataFrame, path: str, id_col: str = "id") -> DataFrame:
    """Write the interchange text (no header, one file per partition); refuses an existing path."""
    text = encoded_text(encoded, id_col)
    text.select("line").write.mode("errorifexists").text(path)
    return text


def save_lines(classified: DataFrame, out: str) -> None:
    """Write the encoded table and the quarantine of classified lines."""
    accepted_rows(classified).write.mode("overwrite").parquet(f"{out}/encoded")
    rejected_lines(classified).write.mode("overwrite").parquet(f"{out}/rejected")


def prepare_and_profile(
    spark: SparkSession,
    lines: DataFrame,
    manifest: DataFrame,
    codebook: DataFrame | Codebook,
    out_dir: str,
) -> DataFrame:
    """Run the whole preparation job and return the saved encoded table."""
    cb = codebook if isinstance(codebook, Codebook) else Codebook.from_table(codebook)
    out = out_dir.rstrip("/")
    save_lines(stored(classify_lines(lines, manifest, cb), "classified-lines"), out)
    encoded = spark.read.parquet(f"{out}/encoded")
    encoded_text(encoded).select("line").write.mode("overwrite").text(f"{out}/encoded_text")
    # One pass over the saved table gives the class counts and the histogram ranges.
    stats = encoded.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col(FIELDS[0]) == 1.0).alias("_yes"),
        *[x for c in HISTOGRAM_BINS for x in (F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"))],
    ).first()
    ranges = {c: (stats[f"_lo_{c}"], stats[f"_hi_{c}"]) for c in HISTOGRAM_BINS}
    profiling.histograms(encoded, HISTOGRAM_BINS, ranges=ranges).write.mode("overwrite").parquet(f"{out}/histograms")
    hists = spark.read.parquet(f"{out}/histograms")
    for column, name in HIST_OUTPUTS.items():
        hists.where(F.col("feature") == column).write.mode("overwrite").parquet(f"{out}/{name}")
    profiling.class_balance_of_counts(spark, stats["_rows"], stats["_yes"]).write.mode("overwrite").parquet(
        f"{out}/class_balance"
    )
    profiling.label_correlations(encoded).write.mode("overwrite").parquet(
        f"{out}/label_correlations"
    )
    return encoded
