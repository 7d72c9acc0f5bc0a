"""Repair of answers that miss the codebook only through case, outer white space or Unicode forms.

Such answers would be encoded by their column's fallback code or make their line
an error. The job finds the listed answer that they stand for and encodes the
lines again with it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.functions.numbers import is_bad_number
from cardiolens.operators.encoding import code_of, with_codes_and_errors
from cardiolens.schema import FIELDS
from cardiolens.session import stored
from cardiolens.sources.codebook import Codebook


def folded(text: str) -> str:
    """text in its compatibility form, without zero-width spaces and outer white space, in lower case."""
    return unicodedata.normalize("NFKC", text).replace("\u200b", "").strip().lower()


def repaired_answers(lines: DataFrame, codebook: Codebook) -> DataFrame:
    """A row per answer that can be repaired: id, column, value, old_code, new_code and text, the answer meant.

    lines: id and the 18 answers. old_code is null where the answer was an error.
    Where several listed answers fold to one text, the first in alphabetical order is meant.
    Only answers that aren't recognised leave the JVM.
    """
    unread = []
    for k in codebook.columns:
        c = F.col(k.name)
        missed = is_bad_number(c) if k.is_number else c.isNotNull() & ~c.isin(*k.mapping)
        unread.append(F.when(missed, F.struct(F.lit(k.name).alias("column"), c.alias("value"), code_of(k, c).alias("old_code"))))
    numbers = {k.name for k in codebook.columns if k.is_number}
    listed = {(k.name, folded(raw)): raw for k in codebook.columns for raw in sorted(k.mapping, reverse=True)}

    @F.pandas_udf("string")
    def meant(column: pd.Series, value: pd.Series) -> pd.Series:
        plain = value.map(folded)
        return pd.Series([p if c in numbers else listed.get((c, p)) for c, p in zip(column, plain, strict=True)], dtype=object)

    found = lines.select("id", F.inline(F.array_compact(F.array(*unread)))).withColumn("text", meant("column", "value"))
    new_code = F.coalesce(*[F.when(F.col("column") == k.name, code_of(k, F.col("text"))) for k in codebook.columns])
    good = F.col("text").isNotNull() & (~F.col("column").isin(*numbers) | F.col("new_code").isNotNull())
    return found.withColumn("new_code", new_code).where(good).select("id", "column", "value", "old_code", "new_code", "text")


def repair_lines(lines: DataFrame, codebook: Codebook, out_dir: str) -> DataFrame:
    """Encode lines with their repairs into ``out_dir/encoded``, the rest into ``out_dir/rejected``; returns the repairs.

    lines: id, batch_id and the 18 answers. rejected has each line's first error after the repairs.
    """
    repairs = stored(repaired_answers(lines, codebook), "repairs")
    texts = repairs.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("column", "text"))).alias("repaired"))
    answers = {f: F.coalesce(F.try_element_at("repaired", F.lit(f)), F.col(f)) for f in FIELDS}
    encoded = stored(with_codes_and_errors(lines.join(texts, "id", "left"), codebook, answers, keep=["id", "batch_id"]), "repaired-lines")
    encoded.where("error_reason is null").select("id", "batch_id", *FIELDS).write.parquet(f"{out_dir}/encoded")
    errors = [F.col(f"error_{c}").alias(c) for c in ("reason", "column", "value")]
    encoded.where("error_reason is not null").select("id", "batch_id", *errors).write.parquet(f"{out_dir}/rejected")
    return repairs.drop("text")
