"""Landed survey text lines: re-delivery, header and field splitting rules.

Sites upload headerless comma-separated files of 18 answers per line. The
landing table holds one row per text line as it arrived (``line_id``,
``batch_id``, ``site_id``, ``line_no``, ``collected_at``, ``received_at``,
``line``); the upload manifest says per file whether line 1 is a header and
whether values containing commas are double-quoted.

Rules:

* a re-delivered copy (same batch_id and line_no, larger line_id) is ignored;
* line 1 of a file the manifest marks ``header`` is skipped; files missing from
  the manifest count as unquoted and headerless;
* trailing commas are removed, then the line splits at every comma; in quoted
  files a comma inside double quotes does not split and a fully quoted field
  loses its quotes; nothing is trimmed or re-cased.

Scale: the lines are joined once, with one small row per file that holds its
manifest flags and where its re-delivered copies lie. Adaptive execution
broadcasts these rows while they are few; beyond that one shuffle on batch_id
serves both rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.schema import FIELDS
from cardiolens.session import stored

# Trailing commas at the very end of the text (\z, so a final "\r" keeps them).
_TRAILING_COMMAS = r",+\z"
# A comma and the field after it: text outside quotes, and quoted text with its commas; an unclosed quote runs to the end.
_COMMA_AND_FIELD = r'(?s)\G,((?:[^",]++|"[^"]*+(?:"|\z))*+)'
# A field wholly wrapped in double quotes.
_QUOTED_FIELD = r'(?s)\A"(.*)"\z'

STATUSES = ("redelivered", "header", "dropped", "error", "accepted")


def split_fields(line: Column, quoted: Column) -> Column:
    """The line's fields as array<string>, by the comma and quoting rules.

    Quotes are read left to right as in CSV: a comma between an odd quote and
    the next one does not split. An unclosed quote keeps the rest of the line
    in one field.
    """
    text = F.regexp_replace(line, _TRAILING_COMMAS, "")
    plain = F.split(text, ",", -1)
    quoted_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_COMMA_AND_FIELD), F.lit(1)),
        lambda f: F.regexp_replace(f, _QUOTED_FIELD, "$1"),
    )
    # A line without a double quote splits the same either way; the quote-aware path is slower.
    use_quotes = F.coalesce(quoted, F.lit(False)) & text.contains('"')
    return F.when(use_quotes, quoted_fields).otherwise(plain)


def redelivered_ranges(lines: DataFrame) -> DataFrame:
    """(batch_id, copies) of the files with lines that landed more than once.

    copies: ranges (first, last) of line_id in which the file has nothing but
    later copies. A file delivered again in one go has one such range. Files are
    found by their row count against a bitmap of their line numbers, a small row
    per file, so few lines are looked at one by one.
    """
    numbers = lines.groupBy("batch_id", F.bitmap_bucket_number("line_no")).agg(
        F.count("*").alias("n"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("line_no"))).alias("distinct")
    )
    again = stored(numbers.where(F.col("n") > F.col("distinct")).select("batch_id").distinct(), "delivered-again")
    landings = Window.partitionBy("batch_id", "line_no").orderBy("line_id")
    in_file = Window.partitionBy("batch_id").orderBy("line_id")
    rows = lines.select("batch_id", "line_no", "line_id").join(again, "batch_id", "left_semi")
    rows = rows.withColumn("copy", F.row_number().over(landings) > 1)
    # Copies with the same number of first landings before them follow one another.
    rows = rows.withColumn("run", F.count_if(~F.col("copy")).over(in_file)).where("copy")
    ranges = rows.groupBy("batch_id", "run").agg(F.struct(F.min("line_id").alias("first"), F.max("line_id").alias("last")).alias("range"))
    return stored(ranges.groupBy("batch_id").agg(F.collect_list("range").alias("copies")), "copies")


def is_copy(copies: Column, line_id: Column) -> Column:
    """Whether a line lies in one of its file's ranges of copies."""
    return F.coalesce(F.exists(copies, lambda r: line_id.between(r["first"], r["last"])), F.lit(False))


def with_landing_status(lines: DataFrame, manifest: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Every landed line with ``landing`` (1 = first landing, 2 = a later copy), ``skip_header`` and ``fields``.

    ``fields`` (array<string>) and ``field_count`` are null for re-delivered
    copies and skipped headers; every other line has them. With
    ``deduplicated=True`` the input already holds first landings only (as a
    stream after its de-duplication state).
    """
    files = manifest.select("batch_id", F.col("header").alias("_header"), F.col("quoted").alias("_quoted"))
    if deduplicated:
        landed = lines.join(files, "batch_id", "left").withColumn("landing", F.lit(1))
    else:
        # All that is known about a file is put together first, so the lines are read and joined once.
        files = files.join(redelivered_ranges(lines), "batch_id", "full_outer")
        copy = is_copy(F.col("copies"), F.col("line_id"))
        landed = lines.join(files, "batch_id", "left").withColumn("landing", F.when(copy, 2).otherwise(1)).drop("copies")
    skip_header = (F.col("landing") == 1) & F.coalesce(F.col("_header"), F.lit(False)) & (F.col("line_no") == 1)
    parsed = F.when((F.col("landing") == 1) & ~skip_header, split_fields(F.col("line"), F.col("_quoted")))
    # A generator's output is worked out once per line; a plain column would be split again for each of its uses.
    split_once = F.inline(F.array(F.struct(skip_header.alias("skip_header"), parsed.alias("fields"))))
    landed = landed.select(*[c for c in landed.columns if c not in ("_header", "_quoted")], split_once)
    return landed.withColumn("field_count", F.when(F.col("fields").isNotNull(), F.size("fields").cast("int")))


def field_columns(fields: Column | None = None) -> dict[str, Column]:
    """Field i of the split line under its survey name (null when missing)."""
    fields = F.col("fields") if fields is None else fields
    return {name: F.get(fields, i) for i, name in enumerate(FIELDS)}


def read_survey_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Parse landed lines into 18 positional string fields.

    One row per kept line (first landing, not a skipped header, exactly 18
    fields): id (= line_id), batch_id and the 18 fields unchanged.
    """
    staged = with_landing_status(lines, manifest).where(F.col("field_count") == len(FIELDS))
    cols = field_columns()
    return staged.select(
        F.col("line_id").alias("id"), "batch_id", *[cols[n].alias(n) for n in FIELDS]
    )


def drop_redelivered_lines(lines: DataFrame) -> DataFrame:
    """Keep the first landing (smallest line_id) of every (batch_id, line_no)."""
    return lines.join(redelivered_ranges(lines), "batch_id", "left").where(~is_copy(F.col("copies"), F.col("line_id"))).select(*lines.columns)
