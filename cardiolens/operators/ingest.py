"""Survey line ingest: validate, encode and classify every landed line.

``classify_lines`` gives each landed line exactly one status:

* ``redelivered`` - a later copy of a file line already landed;
* ``header`` - line 1 of a file the manifest marks as having a header;
* ``dropped`` - the split does not give exactly 18 fields;
* ``error`` - a bad number or an answer whose fallback code is null;
* ``accepted`` - encoded into the 18-column numeric record.

Everything downstream (the encoded table, the quarantine, per-site quality
counts, the streaming jobs) is a projection or aggregation of this one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.operators.encoding import with_codes_and_errors
from cardiolens.schema import FIELDS
from cardiolens.sources.codebook import Codebook
from cardiolens.sources.survey_lines import field_columns, with_landing_status
from cardiolens.functions.timeutil import utc_month

LINE_COLUMNS = ("line_id", "batch_id", "site_id", "line_no", "collected_at", "received_at")


def classify_lines(
    lines: DataFrame, manifest: DataFrame, codebook: Codebook, deduplicated: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every landed line with status, field_count, the 18 codes and its first error; ``keep`` names more columns to pass on."""
    staged = with_landing_status(lines, manifest, deduplicated)
    fields = field_columns()
    encoded = with_codes_and_errors(
        staged,
        codebook,
        fields={c.name: fields[c.name] for c in codebook.columns},
        keep=[*LINE_COLUMNS, *keep, "landing", "skip_header", "field_count"],
    )
    n = len(codebook.columns)
    status = (
        F.when(F.col("landing") > 1, F.lit("redelivered"))
        .when(F.col("skip_header"), F.lit("header"))
        .when(F.col("field_count") != n, F.lit("dropped"))
        .when(F.col("error_reason").isNotNull(), F.lit("error"))
        .otherwise(F.lit("accepted"))
    )
    ok18 = F.col("field_count") == n
    return encoded.select(
        *LINE_COLUMNS,
        *keep,
        status.alias("status"),
        "field_count",
        *[F.when(ok18, F.col(c.name)).alias(c.name) for c in codebook.columns],
        *[F.when(ok18, F.col(c)).alias(c) for c in ("error_reason", "error_column", "error_value")],
    )


def accepted_rows(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The encoded table: id (= line_id), batch_id and the 18 codes of accepted lines."""
    return classified.where(F.col("status") == "accepted").select(
        F.col("line_id").alias("id"), "batch_id", *extra, *FIELDS
    )


def rejected_lines(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Quarantine: lines dropped for their field count or failing encoding, with the reason."""
    reason = F.when(F.col("status") == "dropped", F.lit("field_count")).otherwise(F.col("error_reason"))
    return classified.where(F.col("status").isin("dropped", "error")).select(
        F.col("line_id").alias("id"),
        "batch_id",
        "line_no",
        "field_count",
        reason.alias("reason"),
        F.when(F.col("status") == "error", F.col("error_column")).alias("column"),
        F.when(F.col("status") == "error", F.col("error_value")).alias("value"),
        *extra,
    )


def site_ingest_quality(classified: DataFrame) -> DataFrame:
    """Per site and UTC month of arrival: landed, re-delivered, headers, dropped, errors, accepted."""
    counts = [
        F.count_if(F.col("status") == s).alias(alias)
        for s, alias in (
            ("redelivered", "redelivered"),
            ("header", "headers"),
            ("dropped", "dropped"),
            ("error", "errors"),
            ("accepted", "accepted"),
        )
    ]
    return (
        classified.groupBy("site_id", utc_month(F.col("received_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("landed"), *counts)
    )


def class_balance_by_site(encoded_with_site: DataFrame) -> DataFrame:
    """Heart-disease counts per site over accepted lines; rows = yes + no."""
    return (
        encoded_with_site.groupBy("site_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("heartDisease") == 1.0).alias("yes"))
        .select(
            "site_id",
            "rows",
            "yes",
            (F.col("rows") - F.col("yes")).alias("no"),
            (F.col("yes") / F.col("rows")).alias("yes_share"),
        )
    )


def site_label_drift(encoded_with_site: DataFrame) -> DataFrame:
    """Per site and UTC month of arrival: the heart-disease rate against the rate of all sites that month.

    Input: accepted rows with site_id, received_at and heartDisease. Output:
    site_id, month, rows, yes, rate, all_rate, rate_diff (rate - all_rate) and
    z, the difference in standard errors of a share of ``rows`` drawn at the
    all-site rate (null when that rate is 0 or 1). The rows are aggregated per
    site and month first; only that small table is joined to the monthly
    totals, so no raw row is shuffled twice.
    """
    per_site = encoded_with_site.groupBy("site_id", utc_month(F.col("received_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("heartDisease") == 1.0).alias("yes")
    )
    per_month = per_site.groupBy("month").agg(
        (F.sum("yes") / F.sum("rows")).alias("all_rate")
    )
    rate = F.col("yes") / F.col("rows")
    spread = F.sqrt(F.col("all_rate") * (1 - F.col("all_rate")) / F.col("rows"))
    return per_site.join(per_month, "month").select(
        "site_id",
        "month",
        "rows",
        "yes",
        rate.alias("rate"),
        "all_rate",
        (rate - F.col("all_rate")).alias("rate_diff"),
        F.when(spread > 0, (rate - F.col("all_rate")) / spread).alias("z"),
    )
