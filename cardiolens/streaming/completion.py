"""When upload files were complete: landing lines matched with announced uploads, both as streams.

Either side of a file may arrive first. One state per file holds its
announcement and, for each line number, when it first landed. A line and an
announcement belong together when they are at most 30 days apart, so a state is
let go 30 days after its announcement (or after its last line, if it has none).

Each micro-batch leaves a row for every file it touched. A file's result is its
latest row; rows written before an announcement came, or by stray lines long
after it, give way to rows that have one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardiolens.functions.timeutil import epoch_micros, utc_instant
from cardiolens.session import read_if_there
from cardiolens.streaming.lines import batch_sink, read_line_stream, run_to_completion

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = 86_400_000_000
#: A file's lines land at most this long before or after its upload is announced.
WINDOW = 30 * DAY

MANIFEST_SCHEMA = "batch_id long, site_id long, file_name string, uploaded_at timestamp_ntz, header boolean, quoted boolean, declared_rows long"
STATE_SCHEMA = "uploaded_at long, header boolean, declared_rows long, line_no array<long>, landed_at array<long>"
FILE_SCHEMA = "batch_id long, uploaded_at long, landed_lines long, complete_at long, status string"


def completion(uploaded_at: int | None, header: bool, declared: int | None, landed: dict[int, int]) -> tuple[int, int | None, str]:
    """(landed lines, time of completion, status) of one file; landed maps line numbers to their first landing."""
    if uploaded_at is None:
        return len(landed), None, "unlisted"
    times = sorted(t for line, t in landed.items() if abs(t - uploaded_at) <= WINDOW and not (header and line == 1))
    if not times:
        return 0, None, "missing"
    if declared is None:
        return len(times), None, "undeclared"
    if declared > len(times):
        return len(times), None, "incomplete"
    return len(times), times[max(declared, 1) - 1], "complete"


def _update_file(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    uploaded_at, header, declared, numbers, times = state.get if state.exists else (None, False, None, [], [])
    landed = dict(zip(numbers, times))
    for rows in batches:
        for row in rows[rows["line_no"].isna()].itertuples():
            uploaded_at, header = int(row.micros), bool(row.header)
            declared = None if pd.isna(row.declared_rows) else int(row.declared_rows)
        lines = rows[rows["line_no"].notna()]
        if uploaded_at is not None:
            lines = lines[(lines["micros"] - uploaded_at).abs() <= WINDOW]
        for line, t in lines.groupby("line_no")["micros"].min().items():
            landed[int(line)] = min(int(t), landed.get(int(line), int(t)))
    if uploaded_at is not None:
        landed = {line: t for line, t in landed.items() if abs(t - uploaded_at) <= WINDOW}
    state.update((uploaded_at, header, declared, list(landed), list(landed.values())))
    last = uploaded_at if uploaded_at is not None else max(landed.values(), default=0)
    state.setTimeoutTimestamp(max((last + WINDOW) // 1000, state.getCurrentWatermarkMs()) + 1)
    count, complete_at, status = completion(uploaded_at, header, declared, landed)
    row = pd.DataFrame({"batch_id": [key[0]], "uploaded_at": [uploaded_at], "landed_lines": [count], "complete_at": [complete_at], "status": [status]})
    yield row.astype({"uploaded_at": "Int64", "complete_at": "Int64"})


def stream_upload_completion(spark: SparkSession, lines: str, uploads: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Read what is new in both landing folders, then give each file's state so far.

    Result: batch_id, uploaded_at, landed_lines, complete_at and status: unlisted,
    missing, undeclared, complete or incomplete. Running it again with the same
    ``root`` goes on where it stopped.
    """
    none = lambda kind: F.lit(None).cast(kind)
    event = lambda at: [utc_instant(F.col(at)).alias("at"), epoch_micros(F.col(at)).alias("micros")]
    landing = read_line_stream(spark, lines, files_per_trigger).select("batch_id", *event("received_at"), "line_no", none("boolean").alias("header"), none("long").alias("declared_rows"))
    announced = read_line_stream(spark, uploads, files_per_trigger, MANIFEST_SCHEMA).select("batch_id", *event("uploaded_at"), none("long").alias("line_no"), "header", "declared_rows")
    # The slower stream sets the pace, so neither side's rows are ever too late for the other.
    both = landing.withWatermark("at", "1 day").unionByName(announced.withWatermark("at", "1 day"))
    files = both.groupBy("batch_id").applyInPandasWithState(_update_file, FILE_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout)
    run_to_completion(files, batch_sink(root, {"files": lambda batch: batch}), f"{root}/_checkpoint", "update")
    return upload_completion(spark, root)


def upload_completion(spark: SparkSession, root: str) -> DataFrame:
    """The latest row of each file."""
    schema = T.StructType.fromDDL(FILE_SCHEMA + ", micro_batch long")
    rows = read_if_there(spark, f"{root}/files", schema)
    rows = spark.createDataFrame([], schema) if rows is None else rows
    # Stray lines of an unlisted file repeat earlier ones, so its fullest row counts.
    order = F.struct(F.col("uploaded_at").isNotNull(), F.when(F.col("uploaded_at").isNull(), F.col("landed_lines")), "micro_batch")
    latest = rows.groupBy("batch_id").agg(F.max_by(F.struct("uploaded_at", "landed_lines", "complete_at", "status"), order).alias("row"))
    time = lambda c: F.timestamp_micros(f"row.{c}").alias(c)
    return latest.select("batch_id", time("uploaded_at"), "row.landed_lines", time("complete_at"), "row.status")
