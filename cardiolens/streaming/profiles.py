"""Streaming profiles of the survey line stream.

* ``rejects_by_hour`` - rejected lines per site, arrival hour and reason;
* ``daily_class_balance`` - heart-disease counts per collection day, with late
  rows counted separately instead of silently dropped;
* ``sliding_site_counts`` - accepted lines per site in one-hour windows
  sliding every 15 minutes by collection time, late rows excluded;
* ``collection_sessions`` - spells of work per site, ended by a pause of 30
  minutes, late rows excluded.

A row is *late* when its collection time is more than ``delay`` before the
greatest collection time among rows received strictly earlier. That is an
event-time watermark advanced per arrival rather than per micro-batch, so it
is computed exactly inside each micro-batch: the running maximum carried over
from earlier batches (one small row per batch under ``marks``) is combined
with a running maximum over the batch's distinct arrival times. Rows must
arrive in ``received_at`` order across micro-batches (a landing folder read
oldest file first does this).

Each micro-batch writes partial counts to a folder named by its batch id
(replaced if the batch is replayed), and the result is the sum of the
partials, so a stop and restart neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiolens.functions.timeutil import epoch_micros, utc_date, utc_hour
from cardiolens.operators.ingest import rejected_lines
from cardiolens.session import read_if_there
from cardiolens.streaming.lines import read_sink

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("lines", T.LongType()),
    ]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("yes", T.LongType()),
        T.StructField("late", T.LongType()),
        T.StructField("late_yes", T.LongType()),
    ]
)
SLIDING_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("yes", T.LongType()),
    ]
)
SESSION_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("last_at", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("yes", T.LongType()),
    ]
)
_MARK_SCHEMA = T.StructType(
    [
        T.StructField("last_received", T.TimestampNTZType()),
        T.StructField("max_before_last", T.TimestampNTZType()),
        T.StructField("max_collected", T.TimestampNTZType()),
        T.StructField("micro_batch", T.LongType()),
    ]
)
#: Profiles by collection time.
_TIMED = {"daily", "sliding", "sessions"}


def used_columns(outputs) -> list[str]:
    """What the chosen profiles need of a classified line, so that the stream doesn't work out the rest."""
    columns = ["site_id", "received_at", "status"]
    if "rejects" in outputs:
        columns += ["line_id", "batch_id", "line_no", "field_count", "error_reason", "error_column", "error_value"]
    if _TIMED & set(outputs):
        columns += ["collected_at", "heartDisease"]
    return columns


# ------------------------------------------------------------------ rejects per hour


def rejects_partial(classified_batch: DataFrame) -> DataFrame:
    """Per site, arrival hour and reason: rejected lines in one micro-batch."""
    rej = rejected_lines(classified_batch, ("site_id", "received_at"))
    return rej.groupBy("site_id", utc_hour(F.col("received_at")).alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("lines")
    )


def rejects_by_hour(spark: SparkSession, root: str) -> DataFrame:
    parts = read_sink(spark, root, "rejects", REJECTS_SCHEMA)
    return parts.groupBy("site_id", "hour", "reason").agg(F.sum("lines").cast("bigint").alias("lines"))


# ------------------------------------------------------------------ lateness


def _ntz(value) -> F.Column:
    """A TIMESTAMP_NTZ literal from a naive datetime, via its text (no time-zone conversion)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _previous_mark(spark: SparkSession, root: str, batch_id: int):
    marks = read_if_there(spark, f"{root}/marks", _MARK_SCHEMA)
    return None if marks is None else marks.where(F.col("micro_batch") < batch_id).orderBy(F.desc("micro_batch")).limit(1).first()


def flag_late(spark: SparkSession, rows: DataFrame, root: str, batch_id: int, delay_days: int = 7) -> DataFrame:
    """Adds ``late`` to a micro-batch of (collected_at, received_at, ...) rows and records the new mark."""
    prev = _previous_mark(spark, root, batch_id)
    per_arrival = rows.groupBy("received_at").agg(F.max("collected_at").alias("_m"))
    earlier = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    # One row per distinct arrival time in the micro-batch: a bounded, single-partition window.
    per_arrival = per_arrival.withColumn("_within", F.max("_m").over(earlier))
    if prev is not None and prev["last_received"] is not None:
        R = _ntz(prev["last_received"])
        after = _ntz(prev["max_collected"]) if prev["max_collected"] is not None else F.lit(None)
        at = _ntz(prev["max_before_last"]) if prev["max_before_last"] is not None else F.lit(None)
        carried = F.when(F.col("received_at") > R, after).otherwise(at).cast("timestamp_ntz")
        per_arrival = per_arrival.withColumn("_earlier", F.greatest(F.col("_within"), carried))
    else:
        per_arrival = per_arrival.withColumn("_earlier", F.col("_within"))
    flagged = rows.join(per_arrival.select("received_at", "_earlier"), "received_at").withColumn(
        "late",
        F.coalesce(F.col("collected_at") < F.col("_earlier") - F.expr(f"INTERVAL {delay_days} DAYS"), F.lit(False)),
    ).drop("_earlier")
    _write_mark(spark, rows, prev, root, batch_id)
    return flagged


def _write_mark(spark: SparkSession, rows: DataFrame, prev, root: str, batch_id: int) -> None:
    stats = rows.agg(F.max("received_at").alias("r"), F.max("collected_at").alias("c")).first()
    p_r = prev["last_received"] if prev is not None else None
    p_lt = prev["max_before_last"] if prev is not None else None
    p_all = prev["max_collected"] if prev is not None else None
    r_new = max([x for x in (p_r, stats["r"]) if x is not None], default=None)
    c_all = max([x for x in (p_all, stats["c"]) if x is not None], default=None)
    if r_new is None:
        lt = None
    else:
        below = rows.where(F.col("received_at") < _ntz(r_new)).agg(
            F.max("collected_at")
        ).first()[0]
        base = p_lt if (p_r is not None and p_r == r_new) else p_all
        lt = max([x for x in (base, below) if x is not None], default=None)
    spark.createDataFrame(
        [(r_new, lt, c_all)], T.StructType(_MARK_SCHEMA.fields[:3])
    ).write.mode("overwrite").parquet(f"{root}/marks/micro_batch={batch_id}")


def daily_partial(flagged: DataFrame) -> DataFrame:
    yes = F.col("heartDisease") == 1.0
    return flagged.groupBy(utc_date(F.col("collected_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(yes).alias("yes"),
        F.count_if(F.col("late")).alias("late"),
        F.count_if(F.col("late") & yes).alias("late_yes"),
    )


def sliding_partial(flagged: DataFrame, width: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    return (
        flagged.where(~F.col("late"))
        .groupBy("site_id", F.window("collected_at", width, slide).getField("start").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("heartDisease") == 1.0).alias("yes"))
    )


def sessions_partial(flagged: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Sessions within each clock hour of a site, so that a busy site's rows are spread over tasks; the result joins them."""
    window = F.session_window("collected_at", f"{pause_minutes} minutes")
    kept = flagged.where(~F.col("late")).groupBy("site_id", F.floor(epoch_micros(F.col("collected_at")) / F.lit(3_600_000_000)).alias("_hour"), window)
    return kept.agg(
        F.min("collected_at").alias("session_start"),
        F.max("collected_at").alias("last_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("heartDisease") == 1.0).alias("yes"),
    ).drop("_hour", "session_window")


def profile_sink(spark: SparkSession, root: str, outputs=("rejects", "daily", "sliding"), delay_days: int = 7):
    """foreachBatch function for classified line batches writing the chosen partial outputs."""

    timed = bool(_TIMED & set(outputs))
    read_twice = timed and "rejects" in outputs

    def write(batch: DataFrame, batch_id: int) -> None:
        if read_twice:
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if "rejects" in outputs:
                rejects_partial(batch).write.mode("overwrite").parquet(f"{root}/rejects/micro_batch={batch_id}")
            if timed:
                rows = (
                    batch.where((F.col("status") == "accepted") & F.col("collected_at").isNotNull())
                    .select("site_id", "collected_at", "received_at", "heartDisease")
                    .persist(StorageLevel.MEMORY_AND_DISK)
                )
                try:
                    flagged = flag_late(spark, rows, root, batch_id, delay_days)
                    if "daily" in outputs:
                        daily_partial(flagged).write.mode("overwrite").parquet(f"{root}/daily/micro_batch={batch_id}")
                    if "sliding" in outputs:
                        sliding_partial(flagged).write.mode("overwrite").parquet(
                            f"{root}/sliding/micro_batch={batch_id}"
                        )
                    if "sessions" in outputs:
                        sessions_partial(flagged).write.mode("overwrite").parquet(f"{root}/sessions/micro_batch={batch_id}")
                finally:
                    rows.unpersist()
        finally:
            if read_twice:
                batch.unpersist()

    return write


def daily_class_balance(spark: SparkSession, root: str) -> DataFrame:
    parts = read_sink(spark, root, "daily", DAILY_SCHEMA)
    return parts.groupBy("day").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("rows", "yes", "late", "late_yes")])


def sliding_site_counts(spark: SparkSession, root: str) -> DataFrame:
    parts = read_sink(spark, root, "sliding", SLIDING_SCHEMA)
    return parts.groupBy("site_id", "window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("yes").cast("bigint").alias("yes")
    )


def collection_sessions(spark: SparkSession, root: str, pause_minutes: int = 30) -> DataFrame:
    """All partial sessions joined: those less than a pause apart are one, whichever micro-batch they came in."""
    parts = read_sink(spark, root, "sessions", SESSION_SCHEMA)
    length = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("last_at")) / F.lit(1_000_000)
    reach = F.make_interval(mins=F.lit(pause_minutes), secs=length.cast("decimal(18,6)"))
    merged = parts.groupBy("site_id", F.session_window("session_start", reach)).agg(
        F.min("session_start").alias("session_start"),
        F.max("last_at").alias("last_at"),
        F.sum("rows").alias("rows"),
        F.sum("yes").alias("yes"),
    )
    return merged.select("site_id", "session_start", "last_at", "rows", "yes")
