"""Checks of upload files against what else is known about their site.

``check_uploads_on_arrival`` joins each file with the answers that were current
when it arrived, and ``overlapping_uploads`` finds files of one site that cover
the same collection time. Neither pairs rows with all rows of their site: the
first keeps running counts over time, the second meets files in time bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.functions.timeutil import epoch_micros
from cardiolens.operators.evaluation import cumulative_below
from cardiolens.session import checkpointed, stored

HOUR = 3_600_000_000


def current_answer_changes(answers: DataFrame, yes: Column) -> DataFrame:
    """(site_id, at, known, known_yes): how each arriving answer set changes what is known per site.

    A version takes effect when it first arrives, unless a greater one is there
    already; from then on the answers before it no longer count.
    """
    versions = answers.groupBy("response_id", "version").agg(
        F.min(epoch_micros(F.col("received_at"))).alias("at"),
        F.first("site_id").alias("site_id"),
        F.first(F.col("heartDisease").isNotNull().cast("int")).alias("known"),
        F.first(F.coalesce(yes, F.lit(False)).cast("int")).alias("known_yes"),
    )
    arrivals = Window.partitionBy("response_id").orderBy("at", F.desc("version"))
    before = F.max("version").over(arrivals.rowsBetween(Window.unboundedPreceding, -1))
    current = versions.withColumn("_before", before).where("_before is null or version > _before")
    current = current.withColumn("_until", F.lead("at").over(arrivals)).where("known = 1")
    ended = current.where("_until is not null").select("site_id", F.col("_until").alias("at"), -F.col("known"), -F.col("known_yes"))
    return current.select("site_id", "at", "known", "known_yes").union(ended)


def check_uploads_on_arrival(encoded: DataFrame, manifest: DataFrame, answers: DataFrame, yes: Column) -> DataFrame:
    """Per listed file: its heart-disease share against that of the site's current form answers at upload time.

    encoded: accepted rows (batch_id, heartDisease). yes: whether an answer set's
    heartDisease means 1. Result: batch_id, site_id, rows, yes, known, known_yes
    and gap (null where no answers were known). Changes and uploads form one time
    line per site; its running sums are taken in ranges of time, so a site with
    very many answers is spread over tasks.
    """
    files = encoded.groupBy("batch_id").agg(F.count("*").alias("rows"), F.count_if(F.col("heartDisease") == 1.0).alias("yes"))
    files = checkpointed(files.join(manifest.select("batch_id", "site_id", epoch_micros(F.col("uploaded_at")).alias("at")), "batch_id"))
    uploads = files.select("site_id", "at", F.lit(0).alias("known"), F.lit(0).alias("known_yes"))
    line = current_answer_changes(answers, yes).union(uploads).groupBy("site_id", "at").agg(F.sum("known").alias("known"), F.sum("known_yes").alias("known_yes"))
    line = checkpointed(line.withColumn("at", F.col("at").cast("double")))  # whole microseconds are exact in a double
    sums = cumulative_below(line, "at", ["known", "known_yes"], by=["site_id"])
    total = lambda c: (F.col(c) + F.col(f"{c}_below")).alias(c)
    then = sums.select("site_id", F.col("at").cast("long").alias("at"), total("known"), total("known_yes"))
    share = F.col("yes") / F.col("rows") - F.col("known_yes") / F.col("known")
    return files.join(then, ["site_id", "at"]).select(
        "batch_id", "site_id", "rows", "yes", "known", "known_yes", F.when(F.col("known") > 0, share).alias("gap")
    )


def overlapping_uploads(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Pairs of a site's files whose collection times overlap, with the time and the lines they share.

    rows: accepted lines (batch_id, collected_at, received_at, digest), where equal
    texts have equal digests. Result: site_id, batch_id, other_batch_id (greater),
    overlap_hours and shared_lines. A file is entered in every time bin that it
    covers and looked for in the one where it begins, so each pair is found once,
    by the file that begins first. Bins are as wide as the mean file, which keeps
    the entries in proportion to the files.
    """
    times = F.col("collected_at") <= F.col("received_at")
    spans = rows.where(times).groupBy("batch_id").agg(F.min("collected_at").alias("first"), F.max("collected_at").alias("last"))
    spans = spans.join(manifest.select("batch_id", "site_id"), "batch_id")
    spans = stored(spans.select("site_id", "batch_id", epoch_micros(F.col("first")).alias("first"), epoch_micros(F.col("last")).alias("last")), "file-spans")
    width = max(HOUR, int(spans.agg(F.avg(F.col("last") - F.col("first"))).first()[0] or 0))
    bin_of = lambda c: F.floor(F.col(c) / F.lit(width))
    a = spans.withColumn("bin", F.explode(F.sequence(bin_of("first"), bin_of("last"))))
    b = spans.select("site_id", bin_of("first").alias("bin"), *[F.col(c).alias(f"b_{c}") for c in ("batch_id", "first", "last")])
    later = F.struct("b_first", "b_batch_id") > F.struct("first", "batch_id")
    pairs = a.join(b, ["site_id", "bin"]).where(later & (F.col("b_first") <= F.col("last")))
    pairs = stored(
        pairs.select(
            "site_id",
            F.least("batch_id", "b_batch_id").alias("batch_id"),
            F.greatest("batch_id", "b_batch_id").alias("other_batch_id"),
            ((F.least("last", "b_last") - F.col("b_first")) / F.lit(float(HOUR))).alias("overlap_hours"),
        ),
        "overlapping-files",
    )
    texts = rows.join(manifest.select("batch_id", "site_id"), "batch_id").select("site_id", "batch_id", "digest").distinct()
    # Only texts that several files of a site hold can be shared; few are.
    several = texts.groupBy("site_id", "digest").agg(F.count("*").alias("files")).where("files > 1")
    texts = stored(texts.join(several, ["site_id", "digest"], "left_semi").select("batch_id", "digest"), "repeated-texts")
    others = texts.withColumnRenamed("batch_id", "other_batch_id")
    shared = pairs.select("batch_id", "other_batch_id").join(texts, "batch_id").join(others, ["other_batch_id", "digest"])
    shared = shared.groupBy("batch_id", "other_batch_id").agg(F.count("*").alias("shared_lines"))
    return pairs.join(shared, ["batch_id", "other_batch_id"], "left").select(
        "site_id", "batch_id", "other_batch_id", "overlap_hours", F.coalesce("shared_lines", F.lit(0)).alias("shared_lines")
    )
