"""Stateful jobs survive stops and repeats: incremental ingest, the answer store, streaming ingest."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from cardiolens import queries
from cardiolens.plans.answer_store import AnswerStore
from cardiolens.plans.incremental import IncrementalIngest
from cardiolens.schema import FIELDS
from cardiolens.sources.codebook import Codebook
from cardiolens.sources.tables import table
from cardiolens.streaming.jobs import stream_encode_lines
from frames import differences


def _prepared(spark, small):
    return queries.prepare_and_profile(spark, small).select("id", "batch_id", *FIELDS).toPandas()


def _middle_arrival(lines):
    return lines.agg(F.percentile_approx("received_at", 0.5, 10_000).cast("string")).first()[0]


def test_incremental_ingest_rerun_after_a_lost_commit(spark, small):
    lines, manifest = table(spark, small, "survey_lines"), table(spark, small, "upload_files")
    root = tempfile.mkdtemp(prefix="incremental-")
    job = IncrementalIngest(spark, root, table(spark, small, "codebook"))
    job.run(lines, manifest, until=_middle_arrival(lines))
    second = job.run(lines, manifest)
    # A stop after the append but before the commit: the second run's mark never landed.
    shutil.rmtree(os.path.join(root, "commits", f"part={second}"))
    assert job.committed()[0] == 1
    job.run(lines, manifest)
    job.run(lines, manifest)  # nothing new: changes nothing
    assert differences(job.table().toPandas(), _prepared(spark, small)) == []


def test_lines_that_land_with_an_earlier_time_are_still_ingested(spark, small):
    lines, manifest = table(spark, small, "survey_lines"), table(spark, small, "upload_files")
    job = IncrementalIngest(spark, tempfile.mkdtemp(prefix="incremental-"), table(spark, small, "codebook"))
    late = lines.agg(F.max("received_at")).first()[0]
    # Made up: every fifth line shows up after the others, though its arrival time is no later.
    at_once = lines.withColumn("received_at", F.lit(late).cast("timestamp_ntz"))
    job.run(at_once.where("line_id % 5 > 0"), manifest)
    job.run(at_once, manifest)
    # Every accepted line of a file is there once, be it by its first landing or by a later copy.
    assert job.table().count() == queries.prepare_and_profile(spark, small).count()


def test_answer_store_ignores_repeats_and_late_old_versions(spark, small):
    answers = table(spark, small, "survey_answers")
    store = AnswerStore(spark, tempfile.mkdtemp(prefix="answers-"), Codebook.from_table(table(spark, small, "codebook")))
    store.merge(answers.where(F.col("version") > 1), "later")
    store.merge(answers.where(F.col("version") == 1), "first")  # older versions arriving last
    store.merge(answers.where(F.col("version") == 1), "first")  # the same batch again
    want = queries.merge_answers_into_encoded(spark, small).toPandas()
    assert differences(store.current().toPandas(), want) == []


def test_streaming_ingest_resumes_from_its_checkpoint(spark, small):
    lines, manifest = table(spark, small, "survey_lines"), table(spark, small, "upload_files")
    codebook = table(spark, small, "codebook")
    work = tempfile.mkdtemp(prefix="stream-")
    landing, root = os.path.join(work, "landing"), os.path.join(work, "out")
    middle = F.lit(_middle_arrival(lines)).cast(lines.schema["received_at"].dataType)
    lines.where(F.col("received_at") <= middle).coalesce(1).write.parquet(landing)
    stream_encode_lines(spark, landing, manifest, codebook, root)
    # The rest arrives later; the same job resumes from its checkpoint.
    lines.where(F.col("received_at") > middle).coalesce(1).write.mode("append").parquet(landing)
    got = stream_encode_lines(spark, landing, manifest, codebook, root)
    assert differences(got.toPandas(), _prepared(spark, small)) == []


def test_stream_keeps_old_lines_and_knows_late_copies(spark):
    """Made-up lines: one is received months before the newest, and a copy comes months after its first landing."""
    from datetime import datetime

    from cardiolens.streaming.lines import LINE_SCHEMA, first_landings, read_line_stream

    work = tempfile.mkdtemp(prefix="stream-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    row = lambda i, batch, no, month: (i, batch, 7, no, None, datetime(2026, month, 1), f"line {batch}/{no}")
    for rows in ([row(1, 1, 1, 1)], [row(2, 2, 1, 11)], [row(3, 3, 1, 2)], [row(4, 1, 1, 12), row(5, 1, 2, 12)]):
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    kept = first_landings(read_line_stream(spark, landing)).writeStream.format("parquet")
    kept.option("checkpointLocation", os.path.join(work, "state")).trigger(availableNow=True).start(out).awaitTermination()
    assert sorted(r.line_id for r in spark.read.parquet(out).collect()) == [1, 2, 3, 5]


def test_stream_runs_with_a_manifest_too_large_to_broadcast(spark, small):
    lines, manifest = table(spark, small, "survey_lines"), table(spark, small, "upload_files")
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    lines.write.parquet(landing)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = stream_encode_lines(spark, landing, manifest, table(spark, small, "codebook"), os.path.join(work, "out")).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == len(_prepared(spark, small))
