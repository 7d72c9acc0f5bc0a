"""Streaming upsert of delivered answer sets into a current-state table.

The stream keeps, in Spark's state store, the newest version of each
respondent (``max_by`` over version, a streaming aggregation in update mode).
Every micro-batch writes the respondents it changed to a folder named by the
batch id; the state table is, per response_id, the newest of those rows.
Repeated deliveries and versions that arrive after a higher one leave the
aggregate unchanged, and a replayed micro-batch rewrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiolens.sources.tables import latest_by_key
from cardiolens.streaming.lines import batch_sink, read_sink

ANSWER_COLUMNS = (
    "response_id", "version", "site_id", "submitted_at", "received_at",
    "heartDisease", "bmi", "smoking", "alcohol", "stroke", "physicalHealth", "mentalHealth",
    "diffWalking", "sex", "age", "race", "diabetic", "activity", "generalHealth", "sleep",
    "asthma", "kidneyDisease", "skinCancer",
)

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        *[T.StructField(c, T.StringType()) for c in ANSWER_COLUMNS[5:]],
    ]
)


def read_answer_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(ANSWER_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def newest_versions(answers: DataFrame) -> DataFrame:
    """Streaming aggregation: per response_id the whole row with the greatest version."""
    return (
        answers.groupBy("response_id")
        .agg(F.max_by(F.struct(*ANSWER_COLUMNS), F.col("version")).alias("_row"))
        .select(*[F.col("_row").getField(c).alias(c) for c in ANSWER_COLUMNS])
    )


def stream_latest_answers(spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Run the upsert stream over everything in ``landing`` and return the state table."""
    stream = newest_versions(read_answer_stream(spark, landing, files_per_trigger))
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(batch_sink(root, {"updates": lambda b: b}))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_answer_table(spark, root)


def latest_answer_table(spark: SparkSession, root: str) -> DataFrame:
    return latest_by_key(read_sink(spark, root, "updates", ANSWER_SCHEMA), "response_id", "version")

