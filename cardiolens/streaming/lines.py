"""Structured Streaming ingest of landed survey lines.

The landing table arrives as Parquet files in a folder, read in arrival
(file modification) order. Each micro-batch goes through:

1. **Re-delivery state.** Copies of a file line (same batch_id and line_no,
   larger line_id) must be dropped even when they arrive days later. State is
   kept per upload file with ``applyInPandasWithState``: the line numbers
   already landed. A file is one group, so the Python call is per file, not
   per line, and the state of a file is bounded by its length. Within a
   micro-batch the smallest line_id of a line wins. The state is kept for
   good: a copy is recognised however late it comes, and no line is dropped
   for being old.
2. **Classification.** The batch rules of ``operators.ingest`` (manifest join,
   header skip, split, codebook encoding) applied to first landings.
3. **Sinks.** ``foreachBatch`` writes each micro-batch's output to a folder
   named by the batch id, replacing it if the batch is replayed after a
   failure, so restarts neither lose nor duplicate rows. Progress and state
   live in the checkpoint folder.

``run_to_completion`` drives a query with the available-now trigger and
waits for it, which is how a scheduled job consumes a landing folder.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardiolens.operators.ingest import classify_lines
from cardiolens.session import read_if_there
from cardiolens.sources.codebook import Codebook

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("collected_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

_SEEN_STATE = T.StructType([T.StructField("seen", T.ArrayType(T.LongType()))])


def read_line_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1, schema=LINE_SCHEMA) -> DataFrame:
    """The landing folder as a stream of line rows, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def _new_lines_of_file(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = set(state.get[0]) if state.exists else set()
    rows = pd.concat(list(batches), ignore_index=True)
    rows = rows.sort_values("line_id", kind="stable").drop_duplicates("line_no", keep="first")
    fresh = rows[~rows["line_no"].isin(seen)]
    seen.update(int(x) for x in rows["line_no"].tolist())
    state.update((sorted(seen),))
    if len(fresh):
        yield fresh[list(LINE_SCHEMA.fieldNames())]


def first_landings(lines: DataFrame) -> DataFrame:
    """Drop re-delivered copies from a line stream, keeping the first landing of each file line."""
    fresh = lines.groupBy("batch_id").applyInPandasWithState(
        _new_lines_of_file,
        outputStructType=LINE_SCHEMA,
        stateStructType=_SEEN_STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    # The stateful operator returns columnar rows, which a later sort or shuffle can't take; computing a column makes plain ones.
    return fresh.withColumn("line", F.concat("line", F.lit("")))


def classified_stream(lines: DataFrame, manifest: DataFrame, codebook: Codebook) -> DataFrame:
    """Every first landing of the stream with its status, codes and first error."""
    return classify_lines(first_landings(lines), manifest, codebook, deduplicated=True)


def batch_sink(root: str, writers: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing ``writers[name](batch)`` to ``root/name/micro_batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, make in writers.items():
                make(batch).write.mode("overwrite").parquet(f"{root}/{name}/micro_batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def run_to_completion(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_sink(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs written under ``root/name``, without the batch column (empty if none)."""
    path = f"{root}/{name}"
    full = T.StructType([*schema.fields, T.StructField("micro_batch", T.LongType())])
    found = read_if_there(spark, path, full)
    return spark.createDataFrame([], schema) if found is None else found.drop("micro_batch")
