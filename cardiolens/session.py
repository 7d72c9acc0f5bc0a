"""Session helpers: a local session for scripts and tests, and the shared work folder.

Jobs that persist results (saved tables, models, stream checkpoints) write
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. When a
local session has none, one is created in a fresh temporary folder; a cluster
session without it is refused rather than writing to a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", app: str = "cardiolens", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in {**LOCAL_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def qualified(sc, path: str) -> str:
    """path with its file system, which is the cluster's default one where it names none."""
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(found).toString()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and saved outputs of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        master = (sc.master if sc is not None else "") or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that persist data")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardiolens-"))
        root = sc.getCheckpointDir()
    root = root.rstrip("/")
    return root if sc is None else qualified(sc, root)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cardiolens/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written to the shared folder once and read back.

    Spark then knows its true size when it plans a join: a small table is
    broadcast (up to spark.sql.autoBroadcastJoinThreshold) and the large side is not shuffled.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_there(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at path, or None if the path doesn't exist; any other problem is raised."""
    try:
        return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise df once in the shared checkpoint folder and return it with its lineage cut.

    Used where one derived table (a split, a scored test set) feeds several
    actions: they then read the saved blocks instead of recomputing the plan,
    and a lost executor costs a re-read, not a recomputation from the source.
    """
    spark = df.sparkSession
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/blocks")
    return df.checkpoint(eager=True)
