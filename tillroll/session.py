"""Spark session helpers.

The library never decides where the cluster keeps its shared scratch space:
it reads ``spark.checkpoint.dir`` from the session. Only local sessions
(tests, benchmarks) set one themselves, through :func:`local_session`.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: exact decimal arithmetic and ANSI mode, UTC
# timestamps, and adaptive execution (runtime broadcast of small join sides,
# skew-join splitting and partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, checkpoint_root: str | None = None
) -> SparkSession:
    """Build a local session for tests and timing runs.

    A fresh scratch folder is taken under ``checkpoint_root`` (or the system
    temporary folder) for ``spark.checkpoint.dir`` when the session has none.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tillroll")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        root = checkpoint_root or tempfile.gettempdir()
        path = tempfile.mkdtemp(prefix="tillroll-ckpt-", dir=root)
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that stage data need a shared folder"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The configured shared folder, registered for ``DataFrame.checkpoint``;
    None when the session names none."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Holds a session setting for a block, then puts the one before back."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def wide_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """For work on many columns at once: Spark then leaves no generated method so long that
    the JVM won't compile it (8000 bytes), which makes such work several times slower."""
    return setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def stage(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder, for several passes over its rows.

    The files are columnar, so a pass reads only the columns that it needs."""
    path = scratch_path(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_marks(spark: SparkSession, paths: list[str]) -> str:
    """Names, sizes and times of all files under ``paths``, as one digest; it differs once
    any of them is replaced. Works on any file system that Spark reads."""
    jvm, conf, marks = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), hashlib.sha256()
    for path in map(jvm.org.apache.hadoop.fs.Path, paths):
        files, found = path.getFileSystem(conf).listFiles(path, True), []
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
        marks.update("\n".join([*sorted(found), ""]).encode())
    return marks.hexdigest()
