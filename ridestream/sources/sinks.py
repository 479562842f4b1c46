"""Result folders: every run writes a new sub-folder, and readers take the newest.

A run never deletes what an earlier run wrote; "replacing the last run" means
that the newest run is the result.  Run folders are named by UTC time and a
random suffix, so their names sort in the order they were written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_PREFIX = "run-"


def new_run(folder: str) -> str:
    """A fresh run folder below ``folder``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{folder.rstrip('/')}/{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, folder: str) -> str:
    """The newest complete run folder below ``folder`` (one holding a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    runs = sorted(
        s.getPath().getName() for s in fs.listStatus(path)
        if s.isDirectory() and s.getPath().getName().startswith(RUN_PREFIX))
    for name in reversed(runs):
        for sub in ("", "/trips"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}{sub}/_SUCCESS")):
                return f"{folder.rstrip('/')}/{name}"
    raise FileNotFoundError(f"no complete run below {folder}")


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the new content of the table in ``folder`` and return it as stored."""
    run = new_run(folder)
    df.write.mode("errorifexists").parquet(run)
    return df.sparkSession.read.parquet(run)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table in ``folder`` as its newest complete run left it."""
    return spark.read.parquet(latest_run(spark, folder))


def write_lines(lines: DataFrame, folder: str, column: str = "line") -> str:
    """Write one text line per row as a new run of ``folder``; returns the run folder."""
    run = new_run(folder)
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(run)
    return run


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the newest run of ``folder``."""
    return spark.read.text(latest_run(spark, folder)).withColumnRenamed("value", "line")


def to_console(stream: DataFrame, prefix: str, rows: int = 20, checkpoint: str | None = None):
    """Log each micro-batch of a streaming result to the console, every row tagged with ``prefix``."""
    writer = (stream.select(F.lit(prefix).alias("log"), "*").writeStream.format("console")
              .option("numRows", rows).option("truncate", "false"))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def preview(df: DataFrame, n: int = 10) -> None:
    """Print the first ``n`` rows of a batch result."""
    df.show(n, truncate=False)
