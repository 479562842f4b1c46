"""State of a stream that changes little per micro-batch, kept as changes that are merged from time to time.

Every micro-batch adds its own partition of partial rows; rows of one key are combined by
aggregates that may be applied again, such as sums and maxima.  Every so many batches the whole
state is written once, and reading starts from there.  A retried batch reads the batches
before it and rewrites its own partition, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.streaming.late import BATCH, write_batch_partition

ALL = 1 << 62


def _hadoop(spark: SparkSession, folder: str):
    """A Hadoop path and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def written_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches that have a partition in ``folder``, in order."""
    pattern, files = _hadoop(spark, f"{folder}/{BATCH}=*")
    return sorted(int(found.getPath().getName().split("=")[1]) for found in files.globStatus(pattern) or [])


class StateTable:
    """A table with one row per key, combined from partial rows by ``merge`` (column name to aggregate).

    Partitions that this object wrote and that a later full copy replaces are removed again, so
    the state stays about as large as its keys need.
    """

    def __init__(self, folder: str, keys: list[str], merge: dict[str, Column], merge_every: int = 10):
        self.changes, self.full = f"{folder}/changes", f"{folder}/full"
        self.keys, self.merge, self.merge_every = keys, merge, merge_every
        self.made: set[tuple[str, int]] = set()

    def combined(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[value.alias(name) for name, value in self.merge.items()])

    def before(self, spark: SparkSession, batch_id: int = ALL) -> DataFrame | None:
        """The state after all batches before ``batch_id``; None when they left none."""
        full = [i for i in written_batches(spark, self.full) if i < batch_id]
        since = full[-1] if full else -1
        later = [i for i in written_batches(spark, self.changes) if since < i < batch_id]
        paths = [f"{self.full}/{BATCH}={since}"] * bool(full) + [f"{self.changes}/{BATCH}={i}" for i in later]
        return self.combined(spark.read.parquet(*paths)) if paths else None

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Combine ``rows`` into the state as the part of batch ``batch_id``."""
        spark = rows.sparkSession
        self._write(self.combined(rows), self.changes, batch_id)
        if batch_id % self.merge_every == self.merge_every - 1:
            earlier = [i for i in written_batches(spark, self.full) if i < batch_id]
            state = self.before(spark, batch_id + 1)
            if state is not None:
                self._write(state, self.full, batch_id)
            if earlier:
                self._remove(spark, earlier[-1])

    def _write(self, rows: DataFrame, folder: str, batch_id: int) -> None:
        if batch_id not in written_batches(rows.sparkSession, folder):
            self.made.add((folder, batch_id))
        write_batch_partition(rows, folder, batch_id)

    def _remove(self, spark: SparkSession, full: int) -> None:
        """Remove own partitions that the full copy of batch ``full`` holds; a retry of the current batch needs that copy."""
        for folder, batch_id in sorted(self.made):
            if batch_id < full or (folder == self.changes and batch_id == full):
                path, files = _hadoop(spark, f"{folder}/{BATCH}={batch_id}")
                files.delete(path, True)
                self.made.discard((folder, batch_id))
