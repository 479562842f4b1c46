"""Read folders of dropped CSV trip files (gzip or plain) as numbered lines, as a table or as a stream.

Lines split on ``\\n`` only, so a carriage return stays in the text for the decoder.  There is no header
handling: a header is a line like any other.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.operators.sequence import Running, running

_FILE, _SPLIT = "_metadata.file_path", "_metadata.file_block_start"


def _bare(path: str) -> str:
    """A path without scheme and authority, without a trailing slash."""
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", path).rstrip("/")


def _lines(reader, folder: str, glob: str) -> DataFrame:
    """``file_name`` relative to ``folder``, ``split`` (where the part of the file read by one task starts) and ``line``."""
    raw = (reader.option("recursiveFileLookup", "true").option("lineSep", "\n")
           .option("pathGlobFilter", glob).text(folder))
    base = re.escape(_bare(folder)) + "/"
    return raw.select(F.regexp_replace(F.url_decode(F.replace(F.col(_FILE), F.lit("+"), F.lit("%2B"))), r"^.*?" + base, "")
                      .alias("file_name"), F.col(_SPLIT).alias("split"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` of lines in the order in which tasks read them; ``line_no`` counts from 1.

    The lines of a split follow each other in one task, so a line's number is its distance from the first line of its
    split, behind the lines of earlier splits.  Only one row per split is gathered and sent to all tasks; the lines stay
    where they were read and are not sorted.
    """
    placed = lines.withColumn("_pos", F.monotonically_increasing_id())
    splits = placed.groupBy("file_name", "split").agg(F.min("_pos").alias("_first"), F.count("*").alias("_lines"))
    before = running(splits, ["file_name"], [Running("_upto", "sum", F.col("_lines"))], order=("split",),
                     slice_by=F.lit(0)).select("file_name", "split", (F.col("_upto") - F.col("_lines") - F.col("_first")).alias("_shift"))
    return placed.join(F.broadcast(before), ["file_name", "split"]).select(
        "file_name", (F.col("_pos") + F.col("_shift") + 1).cast("int").alias("line_no"), "line")


def read_trip_files(spark: SparkSession, folder: str, glob: str = "*.csv*") -> DataFrame:
    """``file_name, line_no, line`` for every line of every file below ``folder``."""
    return number_lines(_lines(spark.read, folder, glob))


def trip_files_stream(spark: SparkSession, folder: str, glob: str = "*.csv*", files_per_batch: int | None = None) -> DataFrame:
    """The lines of files as they land below ``folder``, to be numbered per micro-batch; a file is never cut between two."""
    reader = spark.readStream
    return _lines(reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch), folder, glob)
