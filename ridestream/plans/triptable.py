"""One table of all trips: the typed feed, the topic and the dropped files merged, every trip once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.plans import ingest
from ridestream.schema import TRIP_COLUMNS

FEEDS = ["feed_rows", "topic_rows", "file_rows"]


def merged_trips(trips: DataFrame, topic_lines: DataFrame, file_lines: DataFrame) -> DataFrame:
    """One row per distinct trip: the 17 fields and how many rows of each feed are this trip.

    Rows are the same trip when all fields are equal; grouping takes null as equal to null, NaN to
    NaN and 0.0 to -0.0, and compares text as it stands.  Positions in the feeds play no part.
    Repeated rows are counted before the shuffle, which every other trip passes once.
    """
    feeds = [trips, ingest.trips_decode(topic_lines), ingest.trips_csv_scan(file_lines)]
    tagged = [rows.select(*TRIP_COLUMNS, F.lit(name).alias("_feed")) for name, rows in zip(FEEDS, feeds)]
    return reduce(DataFrame.unionByName, tagged).groupBy(*TRIP_COLUMNS).agg(
        *[F.count_if(F.col("_feed") == name).alias(name) for name in FEEDS])


_ROWS = "\nUNION ALL\n".join(
    f"SELECT {', '.join(TRIP_COLUMNS)}, '{name}' AS feed FROM {table}" for name, table in
    zip(FEEDS, ["taxi_trips", f"({ingest.TRIPS_DECODE_SQL})", f"({ingest.TRIPS_CSV_SCAN_SQL})"]))

TRIP_TABLE_BUILD_SQL = f"""
SELECT {', '.join(TRIP_COLUMNS)}, {', '.join(f"count(*) FILTER (feed = '{name}') AS {name}" for name in FEEDS)}
FROM ({_ROWS}) GROUP BY ALL"""
