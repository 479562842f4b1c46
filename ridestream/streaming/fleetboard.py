"""A live board of the fleet: where and when each taxi last dropped off, and which taxis are idle.

The board is one row per taxi, the maximum over its trips in a fixed order.  A maximum does not depend on how
the partitions of a topic interleave, on repeated messages or on the size of micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridestream.streaming.ingest import decoded_trips
from ridestream.streaming.pipeline import run_to_end, start
from ridestream.streaming.statetable import StateTable

# A taxi that dropped off this long before the fleet's latest drop-off is idle.
IDLE_SECS = 600
BOARD_SCHEMA = ("medallion string, dropoff_datetime timestamp, dropoff_longitude double, dropoff_latitude double, "
                "idle_secs bigint, alert boolean")


class FleetBoard:
    """``foreachBatch`` function over decoded trips that keeps the board below ``folder``."""

    def __init__(self, folder: str):
        self.latest = StateTable(f"{folder}/board", ["medallion"], {"trip": F.max("trip")})

    def __call__(self, trips: DataFrame, batch_id: int) -> None:
        # The latest drop-off counts; of several, the one of the first message.
        trip = F.struct("dropoff_datetime", (-F.col("seq")).alias("first"), "dropoff_longitude", "dropoff_latitude")
        self.latest.add(trips.select("medallion", trip.alias("trip")), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The board as of the last finished micro-batch."""
        latest = self.latest.before(spark)
        if latest is None:
            return spark.createDataFrame([], BOARD_SCHEMA)
        newest = latest.agg(F.max("trip.dropoff_datetime").alias("newest"))
        idle = F.unix_seconds("newest") - F.unix_seconds("dropoff_datetime")
        return (latest.select("medallion", "trip.*").join(F.broadcast(newest))
                .select("medallion", "dropoff_datetime", "dropoff_longitude", "dropoff_latitude",
                        idle.alias("idle_secs"), (idle >= IDLE_SECS).alias("alert")))


def keep_board(messages: DataFrame, work: str, every: str = "10 seconds") -> tuple[StreamingQuery, FleetBoard]:
    """Update the board below ``work`` at an interval until the returned query is stopped."""
    board = FleetBoard(work)
    return start(decoded_trips(messages), f"{work}/_checkpoints/board", batch_function=board, every=every), board


def idle_taxis(spark: SparkSession, messages: DataFrame, work: str) -> DataFrame:
    """Bring the board below ``work`` up to date with everything available in ``messages`` and return it."""
    board = FleetBoard(work)
    run_to_end(decoded_trips(messages), f"{work}/_checkpoints/board", batch_function=board)
    return board.read(spark)
