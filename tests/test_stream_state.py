"""State kept between micro-batches, and the order of messages from several partitions."""

from datetime import datetime, timedelta

import pytest

from ridestream.streaming.late import batches_before, write_batch_partition
from ridestream.streaming.pipeline import LandMessages


def test_missing_state_is_a_start_but_broken_state_stops(spark, tmp_path):
    folder = str(tmp_path / "state")
    assert batches_before(spark, folder, 0) is None
    write_batch_partition(spark.range(3), folder, 0)
    assert batches_before(spark, folder, 1).count() == 3
    # A file that is deliberately no Parquet, made for the test.
    broken = tmp_path / "broken" / "batch_id=0"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        batches_before(spark, str(tmp_path / "broken"), 1).count()


def test_partitions_interleave_by_arrival(spark, tmp_path):
    start, fields = datetime(2015, 1, 5), "kafka_ts timestamp, kafka_partition int, kafka_offset long"
    # Many messages of one millisecond, more than once over several thousand offsets, in two batches.
    rows = [(start + timedelta(milliseconds=i // 3000), i // 1500 % 2, i) for i in range(9000)]
    land = LandMessages(str(tmp_path))
    for batch, part in enumerate((rows[:6000], rows[6000:])):
        for _ in range(2):  # each batch is tried twice
            land(spark.createDataFrame(part, fields).repartition(4), batch)
    landed = spark.read.parquet(land.messages).orderBy("msg_id").collect()
    assert [r.msg_id for r in landed] == list(range(1, 9001))
    assert [(r.kafka_ts, r.kafka_partition, r.kafka_offset) for r in landed] == sorted(rows)
