from datetime import datetime

from pyspark.sql import functions as F

from helpers import trip, trips_df
from ridestream.plans import ingest
from ridestream.sources import codec

# A made-up trip line in feed order.
GOOD = ("M00008,H00016,2015-01-05 00:00:00,2015-01-05 00:21:00,1260,4.24,-73.9855,40.758,"
        "-73.7781,40.6413,CRD,13.0,0.0,0.5,2.0,0.0,15.5")


def lines(spark, values):
    rows = [(i + 1, 0, i, datetime(2015, 1, 5), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "msg_id long, kafka_partition int, kafka_offset long, kafka_ts timestamp, "
              "msg_key string, msg_value string")


def replace(field: int, value: str) -> str:
    parts = GOOD.split(",")
    parts[field] = value
    return ",".join(parts)


def test_decode_and_reject_reasons(spark):
    values = [GOOD, GOOD + "\r", "", "   ", None,
              ",".join(GOOD.split(",")[:16]), GOOD + ",extra",
              replace(4, "1.5"), replace(11, ""), replace(2, "2013-02-30 00:00:00"),
              replace(3, "2015-01-06T10:00:00"), replace(11, "N/A"), replace(11, "12,5"),
              replace(1, "H00016 "), replace(5, "1e3"), replace(4, "-7"), replace(4, "99999999999")]
    df = lines(spark, values)
    good = {r.seq: r for r in ingest.trips_decode(df).collect()}
    bad = {r.msg_id: (r.reason, r.field) for r in ingest.trips_rejects(df).collect()}
    assert set(good) == {1, 2, 14, 15, 16}
    assert good[1].trip_time_in_secs == 1260 and good[1].fare_amount == 13.0
    assert good[1].dropoff_datetime == datetime(2015, 1, 5, 0, 21)
    assert good[14].hack_license == "H00016 "
    assert good[15].trip_distance == 1000.0 and good[16].trip_time_in_secs == -7
    assert bad == {
        6: ("field_count", None), 7: ("field_count", None), 8: ("bad_value", "trip_time_in_secs"),
        9: ("bad_value", "fare_amount"), 10: ("bad_value", "pickup_datetime"),
        11: ("bad_value", "dropoff_datetime"), 12: ("bad_value", "fare_amount"),
        13: ("field_count", None), 17: ("bad_value", "trip_time_in_secs")}
    # decoded, rejected and skipped messages partition the input
    assert len(good) + len(bad) + 3 == len(values)


def test_header_line_is_rejected_at_first_typed_field(spark):
    header = ",".join(name for name, _ in codec.TRIP_FIELDS)
    bad = ingest.trips_rejects(lines(spark, [header])).first()
    assert (bad.reason, bad.field) == ("bad_value", "pickup_datetime")


def test_encode_round_trip(spark):
    rows = [trip(1), trip(2, fare=12345678.91, tip=0.01, distance=1e-4, pick=(-73.123456, 40.654321)),
            trip(3, tip=None), trip(4, fare=-52.5)]
    df = trips_df(spark, rows)
    encoded = ingest.trips_encode(df)
    by_seq = {r.seq: r.line for r in encoded.collect()}
    assert by_seq[3].split(",")[14] == ""
    assert "E" not in by_seq[2] and by_seq[2].count(",") == 16
    back = ingest.trips_decode(encoded.select(
        F.col("seq").alias("msg_id"), F.lit(0).alias("kafka_partition"), F.col("seq").alias("kafka_offset"),
        F.current_timestamp().alias("kafka_ts"), F.col("line").alias("msg_value")))
    decoded = {r.seq: r for r in back.collect()}
    assert set(decoded) == {1, 2, 4}
    original = {r.seq: r for r in df.collect()}
    for seq, row in decoded.items():
        for name, _ in codec.TRIP_FIELDS:
            assert row[name] == original[seq][name], (seq, name)


def test_fail_option_stops_on_bad_line(spark):
    import pytest

    ok = ingest.trips_decode(lines(spark, [GOOD, "", None]), fail=True).count()
    assert ok == 1
    with pytest.raises(Exception, match="undecodable trip line"):
        ingest.trips_decode(lines(spark, [GOOD, replace(4, "1.5")]), fail=True).count()


def test_only_one_trailing_return_is_dropped(spark):
    messages = lines(spark, [GOOD + "\r", GOOD + "\r\r", GOOD + "\n", replace(4, "60\n")])
    assert [r.seq for r in ingest.trips_decode(messages).collect()] == [1]
    assert sorted(r.msg_id for r in ingest.trips_rejects(messages).collect()) == [2, 3, 4]


def test_numbers_of_any_size_are_written_in_plain_digits(spark):
    values = [1e-13, -2.5e-7, 1e27, -12345678.9, 1.5e7, 1.7976931348623157e308, 5e-324, 0.0, 12.5, 1e7, 100200300.0]
    rows = ingest.trips_encode(trips_df(spark, [trip(i, tip=v) for i, v in enumerate(values)])).collect()
    texts = {r.seq: r.line.split(",")[14] for r in rows}
    assert texts[0] == "0.0000000000001" and texts[2] == "1" + "0" * 27 + ".0" and texts[3] == "-12345678.9"
    assert [float(texts[i]) for i in range(len(values))] == values and not any("E" in t for t in texts.values())
