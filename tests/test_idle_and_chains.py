import random

from pyspark.sql import functions as F

from helpers import trip, trips_df
from ridestream.plans import congestion, idle, profit


def idle_day(spark):
    # One taxi: 00:00-00:10, 00:20-00:30, 01:00-01:05, 02:30-02:40.
    return trips_df(spark, [trip(1, pickup=0, dropoff=10), trip(2, pickup=20, dropoff=30),
                            trip(3, pickup=60, dropoff=65), trip(4, pickup=150, dropoff=160)])


def test_next_trip_gaps(spark):
    got = {r.seq: (r.next_seq, r.gap_ms) for r in idle.idle_gaps_next_trip(idle_day(spark)).collect()}
    assert got == {1: (2, 600_000), 2: (3, 1_800_000), 3: (4, 5_100_000)}


def test_mean_alert(spark):
    got = [(r.seq, r.mean_idle_time) for r in idle.idle_mean_alerts(idle_day(spark)).collect()]
    assert got == [(3, 1_200_000.0)]


def test_all_pairs_and_sum_alerts(spark):
    df = trips_df(spark, [trip(1, pickup=0, dropoff=10), trip(2, pickup=20, dropoff=30),
                          trip(3, pickup=60, dropoff=65)])
    got = sorted((r.seq, r.later_seq, r.gap_ms) for r in idle.idle_gaps_all_pairs(df).collect())
    assert got == [(1, 2, 600_000), (1, 3, 3_000_000), (2, 3, 1_800_000)]
    alerts = idle.idle_sum_alerts(df).collect()
    assert len(alerts) == 95
    by_ms = {}
    for a in alerts:
        by_ms[a.idle_ms] = by_ms.get(a.idle_ms, 0) + 1
        assert a.message == f"ALERT TIME IDLE BIGGER THAN 10 MINUTES: {a.idle_ms // 60000}"
    assert by_ms == {600_000: 35, 5_400_000: 25, 4_800_000: 35}


def test_empty_taxi_events(spark):
    got = sorted((r.empty_seq, r.prev_seq, r.gap_ms) for r in profit.empty_taxi_events(idle_day(spark)).collect())
    assert got == [(3, 2, 1_800_000), (4, 3, 5_100_000)]


def chains_of(spark, durations, medallion="M1"):
    rows = [trip(i + 1, medallion=medallion, pickup=i * 100, dropoff=i * 100 + 10, duration=d)
            for i, d in enumerate(durations)]
    return congestion.rising_chains(trips_df(spark, rows))


def test_rising_chain_cases(spark):
    assert chains_of(spark, [300, 600, 120, 900, 1200]).count() == 1
    assert chains_of(spark, [300, 1200, 400, 500, 600]).count() == 0
    assert chains_of(spark, [300, 200, 600, 900, 1200]).count() == 2
    assert chains_of(spark, [300, 300, 600, 900]).count() == 0


def brute_chains(rows):
    by_key = {}
    for r in sorted(rows, key=lambda r: (r["dropoff_datetime"], r["seq"])):
        by_key.setdefault(r["medallion"], []).append(r)
    out = set()
    for seqs in by_key.values():
        def ng(i):
            for j in range(i + 1, len(seqs)):
                if seqs[j]["trip_time_in_secs"] > seqs[i]["trip_time_in_secs"]:
                    return j
            return None
        for i in range(len(seqs)):
            path, cur = [i], i
            for _ in range(3):
                cur = ng(cur)
                if cur is None:
                    break
                path.append(cur)
            if len(path) == 4:
                out.add(tuple(seqs[p]["seq"] for p in path))
    return out


def test_chains_match_brute_force_across_slices(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(1, 400):
        # A hot taxi spread over many hour slices, plus a few others; repeated times on purpose.
        med = "HOT" if seq % 3 else rnd.choice(["A", "B"])
        end = rnd.randrange(0, 3000, 5)
        rows.append(trip(seq, medallion=med, pickup=end - 10, dropoff=end, duration=rnd.randrange(60, 900, 60)))
    got = {(r.seq1, r.seq2, r.seq3, r.seq4) for r in congestion.rising_chains(trips_df(spark, rows)).collect()}
    assert got == brute_chains(rows)


def test_without_pickup(spark):
    df = trips_df(spark, [trip(1, pickup=0, dropoff=10), trip(2, pickup=12, dropoff=20),
                          trip(3, pickup=60, dropoff=65), trip(4, pickup=150, dropoff=160)])
    # All at one cell.  Trip 2 ends 10 minutes after trip 1 (drop-off times are
    # compared); trip 3 ends 45 minutes after trip 2; trip 4 has no successor.
    got = sorted(r.seq for r in profit.taxis_without_pickup(df).collect())
    assert got == [2, 3, 4]


def test_long_span_levels_agree(spark):
    from ridestream.operators.chains import LONG_SPAN_LEVELS, next_greater

    rnd = random.Random(9)
    rows = [trip(seq, medallion="HOT" if seq % 4 else "B", pickup=m - 5, dropoff=m,
                 duration=rnd.randrange(60, 3000, 60))
            for seq, m in enumerate(sorted(rnd.randrange(0, 60 * 24 * 70, 7) for _ in range(500)), start=1)]
    df = trips_df(spark, rows).withColumn("t", F.col("dropoff_datetime"))
    short = {tuple(r) for r in next_greater(df, "medallion", "trip_time_in_secs").collect()}
    deep = {tuple(r) for r in next_greater(df, "medallion", "trip_time_in_secs", levels=LONG_SPAN_LEVELS).collect()}
    assert short == deep and len(short) == 500
