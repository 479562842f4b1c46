"""The slice-stitched operators against brute force, with one hot key across many slices."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ridestream.functions.eventtime import MINUTE
from ridestream.operators import sequence


@pytest.fixture(params=[50, 1_000_000], autouse=True)
def busy(request, monkeypatch):
    """Once the hot key counts as busy and is cut into slices, once no key does."""
    monkeypatch.setattr(sequence, "BUSY_ROWS", request.param)


def make_rows(spark, n=600, seed=3):
    rnd = random.Random(seed)
    base = datetime(2015, 1, 5)
    rows = []
    for seq in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice("abc")
        t = base + timedelta(seconds=rnd.randrange(0, 6 * 3600, 30))
        v = rnd.choice([None, rnd.randrange(0, 100)])
        rows.append((seq, key, t, v))
    df = spark.createDataFrame(rows, "seq long, k string, t timestamp, v long")
    return rows, df


def ordered(rows):
    return sorted(rows, key=lambda r: (r[2], r[0]))


def test_running_sum_max_count(spark):
    rows, df = make_rows(spark)
    got = {r.seq: (r.s, r.m, r.c) for r in sequence.running(
        df, ["k"], [sequence.Running("s", "sum", F.col("v")), sequence.Running("m", "max", F.col("v")),
                    sequence.Running("c", "count", F.col("v"))]).collect()}
    acc = {}
    for seq, k, t, v in ordered(rows):
        s, m, c = acc.get(k, (0, None, 0))
        if v is not None:
            s, c = s + v, c + 1
            m = v if m is None else max(m, v)
        acc[k] = (s, m, c)
        assert got[seq] == (s, m, c)


def test_running_exclusive_global(spark):
    rows, df = make_rows(spark)
    got = {r.seq: r.m for r in sequence.running(
        df, [], [sequence.Running("m", "max", F.col("v"))], exclusive=True).collect()}
    best = None
    for seq, k, t, v in ordered(rows):
        assert got[seq] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_trailing_count(spark):
    rows, df = make_rows(spark)
    got = {r.seq: r.n for r in sequence.trailing_count(df, ["k"], 30 * MINUTE).collect()}
    seen = []
    for seq, k, t, v in ordered(rows):
        seen.append((seq, k, t))
        want = sum(1 for s2, k2, t2 in seen if k2 == k and t2 > t - timedelta(minutes=30))
        assert got[seq] == want


def test_next_in_sequence(spark):
    rows, df = make_rows(spark)
    got = {r.seq: (r.next_seq, r.next_v) for r in sequence.next_in_sequence(df, "k", ["v"]).collect()}
    by_key = {}
    for r in ordered(rows):
        by_key.setdefault(r[1], []).append(r)
    for seqs in by_key.values():
        for a, b in zip(seqs, seqs[1:] + [None]):
            assert got[a[0]] == ((b[0], b[3]) if b else (None, None))


def test_pairs_within(spark):
    rows, df = make_rows(spark, n=300)
    got = {(r.a_seq, r.b_seq) for r in sequence.pairs_within(df, "k", 60 * MINUTE, [], []).collect()}
    want = set()
    for a in rows:
        for b in rows:
            if a[1] == b[1] and (b[2], b[0]) > (a[2], a[0]) and b[2] - a[2] < timedelta(hours=1):
                want.add((a[0], b[0]))
    assert got == want
