import random
from collections import Counter


from ridestream.operators.heavy_hitters import frequent_items


def test_guarantees_against_exact_counts(spark):
    rnd = random.Random(1)
    keys = [min(int(rnd.paretovariate(1.1)), 5000) for _ in range(20000)]
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(7)
    support, error = 0.01, 0.002
    got = {r.k: r.estimate for r in frequent_items(df, ["k"], support, error).collect()}
    exact = Counter(keys)
    n = len(keys)
    for k, c in exact.items():
        if c >= support * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= (support - error) * n
        assert exact[k] - error * n <= est <= exact[k]
