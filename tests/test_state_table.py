"""Stream state kept as merged changes."""

import os

from pyspark.sql import functions as F

from ridestream.streaming.statetable import StateTable, written_batches


def size(folder) -> int:
    return sum(os.path.getsize(os.path.join(root, name)) for root, _, names in os.walk(folder) for name in names)


def test_state_stays_flat_and_survives_retries_and_restarts(spark, tmp_path):
    folder, sizes = str(tmp_path / "state"), []
    table = StateTable(folder, ["k"], {"n": F.sum("n"), "top": F.max("top")}, merge_every=3)
    want = {}
    for batch in range(14):
        rows = [(k, k + 1, batch) for k in range(batch % 4, 9)]
        for k, n, top in rows:
            want[k] = (want.get(k, (0, 0))[0] + n, top)
        frame = spark.createDataFrame(rows, "k int, n long, top int").coalesce(1)
        table.add(frame, batch)
        if batch in (5, 8, 9):
            table.add(frame, batch)  # the batch is tried again
        assert {r.k: (r.n, r.top) for r in table.before(spark).collect()} == want
        sizes.append(size(folder))
        if batch == 10:
            table = StateTable(folder, ["k"], table.merge, merge_every=3)
    assert max(sizes[8:11]) <= max(sizes[:8])
    assert len(written_batches(spark, table.full)) <= 4
