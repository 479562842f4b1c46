"""CSV trip files that land while a stream runs. The files are made up for the test."""

import gzip

import pytest

from ridestream.schema import TRIP_COLUMNS
from ridestream.sources.files import number_lines, read_trip_files
from ridestream.streaming.ingest import ingest_trip_files

LINE = ("M{},H1,2015-01-05 00:00:00,2015-01-05 00:10:00,600,2.00,-73.9855,40.758,-73.9855,40.758,"
        "CRD,10.00,0.50,0.50,1.00,0.00,12.00")


def drop(folder, name, lines):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    data = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)


FILES = {"a/one.csv.gz": [",".join(TRIP_COLUMNS), LINE.format(1), "", LINE.format(2) + "\r"],
         "b/two words+1%.csv.gz": [LINE.format(3)[:30], LINE.format(4)],
         "b/two-retry.csv.gz": [LINE.format(4)], "plain.csv": [LINE.format(i) for i in range(900)]}


@pytest.mark.parametrize("together", [None, 1])
def test_both_tables_survive_a_stop(spark, tmp_path, together):
    source, work, names = tmp_path / "in", str(tmp_path / "work"), list(FILES)
    for part in (names[:1], names[1:]):
        for name in part:
            drop(source, name, FILES[name])
        trips = ingest_trip_files(spark, str(source), work, files_per_batch=together)
    got = sorted((t.file_name, t.line_no, t.medallion) for t in trips.collect())
    assert got == sorted((name, i, line.split(",")[0]) for name, lines in FILES.items()
                         for i, line in enumerate(lines, 1) if line.count(",") == 16 and line.startswith("M"))
    bad = spark.read.parquet(f"{work}/quarantine").collect()
    assert {(b.file_name, b.line_no, b.reason, b.field) for b in bad} == {
        ("a/one.csv.gz", 1, "bad_value", "pickup_datetime"), ("b/two words+1%.csv.gz", 1, "field_count", None)}


def test_lines_of_a_file_read_by_many_tasks_are_numbered(spark, tmp_path):
    drop(tmp_path, "long.csv", [f"line {i}" for i in range(1, 20_001)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 3
        lines = read_trip_files(spark, str(tmp_path)).collect()
        assert len(lines) == 20_000 and all(r.line == f"line {r.line_no}" for r in lines)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_stay_in_their_tasks_while_numbered(spark):
    lines = spark.range(5_000).selectExpr("'a.csv' AS file_name", "0L AS split", "repeat('x', 100) AS line").coalesce(1).persist()
    try:
        numbered = number_lines(lines)
        assert sorted(r.line_no for r in numbered.collect()) == list(range(1, 5_001))
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        assert "BuildRight" in plan and "BuildLeft" not in plan and "SortMergeJoin" not in plan
    finally:
        lines.unpersist()
