import gzip
import os

from helpers import trip, trips_df
from ridestream.plans import loads
from ridestream.schema import TRIP_COLUMNS

# Made-up trip lines in feed order.
LINE_A = ("M1,H1,2015-01-05 00:00:00,2015-01-05 00:10:00,600,2.00,-73.9855,40.758,-73.9855,40.758,"
          "CRD,10.00,0.50,0.50,1.00,0.00,12.00")
LINE_B = LINE_A.replace("M1,H1", "M2,H2")
HEADER = ",".join(TRIP_COLUMNS)


def write_gz(path, lines, newline_at_end=True):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    text = "\n".join(lines) + ("\n" if newline_at_end else "")
    with gzip.open(path, "wb") as f:
        f.write(text.encode())


def test_folder_load_numbers_lines_and_quarantines(spark, tmp_path):
    drop = tmp_path / "drop"
    write_gz(str(drop / "day1" / "trips-0.csv.gz"), [HEADER, LINE_A, LINE_B + "\r", "", LINE_A[:40]],
             newline_at_end=False)
    write_gz(str(drop / "day1" / "trips-0-retry1.csv.gz"), [LINE_A])
    target = str(tmp_path / "loads")
    trips = loads.load_trip_folder(spark, str(drop), target)
    got = sorted((r.file_name, r.line_no, r.medallion) for r in trips.collect())
    assert got == [("day1/trips-0-retry1.csv.gz", 1, "M1"), ("day1/trips-0.csv.gz", 2, "M1"),
                   ("day1/trips-0.csv.gz", 3, "M2")]
    run = sorted(p for p in os.listdir(target) if p.startswith("run-"))[-1]
    rejects = {(r.line_no, r.reason, r.field) for r in spark.read.parquet(f"{target}/{run}/rejects").collect()}
    assert rejects == {(1, "bad_value", "pickup_datetime"), (5, "field_count", None)}
    again = loads.load_trip_folder(spark, str(drop), target)
    assert sorted(again.collect()) == sorted(trips.collect())
    assert len([p for p in os.listdir(target) if p.startswith("run-")]) == 2


def test_seven_questions_write_one_folder_each(spark, tmp_path):
    typed = trips_df(spark, [trip(1, pickup=0, dropoff=10), trip(2, pickup=20, dropoff=30)])
    lines = spark.createDataFrame([("f.csv.gz", 1, LINE_B)], "file_name string, line_no int, line string")
    out = loads.seven_questions(spark, typed, lines, str(tmp_path / "answers")).collect()
    assert len(out) == 7 and all(os.path.isdir(r.folder.replace("file:", "")) for r in out)
    stored = spark.read.parquet(os.path.dirname(out[0].folder) + "/trips")
    assert sorted(r.seq for r in stored.collect()) == [1, 2, 3]


def test_late_trips_by_hour_against_brute_force(spark):
    from ridestream.plans import lateness

    # Made-up arrivals: the third and fifth trips arrive far behind the newest drop-off.
    rows = [trip(1, pickup=0, dropoff=10), trip(2, pickup=60, dropoff=200), trip(3, pickup=0, dropoff=20),
            trip(4, pickup=200, dropoff=230), trip(5, pickup=100, dropoff=150), trip(6, pickup=0, dropoff=None, duration=60)]
    got = {r.hour_start.hour: (r.trips, r.late_trips, r.max_behind_secs)
           for r in lateness.late_trips_by_hour(trips_df(spark, rows)).collect()}
    # Hour 0: trips 1 and 3 (3 is 180 min behind trip 2, late); hour 2: trip 5
    # (80 min behind trip 4, late); hour 3: trips 2 and 4, each the newest so far.
    assert got == {0: (2, 1, 180 * 60), 2: (1, 1, 80 * 60), 3: (2, 0, 0)}
