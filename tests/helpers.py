"""Build small trip tables for tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from ridestream.schema import TAXI_TRIPS_SCHEMA

BASE = datetime(2015, 1, 5, tzinfo=timezone.utc)

# Centre of a 300-grid cell near midtown; used as a default point.
MIDTOWN = (-73.9855, 40.758)


def at(minutes: float) -> datetime:
    return BASE + timedelta(minutes=minutes)


def trip(seq: int, medallion: str = "M1", pickup: float = 0.0, dropoff: float = 10.0,
         duration: int | None = None, pick=MIDTOWN, drop=MIDTOWN, fare: float | None = 10.0,
         tip: float | None = 1.0, distance: float | None = 2.0, **extra) -> dict:
    """One made-up trip; times are minutes after 2015-01-05 00:00 UTC."""
    row = {
        "seq": seq, "medallion": medallion, "hack_license": "H" + medallion,
        "pickup_datetime": at(pickup) if pickup is not None else None,
        "dropoff_datetime": at(dropoff) if dropoff is not None else None,
        "trip_time_in_secs": duration if duration is not None else int((dropoff - pickup) * 60),
        "trip_distance": distance,
        "pickup_longitude": pick[0], "pickup_latitude": pick[1],
        "dropoff_longitude": drop[0], "dropoff_latitude": drop[1],
        "payment_type": "CRD", "fare_amount": fare, "surcharge": 0.5, "mta_tax": 0.5,
        "tip_amount": tip, "tolls_amount": 0.0,
        "total_amount": None if fare is None else fare + 1.0 + (tip or 0.0),
    }
    row.update(extra)
    return row


def trips_df(spark, rows: list[dict]):
    cols = [f.name for f in TAXI_TRIPS_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], TAXI_TRIPS_SCHEMA)
