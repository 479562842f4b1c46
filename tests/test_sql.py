"""Every query that has reference SQL beside its code, compared with that SQL at sf0.01."""

import importlib

import pytest

import oracle
from ridestream import jobs

MODULES = ["routes", "tips", "idle", "profit", "congestion", "forecast", "ingest", "lateness", "triptable", "audit", "fleet"]


def reference_sql() -> dict[str, str]:
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"ridestream.plans.{name}")
        for attr in dir(module):
            query = attr[:-4].lower()
            if attr.endswith("_SQL") and hasattr(jobs, query):
                found[query] = getattr(module, attr)
    return found


SQL = reference_sql()


def test_every_module_constant_is_found():
    assert len(SQL) >= 35


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_its_sql(spark, name):
    data = oracle.data_dir("sf0.01")
    got = oracle.rows_of_df(getattr(jobs, name)(spark, data))
    want = oracle.rows_of_sql(oracle.duck(data), SQL[name])
    oracle.assert_same(got, want, name)
