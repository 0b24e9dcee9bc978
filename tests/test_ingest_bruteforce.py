"""The Spark ingest agrees with a row-by-row Python ingest of the same landing tables."""

import math

import pytest

from spokeflow.plans.ingest import Landing, ingest_trips
from spokeflow.session import fresh_dir
from tests import brute_ingest


def _norm(row):
    return tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in row)


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ingest_matches_bruteforce(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    want_rows, stages, nulls = brute_ingest.ingest(tables_dir)
    result = ingest_trips(spark, Landing.from_tables(spark, tables_dir), fresh_dir(spark, "test-ingest"))
    got_rows = [tuple(r) for r in result.trips().collect()]
    got = sorted((_norm(r) for r in got_rows), key=_sort_key)
    want = sorted((_norm(r) for r in want_rows), key=_sort_key)
    assert len(got) == len(want)
    assert got == want
    audit = {r.stage: (r.rows, r.dropped) for r in result.audit.collect()}
    assert audit["read"] == (stages["read"], stages["rejected"])
    assert audit["deduplicated"][0] == stages["deduplicated"]
    assert audit["loaded"][0] == stages["loaded"]
    profile = {r.column: r.nulls for r in result.null_profile.collect()}
    assert profile == nulls
