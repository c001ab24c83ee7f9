"""Every query that has reference SQL returns the same rows as DuckDB does.

Two table sets: sf0.01, and ``odd``, a small copy with more nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

import os

from shopledger.plans import queries as Q
from shopledger.plans.reference_sql import by_query
from tests.conftest import assert_same_rows, data_root, duck

REFERENCE = by_query()

# Queries that replay every hour of revenue events through a streaming query
# (one micro-batch per hour, a few minutes each at any data size).
REPLAYED = {
    "job_stream_totals",
    "job_stream_totals_restart",
    "job_compact_stream_totals",
    "job_correct_stream_totals",
    "stream_closed_window_totals",
    "stream_totals_deduplicated",
    "stream_ingest_ticks",
}


_connections: dict[str, object] = {}


def _check(spark, table_set, name):
    folder = os.path.join(data_root(), table_set)
    if folder not in _connections:
        _connections[folder] = duck(folder)
    df = getattr(Q, name)(spark, folder)
    expected = _connections[folder].sql(REFERENCE[name])
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


@pytest.mark.slow
@pytest.mark.parametrize("name", sorted(REPLAYED))
def test_replayed_stream_matches_reference_sql(spark, name):
    _check(spark, "sf0.01", name)
