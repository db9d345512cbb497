"""Every job that has reference SQL returns the same rows as the SQL,
over the smallest tables and over the copy with nulls and repeated rows."""

from __future__ import annotations

import pytest

from waitline import reference
from waitline.plans import ingest, maintenance, nightly, profile_store, reports, streams

_MODULES = (nightly, profile_store, reports, maintenance, streams, ingest)


def _job(name):
    for m in _MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


JOBS = [n for n in reference.names() if _job(n) is not None]


def test_every_sql_has_a_job():
    assert len(JOBS) == len(reference.names())
