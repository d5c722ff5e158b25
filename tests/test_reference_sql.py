"""Every table-level query against its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from loanlake.plans import jobs, reference_sql
from tests.oracle import assert_matches, duck

NAMES = sorted(reference_sql.all_sql())


@pytest.fixture(scope="module")
def con(medium_dir):
    return duck(medium_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference(spark, medium_dir, con, name):
    df = getattr(jobs, name)(spark, medium_dir)
    assert_matches(df, con, reference_sql.query_sql(name))


# The odd delta holds one id with two different rows, which an upsert must refuse.
REFUSED_ON_ODD = {"silver_upsert"}


@pytest.mark.parametrize("name", sorted(set(NAMES) - REFUSED_ON_ODD))
def test_query_matches_reference_on_odd_rows(spark, odd_dir, odd_con, name):
    """The same on tables with nulls, repeated rows and repeated keys."""
    df = getattr(jobs, name)(spark, odd_dir)
    assert_matches(df, odd_con, reference_sql.query_sql(name))


def test_upsert_refuses_conflicting_batch_on_odd_rows(spark, odd_dir):
    from loanlake.plans.refresh import ConflictingBatch

    with pytest.raises(ConflictingBatch):
        jobs.silver_upsert(spark, odd_dir)


def test_every_reference_has_a_query():
    for name in NAMES:
        assert callable(getattr(jobs, name, None)), name
