"""Each query with reference SQL returns the same rows as that SQL, on the
small tables and on the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from squall.plans import jobs
from squall.plans.reference_sql import reference_sql
from tests.compare import assert_same
from tests.conftest import data_dir

BATCH = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    df = getattr(jobs, name)(spark, d)
    assert_same(df, reference_sql()[name], d)
