"""Each job that has reference SQL beside its code is compared, row for row,
with DuckDB running that SQL over the same tables."""

import pytest

from markflow import jobs
from oracle import SQL_DIR, assert_matches

# Jobs whose qualifying rows only appear at the larger scale.
LARGER_SCALE = {"completion_errors", "locked_on_hold", "locked_out"}

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, sf01, name):
    location = sf01 if name in LARGER_SCALE else sf001
    df = getattr(jobs, name)(spark, location)
    assert_matches(df, location, name)
