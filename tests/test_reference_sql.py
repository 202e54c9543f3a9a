"""Every job that has reference SQL returns the same multiset of rows."""

import pytest

from cartoflow.plans import jobs
from cartoflow.plans.reference_sql import available, reference_sql
from cartoflow.plans.store import lookup
from tests.helpers import assert_same_multiset, spark_rows


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, duck, sf_dir, name):
    want = duck.execute(reference_sql(name)).fetchall()
    df = getattr(jobs, name)(spark, sf_dir)
    assert_same_multiset(spark_rows(df), want)


def test_lookup_of_a_name_with_spaces(spark, duck, sf_dir):
    sql = reference_sql("poi_lookup").replace("'germany'", "'bosnia and herzegovina'").replace("'pub'", "'cafe'")
    rows = lookup(spark, jobs._store_root(spark, sf_dir), "bosnia and herzegovina", "cafe")
    assert_same_multiset(spark_rows(rows), duck.execute(sql).fetchall())
