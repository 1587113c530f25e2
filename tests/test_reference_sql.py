"""Every job that SQL can state, against its DuckDB reference SQL."""

import os

import pytest

from seqmatch.plans import jobs, reference_sql
from tests.rowdiff import diff

# Queries whose reference SQL aligns every sample with every member; DuckDB takes
# about a minute for each on the larger copy with odd rows, so that copy runs
# the others.
SCORING = {name for name in reference_sql.all_queries()
           if any(word in reference_sql.query_body(name)
                  for word in ("levenshtein", "ranked", "matches", "calls", "pair_rows"))}


@pytest.mark.parametrize("name", sorted(reference_sql.all_queries()))
def test_job_matches_reference_sql(spark, data_root, name):
    _compare(spark, os.path.join(data_root, "sf0.001"), name)


@pytest.mark.parametrize("name", sorted(set(reference_sql.all_queries()) - SCORING))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    _compare(spark, os.path.join(data_root, "odd"), name)


def _compare(spark, tables_dir, name):
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no tables at {tables_dir}")
    problems = diff(getattr(jobs, name)(spark, tables_dir), tables_dir, reference_sql.query_sql(name))
    assert not problems, "\n".join(problems)
