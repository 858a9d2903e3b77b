"""Each query that has SQL returns exactly what its SQL returns, on the sample and odd tables."""

from __future__ import annotations

import os

import pytest

from niaga import jobs
from niaga.oracles import sql_files

from oracle_compare import compare, duck_connection

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(sql_files()))
def test_query_matches_sql(spark, data_dir, scale, name):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    df = getattr(jobs, name)(spark, root)
    con = duck_connection(root)
    n_diff, only_spark, only_sql = compare(df, con, sql_files()[name].read_text())
    assert n_diff == 0, f"{name}@{scale}: {n_diff} rows differ; spark-only {only_spark}; sql-only {only_sql}"
