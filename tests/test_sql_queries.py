"""Each query that has a SQL statement of its result is compared with DuckDB running it."""

import pytest

from conftest import assert_same_rows, data_dir, duck
from panelspark import jobs
from panelspark.plans.sql import available, sql_text


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_sql(spark, name, size):
    tables = data_dir(size)
    rel = duck(tables).sql(sql_text(name))
    df = getattr(jobs, name)(spark, tables)
    assert df.columns == rel.columns
    assert_same_rows(df, rel.fetchall())
