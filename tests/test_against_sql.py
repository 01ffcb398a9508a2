"""Each job with a plain-SQL statement of its result must return the same
rows as that statement, on regular and on deliberately odd tables."""

import pytest

from shopstream import queries
from shopstream.plans import sql
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(spark, name, folder):
    root = data_dir(folder)
    con = duck(root)
    expected = duck_rows(con, sql.statement(name))
    df = getattr(queries, name)(spark, root)
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
