"""Check that each query with a SQL equivalent returns the same result as that SQL."""

import pytest

from firmlake.queries import sql
from firmlake.queries.catalog import all_queries
from tests.compare import assert_rows_equal

SQL_STATEMENTS = sql.statements()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, duck, folder, name):
    expected = duck.sql(SQL_STATEMENTS[name])
    result_df = all_queries()[name](spark, folder)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())
