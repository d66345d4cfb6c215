"""Every query that has reference SQL returns the same rows as that SQL, on the
regular tables and on the small tables with NULLs, repeats and odd values."""

import pytest

from compare import assert_same, duck, rows_of_duck, rows_of_spark
from wattline.jobs import catalog, reference_sql

NAMES = reference_sql.available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_query_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    df = catalog.QUERIES[name](spark, tables_dir)
    cols = df.columns
    con = duck(tables_dir)
    assert_same(rows_of_spark(df, cols), rows_of_duck(con, reference_sql.statement(name), cols), name)
