"""Every job with reference SQL returns what the SQL returns, on the small
tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from compare import diff, duckdb_rows
from reference_queries import WITH_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    job, sql = WITH_SQL[name]
    df = job(spark, tables)
    cols, expected = duckdb_rows(tables, sql)
    assert list(df.columns) == cols
    assert diff([tuple(r) for r in df.collect()], expected) == []
